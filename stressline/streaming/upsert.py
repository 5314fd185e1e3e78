"""Keyed latest-row tables kept current from Structured Streaming micro-batches.

Each micro-batch is reduced to one row per key, the winner under a fixed order with
a count of deliveries, and overwrites the partition of its batch id.  Spark runs a
batch again under the same id and with the same files, so a replay after a restart
writes what was there before.  The current table is one aggregation over all
partitions.

Because the winner is chosen by the order alone, a late or re-delivered row replaces
the stored one exactly when it wins that order, whatever batch it arrives in.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stressline.sources.store import is_file


def latest_by(batch: DataFrame, keys: list[str], order: Column, values: Column) -> DataFrame:
    """keys..., o, w, n: the row winning ``order`` per key and the rows per key."""
    return batch.groupBy(*keys).agg(
        F.max_by(values, order).alias("w"), F.max(order).alias("o"), F.count(F.lit(1)).cast("bigint").alias("n")
    )


def current_rows(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """keys..., w, n: the winning row of every key over all batches so far."""
    rows = spark.read.parquet(table)
    return rows.groupBy(*keys).agg(F.max_by("w", "o").alias("w"), F.sum("n").cast("bigint").alias("n"))


def run_file_stream(
    spark: SparkSession,
    source: str,
    schema: str,
    reduce: Callable[[DataFrame], DataFrame],
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Consume every Parquet file now in ``source`` into ``table``, then stop.

    ``reduce`` turns a micro-batch into the rows of :func:`latest_by`.  The
    checkpoint records which files each batch took, so a later call with the same
    checkpoint picks up only files added since.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        reduce(batch).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, source):
        # A table stored as one file: watch its folder for that file name.
        folder, name = source.rstrip("/").rsplit("/", 1)
        stream = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        stream = reader.parquet(source)
    query = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
