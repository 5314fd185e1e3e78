"""Session settings, shared work folders and stage materialization."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.stressline.workDir"

# Python workers take whole texts; a batch of many rows may hold no more than this.
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "stressline") -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE on, no UI."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and make sure checkpoints have a home.

    Batches sent to Python workers are bounded by bytes, so that a worker's
    memory doesn't follow the length of the texts.  All dates in the inputs are UTC calendar dates.  The checkpoint folder is
    taken from the session (``spark.checkpoint.dir``); only a local session
    without one gets a fresh temporary folder.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.split("[")[0] == "local":
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="stressline-ckpt-"))
        else:
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    return spark


def shared_root(spark: SparkSession) -> str:
    """A folder every executor can reach, for stage tables and outputs."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    prepare(spark)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, kind: str) -> str:
    """A fresh, never reused folder below the shared root."""
    return f"{shared_root(spark)}/stressline-{kind}-{uuid.uuid4().hex}"
