"""Streamed upkeep equals the batch jobs, across batches, restarts and replays."""

import glob
import os
import tempfile

from pyspark.sql import functions as F

from stressline.operators import text
from stressline.plans import jobs
from stressline.sources import filings, prices
from stressline.sources.store import TableStore
from stressline.sources.tables import Inputs
from stressline.streaming import feeds

from helpers import assert_frames_close

BAR_KEYS = ["ticker", "trade_date"]


def _split(df, folder, parts, order):
    """Lay a table out as several files, in arrival order, for a file stream."""
    df.repartitionByRange(parts, order).write.parquet(folder)
    return folder


def test_bar_stream_equals_dedup_with_restart_and_replay(spark, data_root):
    bars = Inputs(spark, f"{data_root}/odd").price_bars
    run = tempfile.mkdtemp(prefix="bars-stream-")
    cut = bars.select(F.percentile_approx("loaded_at", 0.6)).first()[0]
    source = _split(bars.filter(F.col("loaded_at") <= F.lit(cut)), f"{run}/src", 4, "loaded_at")
    feeds.price_bars_stream_upsert(spark, source, run, max_files_per_trigger=1)
    # Later deliveries arrive as new files; the restarted stream takes only those.
    bars.filter(F.col("loaded_at") > F.lit(cut)).repartition(3).write.mode("append").parquet(source)
    want = prices.price_bars_dedup(bars).toPandas()
    assert_frames_close(feeds.price_bars_stream_upsert(spark, source, run, max_files_per_trigger=2).toPandas(), want, BAR_KEYS)
    # Without its mark the last batch counts as stopped half-way, and is run again.
    done = sorted(glob.glob(f"{run}/checkpoint/commits/[0-9]*"), key=lambda path: int(os.path.basename(path)))
    written = os.stat(f"{run}/table/batch_id={len(done) - 1}/_SUCCESS").st_mtime_ns
    assert len(done) == 6
    os.remove(done[-1])
    os.remove(f"{run}/checkpoint/commits/.{len(done) - 1}.crc")
    assert_frames_close(feeds.price_bars_stream_upsert(spark, source, run).toPandas(), want, BAR_KEYS)
    assert os.stat(f"{run}/table/batch_id={len(done) - 1}/_SUCCESS").st_mtime_ns > written


def test_document_stream_equals_batch_metrics(spark, data_root):
    inputs = Inputs(spark, f"{data_root}/odd")
    docs = inputs.filing_documents
    lexicon = text.read_lexicon(inputs.lexicon_terms)
    run = tempfile.mkdtemp(prefix="docs-stream-")
    src = _split(docs, f"{run}/src", 3, "fetched_at")
    got = feeds.filing_documents_stream_metrics(spark, src, lexicon, run, max_files_per_trigger=1).toPandas()
    want = text.text_metrics(text.with_counts(filings.filing_document_text(docs).rows, lexicon)).toPandas()
    assert_frames_close(got, want, ["doc_url"])


def test_stream_jobs_resume_and_set_failures_aside(spark, data_root):
    folder, root = tempfile.mkdtemp(prefix="stream-inputs-"), tempfile.mkdtemp(prefix="stream-root-")
    inputs = Inputs(spark, f"{data_root}/odd")
    docs, bars = inputs.filing_documents, inputs.price_bars
    inputs.lexicon_terms.write.parquet(f"{folder}/lexicon_terms.parquet")
    for frame, name in ((docs.where("length(doc_url) % 2 = 0"), "filing_documents"), (bars.where("bar_id % 2 = 0"), "price_bars")):
        frame.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    jobs.filing_documents_stream_metrics(spark, folder, f"{root}/docs")
    jobs.price_bars_stream_upsert(spark, folder, f"{root}/bars")
    for frame, name in ((docs.where("length(doc_url) % 2 <> 0"), "filing_documents"), (bars.where("bar_id % 2 <> 0"), "price_bars")):
        frame.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
    got = jobs.filing_documents_stream_metrics(spark, folder, f"{root}/docs").toPandas()
    assert_frames_close(got, jobs.text_metrics(spark, folder).toPandas(), ["doc_url"])
    failed = TableStore(spark, f"{root}/docs").read("quarantine").toPandas()
    assert len(failed) > 0
    assert_frames_close(failed, filings.filing_document_text(docs).quarantine.toPandas(), ["doc_url"])
    assert_frames_close(jobs.price_bars_stream_upsert(spark, folder, f"{root}/bars").toPandas(), prices.price_bars_dedup(bars).toPandas(), BAR_KEYS)
