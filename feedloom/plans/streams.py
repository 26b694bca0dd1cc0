"""Streaming jobs over a folder of stored tables.

Each works in a fresh store under the checkpoint folder. Given the location of an earlier call, it resumes after the last
micro-batch that was completed there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.schema import stored_columns
from feedloom.plans.loads import _seeded
from feedloom.streaming import feed


def _published(counts: DataFrame, location: str) -> DataFrame:
    """Drain a stream of running aggregates; every row that a micro-batch changed, as it was after it."""

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{location}/changes/epoch={epoch_id}")

    query = (counts.writeStream.outputMode("update").foreachBatch(publish)
             .option("checkpointLocation", f"{location}/_streams/changes").trigger(availableNow=True).start())
    query.awaitTermination()
    return counts.sparkSession.read.parquet(f"{location}/changes")


def stream_ingest(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Pending landing lines streamed in micro-batches and loaded run by run; messages per table and outcome."""
    inp, store, _ = _seeded(spark, folder, "stream_ingest", location=location)
    lines = feed.landing_line_stream(spark, folder)
    load_ts = inp.pending_run().load_ts
    feed.stream_ingest(lines, inp.files, store, f"{store.location}/_streams/ingest", inp.config, load_ts, inp.stored)
    return feed.stored_outcomes(store)


def stream_quarantine_monitor(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Running per-file counts of malformed and unnamed messages, kept as the feed streams in."""
    inp, store, _ = _seeded(spark, folder, "stream_quarantine_monitor", seed=False, location=location)
    changes = _published(feed.quarantine_monitor(feed.landing_line_stream(spark, folder), inp.files, inp.config), store.location)
    # Counts only grow, so the latest ones are the largest.
    counts = [F.max(c).alias(c) for c in ("n_bad_envelope", "n_no_entity", "n_bad_payload")]
    return changes.groupBy("file_path", "batch_dir").agg(*counts)


def stream_new_columns(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Columns that payload keys of pending messages need and stored tables lack, with the time they first arrive."""
    inp, store, _ = _seeded(spark, folder, "stream_new_columns", seed=False, location=location)
    stored = stored_columns(spark, {t: inp.stored.columns(t) for t in inp.entity_tables})
    changes = _published(
        feed.new_column_alerts(feed.landing_line_stream(spark, folder), inp.files, inp.pending, stored, inp.config), store.location)
    return changes.groupBy("table_name", "column_name", "status").agg(F.min("first_batch_ts").alias("first_batch_ts"))
