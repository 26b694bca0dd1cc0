"""Structured Streaming jobs over the landing lines.

The landing lines arrive as files; a file stream source hands them over in micro-batches and the same
operators as batch loading run on each one:

* :func:`stream_ingest` loads each micro-batch as a run through ``foreachBatch``, leaving out directories
  that another load committed; a replayed micro-batch adds only what is missing;
* :func:`quarantine_monitor` keeps running per-file counts of malformed and unnamed messages in the
  streaming state store;
* :func:`new_column_alerts` keeps the payload keys that stored tables lack and since when they arrive.

Every query uses ``trigger(availableNow=True)`` in the jobs below, which processes what has landed and
stops; in production the same queries run with a processing-time trigger. Checkpoints live in the store's
folder, so a restarted query resumes where it stopped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.config import BAD_PAYLOAD, BAD_RECORDS, DUPLICATE_RECORDS, IngestConfig, RunContext
from feedloom.functions.names import storage_column
from feedloom.operators import messages as M
from feedloom.sources import landing
from feedloom.sources.tables import ParquetFolder, TableStore, entity_tables

LINE_SCHEMA = "line_id bigint, file_path string, batch_dir string, line_no int, value string"


def landing_line_stream(spark: SparkSession, folder: str, table: str = "landing_lines") -> DataFrame:
    """The lines of ``<folder>/<table>.parquet`` (a file or a folder of files) as a stream.

    All files that are there when the stream starts make one micro-batch, so no directory is split between two.
    """
    # As a pattern, the path may be a file too; a plain path must be a folder.
    return spark.readStream.schema(LINE_SCHEMA).parquet(f"{folder}/{table}.parque[t]")


def stream_ingest(lines: DataFrame, files: DataFrame, store: TableStore, checkpoint: str,
                  config: IngestConfig | None = None, load_ts: str | None = None, earlier: ParquetFolder | None = None):
    """Load every micro-batch of landing lines as one run; returns the finished streaming query.

    A directory may be spread over several micro-batches: it is skipped only if the ledger names a load other than this
    stream. Run ids begin alike for one checkpoint and end with the number of the micro-batch. ``earlier`` holds tables
    whose rows count as loaded too.
    """
    from feedloom.plans.ingest import Loader

    config = config or IngestConfig()
    stream_id = str(uuid.uuid5(uuid.NAMESPACE_URL, checkpoint))[:24]

    def load_batch(batch: DataFrame, epoch_id: int) -> None:
        loader = Loader(batch.sparkSession, store.in_session(batch.sparkSession), files, batch, config, earlier)
        own = F.coalesce(F.col("process__id").startswith(stream_id), F.lit(False))
        open_dirs = landing.pending_batches(landing.list_batches(files), loader.ledger().where(~own))
        chosen = landing.lines_of_directories(files, batch, open_dirs)
        if chosen.isEmpty():
            return
        new = chosen.select("batch_dir").distinct().join(loader.pending().select("batch_dir", "date_"), "batch_dir")
        dirs = sorted((r["batch_dir"], r["date_"]) for r in new.collect())
        run_id = f"{stream_id}{epoch_id:012x}"
        run = RunContext(run_id, load_ts) if load_ts else RunContext(run_id)
        loader.remove_staging(loader.load(landing.split_messages(chosen, config.record_marker), run, dirs))

    query = (
        lines.writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def stored_outcomes(store: TableStore) -> DataFrame:
    """Rows of a store per table_name and outcome: loaded, duplicate or the reason why they are malformed."""
    name = F.lower("entitylogicalname").alias("table_name")
    parts = [store.read(t).select(name, F.lit("loaded").alias("outcome")) for t in entity_tables(store)]
    if store.exists(DUPLICATE_RECORDS):
        parts.append(store.read(DUPLICATE_RECORDS).select(name, F.lit("duplicate").alias("outcome")))
    if store.exists(BAD_RECORDS):
        named = F.when(F.col("reason") == BAD_PAYLOAD, F.lower(F.get_json_object("entitystring", "$.entitylogicalname")))
        parts.append(store.read(BAD_RECORDS).select(named.alias("table_name"), F.col("reason").alias("outcome")))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy("table_name", "outcome").agg(F.count(F.lit(1)).alias("n_messages"))


def quarantine_monitor(lines: DataFrame, files: DataFrame, config: IngestConfig | None = None) -> DataFrame:
    """Streaming counts of malformed envelopes, unnamed messages and malformed payloads, for files that hold any."""
    config = config or IngestConfig()
    readable = landing.readable_files(files).select("file_path")
    msgs = landing.split_messages(lines.join(readable, "file_path", "left_semi"), config.record_marker)
    parsed = M.parse_messages(msgs, config)
    envelope, named, payload = F.col("envelope_ok"), F.col("table_name").isNotNull(), F.col("payload_ok")
    return parsed.where(~envelope | ~named | ~payload).groupBy("file_path", "batch_dir").agg(
        F.count_if(~envelope).alias("n_bad_envelope"),
        F.count_if(envelope & ~named).alias("n_no_entity"),
        F.count_if(envelope & ~payload).alias("n_bad_payload"),
    )


def new_column_alerts(lines: DataFrame, files: DataFrame, batches: DataFrame, stored_columns: DataFrame,
                      config: IngestConfig | None = None) -> DataFrame:
    """Streaming (table_name, column_name, status, first_batch_ts) of columns that payload keys need and tables lack.

    status is ``new_table`` if the whole table is absent, else ``added``. ``batches`` holds batch_dir and date_ts of the
    directories to watch, ``stored_columns`` (storage_table, column_name) of the existing tables; both are static.
    """
    config = config or IngestConfig()
    watched = landing.readable_files(files).join(batches, "batch_dir", "left_semi").select("file_path")
    msgs = landing.split_messages(lines.join(watched, "file_path", "left_semi"), config.record_marker)
    parsed = M.parse_messages(msgs, config).where(F.col("payload_ok") & F.col("table_name").isNotNull())
    keys = parsed.select("batch_dir", "storage_table", "table_name", F.explode(F.col("payload")["key"]).alias("key"))
    needed = keys.withColumn("column_name", storage_column(F.col("key"))).join(batches.select("batch_dir", "date_ts"), "batch_dir")
    tables = stored_columns.select("storage_table").distinct().withColumn("has_table", F.lit(True))
    have = stored_columns.select("storage_table", "column_name").withColumn("has_column", F.lit(True))
    lacking = needed.join(tables, "storage_table", "left").join(have, ["storage_table", "column_name"], "left").where("has_column is null")
    status = F.when(F.col("has_table").isNull(), "new_table").otherwise("added").alias("status")
    return lacking.groupBy("table_name", "column_name", status).agg(F.min("date_ts").alias("first_batch_ts"))
