"""Inputs of the backlog queries: the landing area and the stored tables of one folder.

The folder holds ``landing_files``, ``landing_lines``, ``load_ledger``, the entity tables and the side
tables as Parquet. All frames are built lazily and shared, so a query only computes what it uses.
"""

from __future__ import annotations

from feedloom.sources.tables import small_frame

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.config import LOAD_TS_FORMAT, IngestConfig, RunContext
from feedloom.operators import messages as M
from feedloom.sources import landing
from feedloom.sources.tables import ParquetFolder, entity_tables

LEDGER_SCHEMA = "id string, date_ string, process__id string, load_ts string"


class Inputs:
    def __init__(self, spark: SparkSession, folder: str, config: IngestConfig | None = None):
        self.spark = spark
        self.folder = folder
        self.config = config or IngestConfig()
        self.stored = ParquetFolder(spark, folder)
        self.files, self.lines = landing.load_landing(spark, folder)

    @cached_property
    def ledger(self) -> DataFrame:
        df = self.stored.read_or_none("load_ledger")
        return df if df is not None else small_frame(self.spark, [], LEDGER_SCHEMA)

    @cached_property
    def batches(self) -> DataFrame:
        return landing.list_batches(self.files)

    @cached_property
    def pending(self) -> DataFrame:
        return landing.pending_batches(self.batches, self.ledger)

    @cached_property
    def chosen(self) -> DataFrame:
        return landing.limit_batches(self.pending, self.config.max_batches)

    def messages_of(self, directories: DataFrame | None = None) -> DataFrame:
        """Messages in the readable files of the given directories (column batch_dir), or of all, spread for parsing."""
        lines = landing.all_readable_lines(self.files, self.lines) if directories is None else (
            landing.lines_of_directories(self.files, self.lines, directories))
        n_bytes = landing.readable_bytes(self.files, directories)
        return M.spread_by_position(landing.split_messages(lines, self.config.record_marker), n_bytes)

    @cached_property
    def messages_all(self) -> DataFrame:
        return self.messages_of()

    @cached_property
    def messages_pending(self) -> DataFrame:
        return self.messages_of(self.pending)

    @cached_property
    def parsed_all(self) -> DataFrame:
        return M.parse_messages(self.messages_all, self.config)

    @cached_property
    def parsed_pending(self) -> DataFrame:
        return M.parse_messages(self.messages_pending, self.config)

    @cached_property
    def entity_tables(self) -> list[str]:
        return entity_tables(self.stored)

    def entity_history(self, parsed: DataFrame | None = None, exclude_run: str | None = None) -> DataFrame | None:
        """(storage_table, sha_key) of every stored entity table; joins keep only the run's tables."""
        return history_of(self.stored, self.entity_tables, *([] if exclude_run is None else [exclude_run]))

    def pending_run(self, run_id: str | None = None, load_ts: str | None = None) -> RunContext:
        """Run identity for all pending directories as one run, derived from them unless given."""
        return self._run_for(self.pending, run_id, load_ts)

    def chosen_run(self, run_id: str | None = None, load_ts: str | None = None) -> RunContext:
        """Run identity for the directories that the next run loads."""
        return self._run_for(self.chosen, run_id, load_ts)

    def _run_for(self, dirs: DataFrame, run_id: str | None, load_ts: str | None) -> RunContext:
        rows = dirs.agg(F.collect_list("batch_dir").alias("d"), F.max("date_ts").alias("t")).collect()[0]
        directories = rows["d"] or []
        ts = load_ts or (rows["t"].strftime(LOAD_TS_FORMAT) if rows["t"] is not None else "1970-01-01 00:00:00")
        if run_id is None:
            return RunContext.for_directories(directories, ts)
        return RunContext(run_id, ts)


def history_of(store, names, *exclude_runs: str) -> DataFrame | None:
    """(storage_table, sha_key) of the given stored tables that exist, without the rows of some runs."""
    parts = []
    for name in sorted(set(names)):
        df = store.read_or_none(name)
        if df is None or "sha_key" not in df.columns:
            continue
        rows = df
        if exclude_runs:
            rows = rows.where(F.col("process__id").isNull() | ~F.col("process__id").isin(*exclude_runs))
        parts.append(rows.select(F.lit(name).alias("storage_table"), F.col("sha_key")))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
