"""Repairs of a store that loads have left: rows of runs that never committed, and messages set aside too early.

Both move or remove rows of stored tables. A stop midway loses nothing and stores nothing twice: calling the same repair
again finishes it. As with loads, one job writes a store at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.config import (
    BAD_DISPOSITIONS,
    BAD_ENVELOPE,
    BAD_RECORDS,
    BAD_RECORDS_COLUMNS,
    DUPLICATE_DISPOSITIONS,
    DUPLICATE_RECORDS,
    DUPLICATE_RECORDS_COLUMNS,
    LEDGER,
    LOADED,
    NO_ENTITY,
    IngestConfig,
)
from feedloom.operators import classify as C
from feedloom.operators import messages as M
from feedloom.operators import schema as S
from feedloom.plans import ingest
from feedloom.plans.inputs import Inputs, history_of
from feedloom.sources.tables import TableStore, entity_tables, scratch_location, small_frame

ROLL_BACK_SCHEMA = "table_name string, n_before bigint, n_removed bigint, n_after bigint, n_gone bigint"

#: Property of bad_records that names the staged messages of a reload until it has finished.
RELOAD_PROPERTY = "feedloom.reload"


def uncommitted_rows(table: DataFrame, ledger: DataFrame, keep_runs: Sequence[str] = ()) -> list[str]:
    """Ids of the runs that left rows in the table but are not in the ledger, except those to keep."""
    runs = table.select("process__id").distinct().join(ledger.select("process__id"), "process__id", "left_anti")
    return sorted(r["process__id"] for r in runs.where("process__id is not null").collect() if r["process__id"] not in keep_runs)


def roll_back(store: TableStore, keep_runs: Sequence[str] = ()) -> DataFrame:
    """Remove all rows of runs that never committed from the entity tables and both side tables.

    Their directories are still pending, so they can load afresh. ``keep_runs`` names runs to spare, such as extra runs
    that commit no directory. A table without such rows is not touched; any other is written anew without them, in
    place of the old content all at once. Only run ids pass through the driver.

    Returns one row per table: n_before, n_removed and n_after count its rows, and n_gone the fingerprints that no
    remaining row holds (NULL for the side tables).
    """
    ledger = store.read(LEDGER)
    entities = entity_tables(store)
    report = []
    for name in [*entities, *(t for t in (BAD_RECORDS, DUPLICATE_RECORDS) if store.exists(t))]:
        rows = store.read(name)
        runs = uncommitted_rows(rows, ledger, keep_runs)
        n_before, n_gone = rows.count(), 0
        if runs:
            of_runs = F.coalesce(F.col("process__id").isin(*runs), F.lit(False))
            if name in entities:
                kept = rows.where(~of_runs).select("sha_key")
                n_gone = rows.where(of_runs & F.col("sha_key").isNotNull()).select("sha_key").distinct().join(kept, "sha_key", "left_anti").count()
            n_removed = rows.where(of_runs).count()
            store.replace(name, rows.where(~of_runs))
        else:
            n_removed = 0
        report.append((name, n_before, n_removed, store.read(name).count(), n_gone if name in entities else None))
    return small_frame(store.spark, report, ROLL_BACK_SCHEMA)


def _classify_quarantine(store: TableStore, config: IngestConfig, path: str) -> None:
    """Write the messages in bad_records with today's dispositions to ``path``; fingerprints stored by now count.

    Each row keeps the columns of bad_records, its old reason among them as ``old_reason``.
    """
    rows = store.read(BAD_RECORDS).select(F.col("entitystring").alias("raw"), "process__id", "load_ts", F.col("reason").alias("old_reason"))
    spread = rows.withColumn("row_id", F.monotonically_increasing_id()).repartition("row_id")
    parsed = M.with_payload(M.routed(M.restore_snapshots(M.parse_envelopes(spread))), config)
    parsed = ingest._stage(parsed, f"{path}/parsed")
    C.classify(parsed, history_of(store, entity_tables(store)), "load_ts", ["row_id"]).write.parquet(f"{path}/classified")


def _same_change(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Stored rows that share run and fingerprint with any of the given ones."""
    return stored.join(rows.select("process__id", "sha_key").distinct(), ["process__id", "sha_key"], "left_semi").select(*rows.columns)


def reload(store: TableStore, config: IngestConfig | None = None, stop_after: int | None = None) -> DataFrame:
    """Load the messages in bad_records that pass today's checks; only those that still fail stay there.

    Rows that leave keep their run id and load time, so they still belong to the run that read them. The messages are
    classified once and staged, and bad_records names the staged copy until the reload has finished. A call after a stop
    goes on from there: it appends to each table only what is missing, then takes the rows out of bad_records in one step.

    Returns one row per table_name and disposition with n_rows; table_name is NULL where a message names no table.
    """
    config = config or IngestConfig()
    spark, writes = store.spark, ingest._WriteCounter(stop_after)
    path = store.property(BAD_RECORDS, RELOAD_PROPERTY)
    if path is None:
        path = f"{store.location}/_runs/reload/{uuid.uuid4().hex}"
        _classify_quarantine(store, config, path)
        staged = spark.read.parquet(f"{path}/classified")
        moved = ingest.duplicate_record_rows(staged.where(F.col("disposition").isin(*DUPLICATE_DISPOSITIONS)), None)
        if not store.exists(DUPLICATE_RECORDS):
            store.create(DUPLICATE_RECORDS, DUPLICATE_RECORDS_COLUMNS)
        # With the rows stored before, a later call can tell those that this reload has written.
        moved.unionByName(_same_change(store.read(DUPLICATE_RECORDS), moved)).write.parquet(f"{path}/duplicates")
        store.set_property(BAD_RECORDS, RELOAD_PROPERTY, path)
    staged = spark.read.parquet(f"{path}/classified")
    loaded = staged.where(F.col("disposition") == LOADED)
    counts = staged.groupBy("table_name", "disposition").agg(F.count(F.lit(1)).alias("n_rows")).collect()

    needed = S.needed_columns(loaded).collect()
    layouts, created, n_stored = {}, set(), 0
    for table in sorted({r["storage_table"] for r in needed}):
        sources = ingest.column_sources([r for r in needed if r["storage_table"] == table])
        layouts[table], is_new = ingest.fit_table(store, table, sources)
        created |= {table} if is_new else set()
        rows = loaded.where(F.col("storage_table") == table)
        missing = rows.join(store.read(table).select("sha_key"), "sha_key", "left_anti")
        writes.before_write()
        store.append(table, ingest.align_rows(missing, layouts[table], sources, None, config.null_token))
        n_stored += store.read(table).join(rows.select("sha_key"), "sha_key", "left_semi").count()
    ingest.publish_schemas(store, layouts, created)

    duplicates = spark.read.parquet(f"{path}/duplicates")
    writes.before_write()
    store.append(DUPLICATE_RECORDS, duplicates.exceptAll(_same_change(store.read(DUPLICATE_RECORDS), duplicates)))
    n_missing = duplicates.exceptAll(_same_change(store.read(DUPLICATE_RECORDS), duplicates)).count()

    leaving = staged.where(~F.col("disposition").isin(*BAD_DISPOSITIONS)).select(
        F.col("raw").alias("entitystring"), "process__id", "load_ts", F.col("old_reason").alias("reason"))
    n_failing = sum(r["n_rows"] for r in counts if r["disposition"] in BAD_DISPOSITIONS)
    n_moved = sum(r["n_rows"] for r in counts if r["disposition"] in DUPLICATE_DISPOSITIONS)
    n_read = sum(r["n_rows"] for r in counts)
    if n_read != n_stored + n_moved - n_missing + n_failing:
        raise ingest.ReconcileFailed(
            f"read {n_read} messages set aside, but {n_stored} are loaded, {n_moved - n_missing} are duplicates and {n_failing} still fail")
    writes.before_write()
    identity = F.sha2(F.to_json(F.struct(*BAD_RECORDS_COLUMNS)), 256)
    left = leaving.select(identity.alias("_identity")).distinct()
    if n_read > n_failing:
        store.replace(BAD_RECORDS, store.read(BAD_RECORDS).withColumn("_identity", identity).join(left, "_identity", "left_anti"))
    store.unset_property(BAD_RECORDS, RELOAD_PROPERTY)

    rows = small_frame(spark, [(None if r["disposition"] in (BAD_ENVELOPE, NO_ENTITY) else r["table_name"], r["disposition"], r["n_rows"])
                               for r in counts], "table_name string, disposition string, n_rows bigint")
    return rows.groupBy("table_name", "disposition").agg(F.sum("n_rows").alias("n_rows"))


def _copied(spark: SparkSession, folder: str, purpose: str) -> TableStore:
    """A new store with the rows of a folder's ledger, entity tables and side tables."""
    inp = Inputs(spark, folder)
    store = TableStore(spark, scratch_location(spark, purpose))
    store.copy_from(inp.stored, [LEDGER, *inp.entity_tables, BAD_RECORDS, DUPLICATE_RECORDS])
    return store


def roll_back_uncommitted(spark: SparkSession, folder: str, keep_runs: Sequence[str] = ()) -> DataFrame:
    """Rows removed per table when all runs that never committed are rolled back, on a copy of the folder's tables."""
    return roll_back(_copied(spark, folder, "roll_back"), keep_runs)


def reload_quarantined(spark: SparkSession, folder: str) -> DataFrame:
    """What becomes of the messages set aside when they are judged again, on a copy of the folder's tables."""
    return reload(_copied(spark, folder, "reload"))
