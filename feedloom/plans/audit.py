"""Audits of what earlier loads stored: ledger, entity tables and side tables.

Duplicate detection relies on the stored fingerprints and incremental loading on the ledger; these
queries check both and summarize what was set aside. Every aggregate groups by a run, table or key with
map-side combining, so one huge run or table does not collect into a single task.
"""

from __future__ import annotations

from feedloom.sources.tables import session_setting, small_frame, written_once

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.config import BAD_RECORDS, DUPLICATE_RECORDS, LEDGER
from feedloom.functions.jsonparse import REPEATED_KEYS, with_last_wins, with_strict_entries, with_strict_typed_entries
from feedloom.operators import messages as M
from feedloom.plans.inputs import Inputs
from feedloom.sources import landing

STORED_TABLES = ("account", "contact", BAD_RECORDS, DUPLICATE_RECORDS, LEDGER)


def _union(parts: list[DataFrame], schema: str, spark: SparkSession) -> DataFrame:
    if not parts:
        return small_frame(spark, [], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_run(inp: Inputs) -> str | None:
    """The run id of the most recent ledger row, the default run of the read-back queries."""
    row = inp.ledger.orderBy(F.col("load_ts").desc(), F.col("process__id").desc()).select("process__id").first()
    return row["process__id"] if row else None


def column_fill_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored entity table and column: rows, NULLs, empty texts and filled values, in one pass a table."""
    inp = Inputs(spark, folder)
    parts = []
    for name in inp.entity_tables:
        df = inp.stored.read(name)
        aggs = [F.count(F.lit(1)).alias("_n")]
        for i, c in enumerate(df.columns):
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"_null_{i}"))
            aggs.append(F.count_if(F.col(c).cast("string") == "").alias(f"_empty_{i}"))
        counts = df.agg(*aggs)
        rows = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"_null_{i}").alias("n_null"),
                        F.col(f"_empty_{i}").alias("n_empty"),
                    )
                    for i, c in enumerate(df.columns)
                ]
            )
        )
        parts.append(
            counts.select(F.lit(name).alias("table_name"), F.col("_n").alias("n_rows"), rows.alias("r")).select(
                "table_name",
                F.col("r.column_name").alias("column_name"),
                "n_rows",
                F.col("r.n_null").alias("n_null"),
                F.col("r.n_empty").alias("n_empty"),
                (F.col("n_rows") - F.col("r.n_null") - F.col("r.n_empty")).alias("n_filled"),
            )
        )
    return _union(parts, "table_name string, column_name string, n_rows bigint, n_null bigint, n_empty bigint, n_filled bigint", spark)


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed messages set aside, by reason and table (from the snapshot's entity name when present)."""
    bad = Inputs(spark, folder).stored.read(BAD_RECORDS)
    texts = with_strict_entries(bad, "entitystring", "_e")
    typed = with_strict_typed_entries(texts, "entitystring", "_t")
    known = with_last_wins(with_last_wins(typed, "_e", "_eu", False), "_t", "_tu", False)
    name = F.try_element_at(F.map_from_entries("_eu"), F.lit("entitylogicalname"))
    kind = F.try_element_at(F.map_from_entries("_tu"), F.lit("entitylogicalname"))
    table = F.when((kind == "string") & (name != ""), F.lower(name))
    counts = known.groupBy("reason", table.alias("table_name")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("process__id").alias("n_runs"),
        F.max("load_ts").alias("last_load_ts"),
    )
    with session_setting(spark, REPEATED_KEYS, "true"):
        return written_once(counts, "quarantine-summary")


def duplicate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicates set aside per table and reason: rows, distinct fingerprints, most rows of one fingerprint."""
    dup = Inputs(spark, folder).stored.read(DUPLICATE_RECORDS)
    per_sha = dup.groupBy(F.lower("entitylogicalname").alias("table_name"), "reason", "sha_key").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_sha.groupBy("table_name", "reason").agg(
        F.sum("n").alias("n_rows"),
        F.count("sha_key").alias("n_distinct_sha"),
        F.max("n").alias("max_per_sha"),
    )


def _rows_per_run(inp: Inputs, names) -> DataFrame:
    parts = [inp.stored.read(n).groupBy("process__id").agg(F.count(F.lit(1)).alias("n")) for n in names if inp.stored.exists(n)]
    return _union(parts, "process__id string, n bigint", inp.spark).groupBy("process__id").agg(F.sum("n").alias("n"))


def run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Committed runs: directories, first load time and rows left in entity and side tables."""
    inp = Inputs(spark, folder)
    runs = inp.ledger.groupBy("process__id").agg(
        F.countDistinct("id").alias("n_dirs"), F.min("load_ts").alias("first_load_ts")
    )
    loaded = _rows_per_run(inp, inp.entity_tables).withColumnRenamed("n", "n_loaded")
    bad = _rows_per_run(inp, [BAD_RECORDS]).withColumnRenamed("n", "n_bad")
    dup = _rows_per_run(inp, [DUPLICATE_RECORDS]).withColumnRenamed("n", "n_duplicate")
    out = runs.join(loaded, "process__id", "left").join(bad, "process__id", "left").join(dup, "process__id", "left")
    return out.select(
        "process__id", "n_dirs", "first_load_ts",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_loaded", "n_bad", "n_duplicate")],
    )


def uncommitted_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs that wrote rows but never committed the ledger, per table: candidates for a resume or a clean-up."""
    inp = Inputs(spark, folder)
    parts = []
    for name in [*inp.entity_tables, BAD_RECORDS, DUPLICATE_RECORDS]:
        df = inp.stored.read_or_none(name)
        if df is not None:
            parts.append(df.groupBy("process__id").agg(
                F.count(F.lit(1)).alias("n_rows"), F.min("load_ts").alias("min_load_ts"), F.max("load_ts").alias("max_load_ts"),
            ).select("process__id", F.lit(name).alias("table_name"), "n_rows", "min_load_ts", "max_load_ts"))
    rows = _union(parts, "process__id string, table_name string, n_rows bigint, min_load_ts string, max_load_ts string", spark)
    return rows.where("process__id is not null").join(inp.ledger.select("process__id").distinct(), "process__id", "left_anti")


def history_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Stored fingerprints checked: repeats, digests that do not match their text, rows of uncommitted runs."""
    inp = Inputs(spark, folder)
    committed = inp.ledger.select("process__id").distinct().withColumn("_committed", F.lit(True))
    parts = []
    for name in inp.entity_tables:
        df = inp.stored.read(name).select("process__id", "sha_key", "sha_key2").join(committed, "process__id", "left")
        per_sha = df.groupBy("sha_key").agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(~F.col("sha_key").eqNullSafe(F.sha2("sha_key2", 256))).alias("bad"),
            F.count_if(F.col("_committed").isNull()).alias("unc"),
        )
        parts.append(per_sha.agg(
            F.lit(name).alias("table_name"),
            F.sum("n").cast("bigint").alias("n_rows"),
            F.count("sha_key").alias("n_distinct_sha"),
            F.sum("bad").cast("bigint").alias("n_bad_digest"),
            F.sum("unc").cast("bigint").alias("n_uncommitted"),
        ))
    out = _union(parts, "table_name string, n_rows bigint, n_distinct_sha bigint, n_bad_digest bigint, n_uncommitted bigint", spark)
    return out.select("table_name", "n_rows", "n_distinct_sha", (F.col("n_rows") - F.col("n_distinct_sha")).alias("n_extra"),
                      "n_bad_digest", "n_uncommitted")


def ledger_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger ids committed more than once or naming directories no longer listed."""
    inp = Inputs(spark, folder)
    listed = inp.batches.select(F.col("batch_dir").alias("id")).withColumn("listed", F.lit(True))
    per_id = inp.ledger.groupBy("id").agg(F.count(F.lit(1)).alias("n_commits"), F.countDistinct("process__id").alias("n_runs"))
    out = per_id.join(listed, "id", "left").withColumn("listed", F.coalesce("listed", F.lit(False)))
    return out.where((F.col("n_commits") > 1) | ~F.col("listed"))


def file_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Readable files whose recorded size differs from the bytes of their lines (each plus a newline)."""
    inp = Inputs(spark, folder)
    per_file = inp.lines.groupBy("file_path").agg(
        F.sum(F.octet_length("value") + 1).cast("bigint").alias("line_bytes"), F.count(F.lit(1)).alias("n_lines")
    )
    files = landing.readable_files(inp.files).select("file_path", "size_bytes")
    out = files.join(per_file, "file_path", "left").select(
        "file_path", "size_bytes",
        F.coalesce("line_bytes", F.lit(0)).cast("bigint").alias("line_bytes"),
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
    )
    return out.where(F.col("line_bytes") != F.col("size_bytes"))


def late_files(inp: Inputs) -> DataFrame:
    """Readable files modified after the first load of their already loaded directory."""
    first = inp.ledger.groupBy(F.col("id").alias("batch_dir")).agg(
        F.min(F.to_timestamp("load_ts", "yyyy-MM-dd HH:mm:ss")).alias("first_load_ts")
    )
    files = landing.readable_files(inp.files).join(first, "batch_dir")
    return files.where(F.col("modified_ts") > F.col("first_load_ts"))


def late_file_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Data files that landed in loaded directories after their load, with the messages they hold."""
    inp = Inputs(spark, folder)
    late = late_files(inp)
    msgs = landing.split_messages(landing.lines_of_files(inp.lines, late), inp.config.record_marker)
    counts = msgs.groupBy("file_path").agg(F.count(F.lit(1)).alias("n_messages"))
    return late.join(counts, "file_path", "left").select(
        "file_path", "batch_dir", "modified_ts", "first_load_ts",
        F.coalesce("n_messages", F.lit(0)).cast("bigint").alias("n_messages"),
    )


def scan_loaded(spark: SparkSession, folder: str) -> DataFrame:
    """Stored tables that exist: each column with its position and the table's row count."""
    inp = Inputs(spark, folder)
    cols, counts = [], []
    for name in STORED_TABLES:
        df = inp.stored.read_or_none(name)
        if df is None:
            continue
        cols += [(name, i + 1, c) for i, c in enumerate(df.columns)]
        counts.append(df.select(F.lit(name).alias("table_name")).groupBy("table_name").agg(F.count(F.lit(1)).alias("n_rows")))
    layout = small_frame(spark, cols, "table_name string, position int, column_name string")
    return layout.join(_union(counts, "table_name string, n_rows bigint", spark), "table_name")


def rows_of_run(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Rows one run wrote to the stored entity tables (default: the latest run in the ledger)."""
    inp = Inputs(spark, folder)
    run_id = run_id if run_id is not None else latest_run(inp)
    parts = [
        inp.stored.read(n).where(F.col("process__id") == F.lit(run_id)).select(
            F.lit(n).alias("table_name"), "message__id", "load_ts", "sha_key", "sha_key2")
        for n in inp.entity_tables
    ]
    return _union(parts, "table_name string, message__id string, load_ts string, sha_key string, sha_key2 string", spark)


def count_loaded_in(store, run_id: str, names) -> DataFrame:
    """Rows with process__id = run_id per table; 0 for a table that does not exist."""
    spark = store.spark
    parts, missing = [], []
    for n in names:
        df = store.read_or_none(n)
        if df is None:
            missing.append(n)
            continue
        parts.append(df.where(F.col("process__id") == F.lit(run_id)).agg(F.count(F.lit(1)).alias("count_loaded"))
                     .select(F.lit(n).alias("table_name"), "count_loaded"))
    if missing:
        parts.append(small_frame(spark, [(n, 0) for n in missing], "table_name string, count_loaded bigint"))
    return _union(parts, "table_name string, count_loaded bigint", spark)


def count_loaded(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """How many rows one run left in each table it may have written (default: the latest run)."""
    inp = Inputs(spark, folder)
    run_id = run_id if run_id is not None else latest_run(inp)
    names = list(dict.fromkeys(list(inp.entity_tables) + ["account", "contact", BAD_RECORDS, DUPLICATE_RECORDS]))
    return count_loaded_in(inp.stored, run_id, names)


def report(input_counts: DataFrame, loaded: DataFrame) -> DataFrame:
    """Load report: messages in per table against rows stored, with the side tables as extra rows.

    ``input_counts``: (table_name, storage_table, count); ``loaded``: (table_name, count_loaded) keyed by
    storage table name.
    """
    named = input_counts.where(F.col("table_name").isNotNull())
    with_loaded = named.join(loaded.withColumnRenamed("table_name", "storage_table"), "storage_table", "left").select(
        F.col("table_name").alias("entitylogicalname"), "count",
        F.coalesce("count_loaded", F.lit(0)).cast("bigint").alias("count_loaded"),
    )
    unnamed = input_counts.where(F.col("table_name").isNull()).select(
        F.lit(None).cast("string").alias("entitylogicalname"), "count", F.lit(None).cast("bigint").alias("count_loaded"))
    sides = loaded.where(F.col("table_name").isin(BAD_RECORDS, DUPLICATE_RECORDS)).select(
        F.col("table_name").alias("entitylogicalname"), F.lit(None).cast("bigint").alias("count"), "count_loaded")
    out = with_loaded.unionByName(unnamed).unionByName(sides)
    return out.withColumn("difference", F.col("count") - F.col("count_loaded"))


def load_report(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """For a committed run: messages in per table against rows stored, exposing losses and late arrivals."""
    inp = Inputs(spark, folder)
    run_id = run_id if run_id is not None else latest_run(inp)
    dirs = inp.ledger.where(F.col("process__id") == F.lit(run_id)).select(F.col("id").alias("batch_dir")).distinct()
    msgs = inp.messages_of(dirs)
    env = M.routed(M.parse_envelopes(msgs)).where("envelope_ok")
    counts = env.groupBy("table_name", "storage_table").agg(F.count(F.lit(1)).alias("count"))
    names = [r["storage_table"] for r in counts.where(F.col("storage_table").isNotNull()).select("storage_table").collect()]
    loaded = count_loaded_in(inp.stored, run_id, list(dict.fromkeys(names + [BAD_RECORDS, DUPLICATE_RECORDS])))
    return report(counts, loaded)


def current_record_state(spark: SparkSession, folder: str) -> DataFrame:
    """Latest stored state of each business record, without those deleted since their last change.

    Changes are ordered by modifiedon, then load time and message id. Deletes carry no modifiedon: one counts as later
    than all changes loaded with it or before it. ``state`` holds the record's fields as JSON. The latest change is
    taken with a grouped max_by, so a record with very many changes is combined map-side instead of sorted in one task.
    """
    inp = Inputs(spark, folder)
    parts = []
    lineage = ["eventtype", "message__id", "process__id", "load_ts", "sha_key"]
    for name in inp.entity_tables:
        df = inp.stored.read(name)
        rid = name + "id"
        if rid not in df.columns:
            continue
        modified = F.col("modifiedon") if "modifiedon" in df.columns else F.lit(None).cast("string")
        deleted = F.col("eventtype").eqNullSafe(F.lit("Delete"))
        fields = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns if c not in lineage]))
        state = F.struct(modified.alias("modifiedon"), *lineage, fields.alias("state"))
        order = F.when(~deleted, F.struct(modified.alias("m"), "load_ts", "message__id", "sha_key"))
        latest = df.where(F.col(rid).isNotNull() & (F.col(rid) != "")).groupBy(F.col(rid).alias("record_id")).agg(
            F.max_by(state, order).alias("s"), F.count(F.lit(1)).alias("n_changes"),
            F.max(F.when(deleted, F.col("load_ts"))).alias("deleted_ts"), F.max(F.when(~deleted, F.col("load_ts"))).alias("changed_ts"))
        live = latest.where("changed_ts is not null and (deleted_ts is null or deleted_ts < changed_ts)")
        parts.append(live.select(F.lit(name).alias("table_name"), "record_id", "s.*", "n_changes"))
    schema = ("table_name string, record_id string, modifiedon string, eventtype string, message__id string, "
              "process__id string, load_ts string, sha_key string, state string, n_changes bigint")
    return _union(parts, schema, spark)


# SQL stating what these queries return (DuckDB, tables registered as views under their names), used by the tests.

LEDGER_ANOMALIES_SQL = """
WITH listed AS (
  SELECT DISTINCT batch_dir FROM landing_files
  WHERE file_name NOT LIKE '\\_%' ESCAPE '\\' AND file_name NOT LIKE '.%' AND size_bytes > 0)
SELECT id, count(*) AS n_commits, count(DISTINCT process__id) AS n_runs,
       id IN (SELECT batch_dir FROM listed) AS listed
FROM load_ledger GROUP BY id
HAVING count(*) > 1 OR id NOT IN (SELECT batch_dir FROM listed)
"""

FILE_SIZE_MISMATCH_SQL = """
WITH per_file AS (
  SELECT file_path, sum(strlen(value) + 1) AS line_bytes, count(*) AS n_lines FROM landing_lines GROUP BY file_path)
SELECT f.file_path, f.size_bytes, CAST(coalesce(p.line_bytes, 0) AS BIGINT) AS line_bytes,
       CAST(coalesce(p.n_lines, 0) AS BIGINT) AS n_lines
FROM landing_files f LEFT JOIN per_file p ON f.file_path = p.file_path
WHERE f.file_name NOT LIKE '\\_%' ESCAPE '\\' AND f.file_name NOT LIKE '.%' AND f.size_bytes > 0
  AND coalesce(p.line_bytes, 0) <> f.size_bytes
"""

DUPLICATE_SUMMARY_SQL = """
WITH per_sha AS (
  SELECT lower(entitylogicalname) AS table_name, reason, sha_key, count(*) AS n
  FROM duplicate_records GROUP BY 1, 2, 3)
SELECT table_name, reason, CAST(sum(n) AS BIGINT) AS n_rows, count(sha_key) AS n_distinct_sha, max(n) AS max_per_sha
FROM per_sha GROUP BY 1, 2
"""

HISTORY_INTEGRITY_SQL = """
WITH t AS (
  SELECT 'account' AS table_name, process__id, sha_key, sha_key2 FROM account
  UNION ALL SELECT 'contact', process__id, sha_key, sha_key2 FROM contact)
SELECT table_name, count(*) AS n_rows, count(DISTINCT sha_key) AS n_distinct_sha,
       count(*) - count(DISTINCT sha_key) AS n_extra,
       count(*) FILTER (WHERE sha_key IS DISTINCT FROM sha256(sha_key2)) AS n_bad_digest,
       count(*) FILTER (WHERE process__id NOT IN (SELECT process__id FROM load_ledger)) AS n_uncommitted
FROM t GROUP BY table_name
"""

RUN_HISTORY_SQL = """
WITH loaded AS (
  SELECT process__id, count(*) AS n FROM (SELECT process__id FROM account UNION ALL SELECT process__id FROM contact)
  GROUP BY 1),
bad AS (SELECT process__id, count(*) AS n FROM bad_records GROUP BY 1),
dup AS (SELECT process__id, count(*) AS n FROM duplicate_records GROUP BY 1)
SELECT r.process__id, r.n_dirs, r.first_load_ts,
       CAST(coalesce(l.n, 0) AS BIGINT) AS n_loaded, CAST(coalesce(b.n, 0) AS BIGINT) AS n_bad,
       CAST(coalesce(d.n, 0) AS BIGINT) AS n_duplicate
FROM (SELECT process__id, count(DISTINCT id) AS n_dirs, min(load_ts) AS first_load_ts FROM load_ledger GROUP BY 1) r
LEFT JOIN loaded l USING (process__id) LEFT JOIN bad b USING (process__id) LEFT JOIN dup d USING (process__id)
"""

LATEST_RUN_SQL = "(SELECT process__id FROM load_ledger ORDER BY load_ts DESC, process__id DESC LIMIT 1)"

ROWS_OF_LATEST_RUN_SQL = """
SELECT 'account' AS table_name, message__id, load_ts, sha_key, sha_key2 FROM account
WHERE process__id = """ + LATEST_RUN_SQL + """
UNION ALL
SELECT 'contact', message__id, load_ts, sha_key, sha_key2 FROM contact WHERE process__id = """ + LATEST_RUN_SQL

COUNT_LOADED_LATEST_RUN_SQL = """
SELECT 'account' AS table_name, count(*) AS count_loaded FROM account WHERE process__id = """ + LATEST_RUN_SQL + """
UNION ALL SELECT 'contact', count(*) FROM contact WHERE process__id = """ + LATEST_RUN_SQL + """
UNION ALL SELECT 'bad_records', count(*) FROM bad_records WHERE process__id = """ + LATEST_RUN_SQL + """
UNION ALL SELECT 'duplicate_records', count(*) FROM duplicate_records WHERE process__id = """ + LATEST_RUN_SQL

STORED_LAYOUT_SQL = """
WITH n AS (
  SELECT 'account' AS table_name, count(*) AS n_rows FROM account
  UNION ALL SELECT 'contact', count(*) FROM contact
  UNION ALL SELECT 'bad_records', count(*) FROM bad_records
  UNION ALL SELECT 'duplicate_records', count(*) FROM duplicate_records
  UNION ALL SELECT 'load_ledger', count(*) FROM load_ledger)
SELECT c.table_name, CAST(c.ordinal_position AS INTEGER) AS position, c.column_name, n.n_rows
FROM information_schema.columns c JOIN n ON c.table_name = n.table_name
"""
