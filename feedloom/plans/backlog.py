"""Queries over the landing backlog: what the next loads would read, parse, route and decide.

Each function takes a session and the folder of stored tables and returns a DataFrame. "Pending" means
the batch directories the ledger does not hold yet, all of them treated as one run; "all" means every
readable file in every directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.config import BAD_ENVELOPE, BAD_PAYLOAD, NO_ENTITY
from feedloom.operators import classify as C
from feedloom.operators import messages as M
from feedloom.operators import quality as Q
from feedloom.operators import schema as S
from feedloom.plans.inputs import Inputs
from feedloom.sources import landing
from feedloom.sources.tables import written_once

POS = list(M.POSITION)

# What a message's disposition depends on, besides its place and text.
CLASSIFIED_BY = ("envelope_ok", "table_name", "storage_table", "payload_ok", "messageid", "sha_key")


def list_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Batch directories with their date, file count and bytes, ready for incremental selection."""
    return Inputs(spark, folder).batches


def pending_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Listed directories the ledger does not hold yet."""
    return Inputs(spark, folder).pending.select("batch_dir", "date_ts")


def limit_batches(spark: SparkSession, folder: str, max_batches: int = 3) -> DataFrame:
    """The oldest pending directories one run loads, at most ``max_batches``."""
    inp = Inputs(spark, folder)
    return landing.limit_batches(inp.pending, max_batches).select("batch_dir", "date_ts", "batch_rank")


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the readable files in the directories the next run loads, blank lines included."""
    inp = Inputs(spark, folder)
    return landing.lines_of_directories(inp.files, inp.lines, inp.chosen).select(
        "file_path", "batch_dir", "line_no", "value"
    )


def split_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Message texts of every readable file, cut before each envelope marker."""
    return Inputs(spark, folder).messages_all


def parse_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Envelope fields of every message; malformed ones flagged with all fields NULL."""
    env = M.parse_envelopes(Inputs(spark, folder).messages_all)
    return env.select(*POS, "envelope_ok", "entitydata", "entitylogicalname", "eventtype", "messageid", "extras")


def parse_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Strict payload check of every well-formed envelope, with the count of distinct lower-cased keys."""
    p = Inputs(spark, folder).parsed_all.where("envelope_ok")
    return p.select(*POS, "payload_ok", F.when(F.col("payload_ok"), F.col("n_keys")).alias("n_keys"))


def normalize_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """One row per message and lower-cased payload key, with its value text (last spelling wins)."""
    p = Inputs(spark, folder).parsed_all.where("payload_ok")
    return M.exploded_payload(p).select(*POS, "key", "value")


def fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical fingerprint of every message whose payload parsed."""
    p = Inputs(spark, folder).parsed_all.where("payload_ok")
    return p.select(*POS, F.lower("entitylogicalname").alias("table_name"), "sha_key", "sha_key2")


def attach_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Envelope fields with the normalized payload map; NULL payload when it did not parse."""
    p = Inputs(spark, folder).parsed_all.where("envelope_ok")
    return p.select(*POS, "entitylogicalname", "eventtype", "messageid", M.payload_map().alias("payload"))


def project_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """The envelope columns entity tables store, message id renamed."""
    p = M.parse_envelopes(Inputs(spark, folder).messages_all).where("envelope_ok")
    return Q.project_envelope(p).select(*POS, "entitylogicalname", "eventtype", "message__id")


def route_by_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Table name and safe storage table of every named message."""
    p = M.routed(M.parse_envelopes(Inputs(spark, folder).messages_all))
    return p.where(F.col("table_name").isNotNull()).select(
        *POS, "entitylogicalname", "table_name", "storage_table"
    )


def divert_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Split well-formed envelopes on eventtype equal to Delete: diverted or kept."""
    p = M.parse_envelopes(Inputs(spark, folder).messages_all).where("envelope_ok")
    kept, diverted = Q.divert_rows(p, "eventtype", "Delete")
    return kept.select(*POS, F.lit("kept").alias("side")).unionByName(
        diverted.select(*POS, F.lit("diverted").alias("side"))
    )


def snapshot_rows(spark: SparkSession, folder: str, run_id: str | None = None, load_ts: str | None = None) -> DataFrame:
    """JSON snapshot of each well-formed pending message with the run's lineage."""
    inp = Inputs(spark, folder)
    run = inp.pending_run(run_id, load_ts)
    p = M.parse_envelopes(inp.messages_pending).where("envelope_ok")
    return p.select(*POS, M.snapshot(F.lit(run.run_id), F.lit(run.load_ts)).alias("entitystring"))


def stamp_lineage(spark: SparkSession, folder: str, run_id: str | None = None, load_ts: str | None = None) -> DataFrame:
    """Every message of the next run stamped with the run id and load time its written rows carry."""
    inp = Inputs(spark, folder)
    run = inp.chosen_run(run_id, load_ts)
    messages = inp.messages_of(inp.chosen)
    return Q.stamp_lineage(messages, run).select(*POS, "process__id", "load_ts")


def assign_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    """A row id unique within the run for every pending message."""
    return Q.assign_row_ids(Inputs(spark, folder).messages_pending).select(*POS, "row_id")


def sort_by_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed pending messages in ascending entity name, NULLs first."""
    p = M.parse_envelopes(Inputs(spark, folder).messages_pending).where("envelope_ok")
    return Q.sort_by_entity(p, *POS).select(*POS, "entitylogicalname")


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Message ids held by more than one well-formed pending message."""
    p = M.parse_envelopes(Inputs(spark, folder).messages_pending).where("envelope_ok")
    return Q.repeated_values(p, "messageid").select("messageid", "n_messages")


def list_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-empty entity names of the pending run, as written and as table names."""
    p = M.routed(M.parse_envelopes(Inputs(spark, folder).messages_pending))
    return (
        p.where(F.col("table_name").isNotNull())
        .groupBy("entitylogicalname")
        .agg(F.first("table_name").alias("table_name"), F.count(F.lit(1)).alias("n_messages"))
    )


def count_by_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per table among well-formed pending envelopes; unnamed ones under a NULL table."""
    p = M.routed(M.parse_envelopes(Inputs(spark, folder).messages_pending)).where("envelope_ok")
    return p.groupBy("table_name").agg(F.count(F.lit(1)).alias("n_messages"))


def discover_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per table of the pending run, the lower-cased payload keys seen and how many messages carry each."""
    return S.discover_keys(Inputs(spark, folder).parsed_pending)


def dedupe_within_run(spark: SparkSession, folder: str) -> DataFrame:
    """In-run duplicate flag per competing pending message; one survivor per (table, fingerprint)."""
    flags = C.within_run_flags(parsed_once(Inputs(spark, folder).parsed_pending))
    return flags.select(*POS, "table_name", "sha_key", "is_duplicate")


def dedupe_against_history(spark: SparkSession, folder: str) -> DataFrame:
    """For in-run survivors, whether their fingerprint is already stored in their table."""
    inp = Inputs(spark, folder)
    flags = C.within_run_flags(parsed_once(inp.parsed_pending)).where(~F.col("is_duplicate"))
    marked = C.mark_history(flags, inp.entity_history())
    return marked.select(*POS, "table_name", "sha_key", "in_history")


def parsed_once(parsed: DataFrame, *more: str) -> DataFrame:
    """Parsed messages written down with what classification needs and more columns, since it reads them twice."""
    return written_once(parsed.select(*POS, "batch_dir", "raw", *CLASSIFIED_BY, *more), "parsed")


def classify_pending(inp: Inputs, *more: str) -> DataFrame:
    """Pending messages with their disposition, the columns that decided it and more of the parsed ones."""
    return C.classify(parsed_once(inp.parsed_pending, *more), inp.entity_history())


def classify_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly one disposition for every pending message, checked against the stored tables."""
    c = classify_pending(Inputs(spark, folder))
    bad = F.col("disposition").isin(BAD_ENVELOPE, NO_ENTITY)
    return c.select(
        *POS,
        "batch_dir",
        F.when(bad, F.lit(None)).otherwise(F.col("table_name")).alias("table_name"),
        "sha_key",
        "disposition",
    )


def disposition_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Pending messages per batch directory, table and disposition."""
    c = classify_messages(spark, folder)
    return c.groupBy("batch_dir", "table_name", "disposition").agg(F.count(F.lit(1)).alias("n_messages"))


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per table of the pending run: messages read, with a parsed payload, left after in-run and after history dedupe.

    Messages that belong to no table are counted as read in a row without a table name.
    """
    d = F.col("disposition")
    named = F.col("table_name").isNotNull()
    return classify_pending(Inputs(spark, folder)).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("n_read"),
        F.count_if(named & (d != BAD_PAYLOAD)).alias("n_parsed"),
        F.count_if(named & d.isin("dup_history", "loaded")).alias("n_unique"),
        F.count_if(named & (d == "loaded")).alias("n_loaded"),
    )


def replay_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of already loaded directories that would load again if replayed."""
    inp = Inputs(spark, folder)
    committed = inp.ledger.select(F.col("id").alias("batch_dir")).distinct()
    msgs = inp.messages_of(committed)
    c = C.classify(parsed_once(M.parse_messages(msgs, inp.config)), inp.entity_history())
    return c.where(F.col("disposition") == "loaded").select(*POS, "table_name", "sha_key")


def loaded_pending(inp: Inputs) -> DataFrame:
    """Pending messages that would load, with all that their table rows are made of."""
    filled = classify_pending(inp, "entitylogicalname", "eventtype", "payload", "extra_fields")
    return filled.where(F.col("disposition") == "loaded").withColumn("sha_key2", M.canonical_fingerprint_text(inp.config))


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Columns the pending run's loaded messages need against the stored tables' columns."""
    inp = Inputs(spark, folder)
    loaded = loaded_pending(inp)
    needed = S.needed_columns(loaded)
    stored = S.stored_columns(spark, {n: inp.stored.columns(n) for n in inp.entity_tables})
    return S.schema_drift(needed, stored)


def storage_names(spark: SparkSession, folder: str) -> DataFrame:
    """Stored column name of every payload key and extra envelope field of the pending messages, per table."""
    p = Inputs(spark, folder).parsed_pending.where(F.col("envelope_ok") & F.col("table_name").isNotNull())
    source = F.when(F.col("kind") == "key", "payload").otherwise("envelope")
    return S.needed_columns(p).where("kind is not null").select("table_name", source.alias("source"), F.col("source_name").alias("name"), "column_name")


def flatten_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Long form of each table's flat rows: one row per message and table column, '' for absent keys."""
    inp = Inputs(spark, folder)
    named = inp.parsed_pending.where(F.col("payload_ok") & F.col("table_name").isNotNull())
    named = written_once(named.select(*POS, "table_name", "payload_ok", "payload"), "parsed")
    columns = S.discover_keys(named).select("table_name", F.col("key").alias("column_name"))
    m = named.select(*POS, "table_name", M.payload_map().alias("m"))
    out = m.join(columns, "table_name")
    return out.select(
        *POS,
        "table_name",
        "column_name",
        F.when(F.map_contains_key("m", F.col("column_name")), F.try_element_at("m", F.col("column_name")))
        .otherwise(F.lit(""))
        .alias("value"),
    )


# SQL stating what these queries return (DuckDB, tables registered as views under their names), used by the tests.

BATCH_LISTING_SQL = """
SELECT batch_dir, max(modified_ts) AS date_ts, strftime(max(modified_ts), '%Y-%m-%d') AS date_,
       count(*) AS n_files, CAST(sum(size_bytes) AS BIGINT) AS n_bytes
FROM landing_files
WHERE file_name NOT LIKE '\\_%' ESCAPE '\\' AND file_name NOT LIKE '.%' AND size_bytes > 0
GROUP BY batch_dir
"""

PENDING_BATCHES_SQL = """
WITH b AS (""" + BATCH_LISTING_SQL + """)
SELECT batch_dir, date_ts FROM b WHERE batch_dir NOT IN (SELECT id FROM load_ledger)
"""

CHOSEN_BATCHES_SQL = """
WITH p AS (""" + PENDING_BATCHES_SQL + """)
SELECT batch_dir, date_ts, CAST(row_number() OVER (ORDER BY date_ts, batch_dir) AS INTEGER) AS batch_rank
FROM p ORDER BY date_ts, batch_dir LIMIT 3
"""

CHOSEN_LINES_SQL = """
WITH c AS (""" + CHOSEN_BATCHES_SQL + """)
SELECT l.file_path, l.batch_dir, l.line_no, l.value
FROM landing_lines l JOIN landing_files f ON l.file_path = f.file_path
WHERE f.file_name NOT LIKE '\\_%' ESCAPE '\\' AND f.file_name NOT LIKE '.%' AND f.size_bytes > 0
  AND f.batch_dir IN (SELECT batch_dir FROM c)
"""

SPLIT_MESSAGES_SQL = """
WITH readable AS (
  SELECT l.* FROM landing_lines l JOIN landing_files f ON l.file_path = f.file_path
  WHERE f.file_name NOT LIKE '\\_%' ESCAPE '\\' AND f.file_name NOT LIKE '.%' AND f.size_bytes > 0),
cut AS (
  SELECT file_path, batch_dir, line_no, string_split(value, '{"entitydata":') AS parts FROM readable),
pieces AS (
  SELECT file_path, batch_dir, line_no, i,
         trim(CASE WHEN i = 1 THEN parts[i] ELSE '{"entitydata":' || parts[i] END, ' ' || chr(9) || chr(13) || chr(10)) AS raw
  FROM cut, range(1, len(parts) + 1) AS t(i))
SELECT file_path, batch_dir, line_no,
       CAST(row_number() OVER (PARTITION BY file_path, line_no ORDER BY i) AS INTEGER) AS piece_no, raw
FROM pieces WHERE raw <> ''
"""
