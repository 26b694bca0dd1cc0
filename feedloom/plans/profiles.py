"""Profiles of the landing feed: sizes, keys, types, records and drift over every readable file.

These queries size and type the all-text tables and expose the skew that per-record work meets. The
estimating ones use Spark's sketches (HyperLogLog++ for distinct counts, the Greenwald-Khanna summary
for quantiles), which merge map-side, so a hot table or record never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.config import KNOWN_ENVELOPE_FIELDS
from feedloom.functions import fingerprint as fp
from feedloom.functions.jsonparse import REPEATED_KEYS, with_last_wins, with_strict_entries, with_strict_typed_entries
from feedloom.operators import messages as M
from feedloom.operators import quality as Q
from feedloom.operators import schema as S
from feedloom.plans.inputs import Inputs
from feedloom.sources.tables import session_setting, written_once

POS = list(M.POSITION)
JSON_TYPES = ("string", "integer", "decimal", "boolean", "null", "object", "array")


def _named_ok(inp: Inputs) -> DataFrame:
    return inp.parsed_all.where(F.col("payload_ok") & F.col("table_name").isNotNull())


def message_size_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, characters in total, largest and average message per table (NULL: malformed or unnamed)."""
    p = M.routed(M.parse_envelopes(Inputs(spark, folder).messages_all))
    n = F.length("raw")
    return p.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.sum(n).cast("bigint").alias("total_chars"),
        F.max(n).cast("bigint").alias("max_chars"),
        (F.sum(n) / F.count(F.lit(1))).cast("double").alias("avg_chars"),
    )


def payload_value_types(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and lower-cased key, how many values of each JSON type it carries (last spelling wins)."""
    p = _named_ok(Inputs(spark, folder)).select(*POS, "table_name", "entitydata")
    typed = with_last_wins(with_strict_typed_entries(p, "entitydata", "_typed"), "_typed", "types", lower_keys=True)
    pairs = typed.select("table_name", F.inline("types")).withColumnRenamed("value", "json_type")
    counts = pairs.groupBy("table_name", "key").agg(
        *[F.count_if(F.col("json_type") == t).alias("n_" + t) for t in JSON_TYPES]
    )
    with session_setting(spark, REPEATED_KEYS, "true"):
        return written_once(counts, "value-types")


def envelope_extra_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Envelope fields beyond the four known ones: messages carrying each and the JSON types seen."""
    messages = Inputs(spark, folder).messages_all.select("raw")
    typed = M.materialized(with_strict_typed_entries(messages, "raw", "_typed", KNOWN_ENVELOPE_FIELDS).select("_typed"))
    typed = with_last_wins(typed, "_typed", "types", lower_keys=False)
    pairs = typed.select(F.inline("types")).where(~F.col("key").isin(*KNOWN_ENVELOPE_FIELDS))
    counts = pairs.groupBy(F.col("key").alias("field_name")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.array_sort(F.collect_set("value")).alias("json_types")
    )
    with session_setting(spark, REPEATED_KEYS, "true"):
        return written_once(counts, "extra-fields")


def key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Payload keys that two or more spellings of one payload fold into when lower-cased."""
    p = _named_ok(Inputs(spark, folder)).select(*POS, "table_name", "entitydata")
    raw = with_strict_entries(p, "entitydata", "_raw").select(*POS, "table_name", F.explode(F.col("_raw")["key"]).alias("spelling"))
    per_msg = (
        raw.groupBy(*POS, "table_name", F.lower("spelling").alias("key"))
        .agg(F.collect_set("spelling").alias("spellings"))
        .where(F.size("spellings") >= 2)
    )
    # Distinct spellings are gathered from single spellings, so a hot key collects only its few
    # distinct spellings, never one array per message.
    n = per_msg.groupBy("table_name", "key").agg(F.count(F.lit(1)).alias("n_messages"))
    spellings = (
        per_msg.select("table_name", "key", F.explode("spellings").alias("s"))
        .groupBy("table_name", "key")
        .agg(F.array_sort(F.collect_set("s")).alias("spellings"))
    )
    return n.join(spellings, ["table_name", "key"])


def entity_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Tables whose entity name arrives in several spellings that differ only in case."""
    p = M.routed(M.parse_envelopes(Inputs(spark, folder).messages_all)).where(F.col("table_name").isNotNull())
    per_spelling = p.groupBy("table_name", "entitylogicalname").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_spelling.groupBy("table_name")
        .agg(F.array_sort(F.collect_list("entitylogicalname")).alias("spellings"), F.sum("n").alias("n_messages"))
        .where(F.size("spellings") >= 2)
    )


def key_lifespans(spark: SparkSession, folder: str) -> DataFrame:
    """When each payload key first and last appeared, by batch directory date, and in how many directories."""
    inp = Inputs(spark, folder)
    keys = _named_ok(inp).select("table_name", "batch_dir", F.explode(F.col("payload")["key"]).alias("key"))
    per_dir = keys.groupBy("table_name", "key", "batch_dir").agg(F.count(F.lit(1)).alias("n"))
    dated = per_dir.join(inp.batches.select("batch_dir", "date_ts"), "batch_dir", "left")
    return dated.groupBy("table_name", "key").agg(
        F.min("date_ts").alias("first_batch_ts"),
        F.max("date_ts").alias("last_batch_ts"),
        F.count(F.lit(1)).alias("n_batches"),
    )


def record_ids(inp: Inputs) -> DataFrame:
    """Messages with a record id: the value of the payload key ``<table_name>id``."""
    p = _named_ok(inp).withColumn(
        "record_id", F.try_element_at(M.payload_map(), F.concat(F.col("table_name"), F.lit("id")))
    )
    return p.where(F.col("record_id").isNotNull())


def record_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Per business record: changes received, distinct versions, creates and deletes."""
    r = record_ids(Inputs(spark, folder))
    return r.groupBy("table_name", "record_id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.countDistinct("sha_key").alias("n_versions"),
        F.count_if(F.col("eventtype") == "Create").alias("n_create"),
        F.count_if(F.col("eventtype") == "Delete").alias("n_delete"),
    )


def approx_distinct_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct fingerprints per table (HyperLogLog++, about 1% relative error)."""
    p = _named_ok(Inputs(spark, folder))
    return p.groupBy("table_name").agg(F.approx_count_distinct("sha_key", 0.01).cast("double").alias("est_distinct"))


def approx_distinct_records(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct business records per table (HyperLogLog++, about 1% relative error)."""
    r = record_ids(Inputs(spark, folder))
    return r.groupBy("table_name").agg(F.approx_count_distinct("record_id", 0.01).cast("double").alias("est_records"))


def approx_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile message length per table (NULL: malformed or unnamed)."""
    p = M.routed(M.parse_envelopes(Inputs(spark, folder).messages_all))
    q = F.percentile_approx(F.length("raw"), [0.5, 0.9, 0.99], 20000)
    return p.groupBy("table_name").agg(q.alias("q")).select(
        "table_name",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def approx_hot_records(spark: SparkSession, folder: str, min_share: float = 0.0075) -> DataFrame:
    """Records receiving at least ``min_share`` of their table's messages that carry a record id.

    Counts per record are combined map-side, so a hot record costs one row per task in the shuffle;
    the per-table totals are one row per table.
    """
    r = record_ids(Inputs(spark, folder))
    per_record = r.groupBy("table_name", "record_id").agg(F.count(F.lit(1)).alias("n"))
    totals = r.groupBy("table_name").agg(F.count(F.lit(1)).alias("total"))
    return (
        per_record.join(totals, "table_name")
        .where(F.col("n") >= F.col("total") * F.lit(min_share))
        .select("table_name", "record_id", F.col("n").cast("double").alias("est_messages"))
    )


def positional_keys(p: DataFrame) -> DataFrame:
    """Messages with a parsed payload and a name, with their legacy positional fingerprint as pos_key.

    The keys of each table, one row per table, are sent to the messages: by table, most messages would meet in one task.
    """
    unions = S.discover_keys(p).groupBy("table_name").agg(F.array_sort(F.collect_list("key")).alias("key_union"))
    text = fp.positional_text(M.payload_map(), F.col("key_union"), F.col("entitydata"))
    return p.join(F.broadcast(unions), "table_name").withColumn("pos_key", fp.digest(text))


def hash_mode_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical against legacy positional fingerprints per table of the pending run.

    n_split counts messages whose canonical key another message shares but whose positional key none
    shares: changes the positional rule would load twice.
    """
    inp = Inputs(spark, folder)
    p = inp.parsed_pending.where(F.col("payload_ok") & F.col("table_name").isNotNull())
    p = written_once(p.select("payload_ok", "table_name", "sha_key", "payload", "entitydata"), "parsed")
    m = positional_keys(p)
    # Copies are counted before anything is joined, so that a message sent very often is one row from here on.
    n = written_once(m.groupBy("table_name", "sha_key", "pos_key").agg(F.count(F.lit(1)).alias("n")), "fingerprints")
    positional = n.groupBy("table_name", "pos_key").agg(F.sum("n").alias("n_p"))
    canonical = n.join(positional, ["table_name", "pos_key"]).groupBy("table_name", "sha_key").agg(
        F.sum("n").alias("n_c"), F.count_if(F.col("n_p") == 1).alias("n_alone"))
    per_table = canonical.groupBy("table_name").agg(
        F.sum("n_c").alias("n_messages"),
        F.count(F.lit(1)).alias("n_canonical"),
        F.sum(F.when(F.col("n_c") >= 2, F.col("n_alone")).otherwise(0)).alias("n_split"),
    )
    return per_table.join(positional.groupBy("table_name").agg(F.count(F.lit(1)).alias("n_positional")), "table_name").select(
        "table_name", "n_messages", "n_canonical", "n_positional", "n_split")
