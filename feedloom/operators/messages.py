"""Per-message parsing: envelope, payload, routing and fingerprint, in one narrow projection.

:func:`parse_messages` adds every per-message column the later stages need, without any shuffle:

* envelope_ok, entitydata, entitylogicalname, eventtype, messageid, extras (map of other fields) and
  extra_fields (the same by lower-cased name, of equal names the last in the text);
* table_name (lower-cased entity name, NULL when absent or empty) and storage_table;
* payload_ok, payload (sorted unique lower-cased (key, value) entries), n_keys;
* sha_key2 and sha_key, the canonical fingerprint.

A repeated envelope field keeps its last value; repeated payload keys equal after lower-casing keep the
last one in the text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.config import KNOWN_ENVELOPE_FIELDS, IngestConfig
from feedloom.functions import fingerprint as fp
from feedloom.functions.jsonparse import with_last_wins, with_strict_entries
from feedloom.functions.names import storage_table

POSITION = ("file_path", "line_no", "piece_no")

#: Bytes of message text that one task parses at most, when messages are spread evenly. Its parsed rows take several times
#: as much and are sorted, which must fit into a task's memory.
PARTITION_BYTES = 32 << 20

# Snapshot members that lineage and the renamed message id take; extras of these names are left out.
_SNAPSHOT_OWN = ("message__id", "process__id", "load_ts")


ENVELOPE_COLUMNS = ("envelope_ok", *KNOWN_ENVELOPE_FIELDS, "extras")


def materialized(df: DataFrame) -> DataFrame:
    """The same rows and columns, with later filters kept above this point.

    Spark pushes a filter below a projection by substituting the projected expressions into it, so a
    filter on a parsed column would parse the JSON again, and below a repartition it would do so before
    the work is spread. Predicates on a generator's output stay above the generator, so emitting each
    row once through ``inline`` makes the parse results behave like stored columns.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def _with_envelope(df: DataFrame, text: str) -> DataFrame:
    """Add the fields of the envelope in column ``text``: _env as they stand there, _env_m as a map."""
    staged = with_last_wins(with_strict_entries(df, text, "_env"), "_env", "_env_u", lower_keys=False)
    return staged.withColumn("_env_m", F.map_from_entries("_env_u"))


def _extras() -> Column:
    return F.map_filter(F.col("_env_m"), lambda k, v: ~k.isin(*KNOWN_ENVELOPE_FIELDS))


def parse_envelopes(messages: DataFrame) -> DataFrame:
    """Messages with envelope_ok, the four known fields (last value wins) and the extras map."""
    base = list(messages.columns)
    staged = _with_envelope(messages, "raw")
    staged = staged.withColumn("_extra", F.filter("_env", lambda e: ~e["key"].isin(*KNOWN_ENVELOPE_FIELDS)))
    staged = with_last_wins(staged, "_extra", "_extra_u", lower_keys=True)
    cols = {"envelope_ok": F.col("_env").isNotNull()}
    for name in KNOWN_ENVELOPE_FIELDS:
        cols[name] = F.try_element_at(F.col("_env_m"), F.lit(name))
    cols["extras"] = _extras()
    cols["extra_fields"] = F.map_from_entries("_extra_u")
    return materialized(staged.select(*base, *[c.alias(k) for k, c in cols.items()]))


def with_envelope_texts(df: DataFrame, wanted: Column) -> DataFrame:
    """Add entitydata and extras to messages kept without them, read from ``raw`` again where ``wanted`` holds."""
    staged = _with_envelope(df.withColumn("_text", F.when(wanted, F.col("raw"))), "_text")
    return staged.select(*df.columns, F.try_element_at("_env_m", F.lit("entitydata")).alias("entitydata"), _extras().alias("extras"))


def routed(df: DataFrame) -> DataFrame:
    """Add table_name (lower-cased entity name, NULL when absent or empty) and storage_table."""
    name = F.col("entitylogicalname")
    table = F.when(F.col("envelope_ok") & name.isNotNull() & (name != ""), F.lower(name))
    return df.withColumn("table_name", table).withColumn("storage_table", storage_table(F.col("table_name")))


def with_payload(df: DataFrame, config: IngestConfig | None = None) -> DataFrame:
    """Add payload_ok, payload (sorted unique lower-cased entries), n_keys, sha_key2 and sha_key."""
    config = config or IngestConfig()
    staged = with_last_wins(with_strict_entries(df, "entitydata", "_pl"), "_pl", "payload", lower_keys=True)
    staged = staged.drop("_pl").withColumn("payload", F.when(F.col("envelope_ok"), F.col("payload")))
    out = staged.withColumns(
        {
            "payload_ok": F.when(F.col("envelope_ok"), F.col("payload").isNotNull()),
            "n_keys": F.size("payload").cast("int"),
            "sha_key2": canonical_fingerprint_text(config),
        }
    )
    return materialized(
        out.withColumn("sha_key", F.when(F.col("sha_key2").isNotNull(), fp.digest(F.col("sha_key2"))))
    )


def canonical_fingerprint_text(config: IngestConfig) -> Column:
    """sha_key2 of the canonical mode, from a message's payload and envelope fields; NULL without a payload."""
    text = fp.canonical_text(F.col("payload"), [F.col(c) for c in config.hash_extra_columns])
    return F.when(F.col("payload").isNotNull(), text)


def parse_messages(messages: DataFrame, config: IngestConfig | None = None) -> DataFrame:
    """Envelope, routing, payload and fingerprint columns for every message."""
    return with_payload(routed(parse_envelopes(messages)), config)


def partitions_for(spark: SparkSession, n_bytes: int) -> int:
    """Partitions to parse so much text in: as many as the session shuffles into, more if they would get too large."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_bytes // PARTITION_BYTES))


def spread_by_position(messages: DataFrame, n_bytes: int) -> DataFrame:
    """Hash-partition messages, n_bytes of text in all, by their position, the key that classification joins on.

    Parsing is CPU-bound and a landing file may arrive as a single split; spreading messages by
    position gives every core a share, and the later join of marks back to messages finds its input
    already partitioned on the join key. The number is fixed before, as AQE would put small partitions together again.
    """
    return messages.repartition(partitions_for(messages.sparkSession, n_bytes), *POSITION)


def with_positional_fingerprint(parsed: DataFrame, config: IngestConfig, run: Sequence[str] = ()) -> DataFrame:
    """Replace sha_key2 / sha_key by the legacy positional fingerprint of each message.

    The text is the message's values over its table's run-wide sorted key union ('' for a missing key,
    NULL values skipped unless ``null_token`` names their text), then the raw payload text. The key
    unions are one row per table, and per run if ``run`` names the column that tells several apart.
    """
    named = parsed.where(F.col("payload_ok") & F.col("table_name").isNotNull())
    unions = (
        named.select("table_name", *run, F.explode(F.col("payload")["key"]).alias("key")).distinct()
        .groupBy("table_name", *run).agg(F.array_sort(F.collect_list("key")).alias("_key_union"))
    )
    m = payload_map()
    if config.null_token is not None:
        m = F.transform_values(m, lambda k, v: F.coalesce(v, F.lit(config.null_token)))
    joined = parsed.join(F.broadcast(unions), ["table_name", *run], "left")
    text = fp.positional_text(m, F.col("_key_union"), F.col("entitydata"))
    ok = F.col("payload_ok") & F.col("table_name").isNotNull()
    out = joined.withColumn("sha_key2", F.when(ok, text).otherwise(F.col("sha_key2")))
    out = out.withColumn("sha_key", F.when(F.col("sha_key2").isNotNull(), fp.digest(F.col("sha_key2"))))
    return materialized(out.drop("_key_union"))


def payload_map(col: str = "payload") -> Column:
    """The payload entries as a map (keys are unique)."""
    return F.map_from_entries(F.col(col))


def snapshot(run_id: Column, load_ts: Column) -> Column:
    """JSON text of a message's envelope fields, extras and lineage; NULL members left out."""
    own = F.array(*[F.lit(k) for k in KNOWN_ENVELOPE_FIELDS + _SNAPSHOT_OWN])
    extras = F.map_filter(F.col("extras"), lambda k, v: ~F.array_contains(own, k))
    head = F.create_map(
        F.lit("entitydata"), F.col("entitydata"),
        F.lit("entitylogicalname"), F.col("entitylogicalname"),
        F.lit("eventtype"), F.col("eventtype"),
        F.lit("message__id"), F.col("messageid"),
    )
    tail = F.create_map(F.lit("process__id"), run_id, F.lit("load_ts"), load_ts)
    members = F.map_concat(head, F.coalesce(extras, F.create_map().cast("map<string,string>")), tail)
    return F.to_json(F.map_filter(members, lambda k, v: v.isNotNull()))


def restore_snapshots(parsed: DataFrame) -> DataFrame:
    """Parsed envelopes whose texts may be snapshots, turned back into the messages that these were made of.

    A snapshot carries the run id and load time, which are no fields of the message, and the message id under the name
    that tables give it.
    """
    extras, fields = F.col("extras"), F.col("extra_fields")
    taken = F.coalesce(F.map_contains_key(extras, F.lit("process__id")) & F.map_contains_key(extras, F.lit("load_ts")) & F.col("messageid").isNull(), F.lit(False))

    def without_own(fields: Column) -> Column:
        return F.when(taken, F.map_filter(fields, lambda k, v: ~k.isin(*_SNAPSHOT_OWN))).otherwise(fields)

    return materialized(parsed.withColumns({
        "messageid": F.when(taken, F.try_element_at(extras, F.lit("message__id"))).otherwise(F.col("messageid")),
        "extras": without_own(extras), "extra_fields": without_own(fields)}))


def exploded_payload(df: DataFrame, columns: Sequence[str] = POSITION) -> DataFrame:
    """One row per message and payload key: key and value text."""
    return df.select(*columns, F.inline("payload"))
