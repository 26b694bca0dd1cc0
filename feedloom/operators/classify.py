"""Dispositions: every message of a run gets exactly one, the first that applies.

1. bad_envelope: the message is not one strict JSON object;
2. no_entity: entitylogicalname is absent, NULL or empty;
3. bad_payload: entitydata is not one strict JSON object;
4. dup_batch: an earlier message of the run has the same table and fingerprint;
5. dup_history: the fingerprint is already stored in the message's table;
6. loaded.

Skew: a group of identical copies may hold a large share of a run. In-run deduplication therefore does
not rank rows with a window (a window puts a whole group in one task); it takes the group's first
message with a grouped ``min`` over an ordering struct, which Spark pre-aggregates on the map side, so
a hot group costs one row per map task in the shuffle. Texts themselves decide only between messages of
one directory and message id that differ in text; others are told apart without them, so that the shuffle
holds no texts but those of such groups. The survivors (one per group, unique keys) are
checked against the distinct stored fingerprints, and marks go back to the messages by their unique
position, a join on a key with no skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.config import BAD_ENVELOPE, BAD_PAYLOAD, DUP_BATCH, DUP_HISTORY, LOADED, NO_ENTITY
from feedloom.sources.tables import written_once

GROUP = ("table_name", "storage_table", "sha_key")
HISTORY_KEY = ("storage_table", "sha_key")


def pre_disposition() -> Column:
    """The disposition decided by the message alone, NULL when it competes in deduplication."""
    return (
        F.when(~F.col("envelope_ok"), F.lit(BAD_ENVELOPE))
        .when(F.col("table_name").isNull(), F.lit(NO_ENTITY))
        .when(~F.col("payload_ok"), F.lit(BAD_PAYLOAD))
    )


def order_struct(batch_col: str, *then: Column) -> Column:
    """Order of messages within a run: batch, message id (NULLs first), then the given columns."""
    return F.struct(
        F.col(batch_col).alias("o_batch"),
        F.col("messageid").isNotNull().alias("o_has_id"),
        F.coalesce(F.col("messageid"), F.lit("")).alias("o_mid"),
        *then,
    )


def first_by_id(candidates: DataFrame, batch_col: str, position: Sequence[str], group: Sequence[str] = GROUP) -> DataFrame:
    """Per group, the position of its first message by batch, message id and position, and texts_differ.

    texts_differ says that messages with the first batch and id have different texts, so that these decide. It compares
    the least and the greatest hash of their texts.
    """
    place, text = F.struct(*position), F.xxhash64("raw")
    found = candidates.groupBy(*group).agg(
        F.min(order_struct(batch_col, place.alias("place"))).alias("first"),
        F.min(order_struct(batch_col, text.alias("text"))).alias("least"),
        F.min(order_struct(batch_col, F.bitwise_not(text).alias("text"))).alias("greatest"),
    )
    return found.select(*group, "first.place.*", (F.col("least.text") != F.bitwise_not(F.col("greatest.text"))).alias("texts_differ"))


def survivors(candidates: DataFrame, batch_col: str, position: Sequence[str], group: Sequence[str] = GROUP) -> DataFrame:
    """The first message of each group, by default (table_name, sha_key): group keys plus its position.

    Messages are ordered by batch, message id, text and position. storage_table is a function of table_name, so it rides
    along in the group key.
    """
    first = written_once(first_by_id(candidates, batch_col, position, group), "first_messages")
    clear, unclear = first.where("not texts_differ").select(*group, *position), first.where("texts_differ").select(*group)
    if unclear.isEmpty():
        return clear
    order = order_struct(batch_col, F.col("raw").alias("text"), F.struct(*position).alias("place"))
    by_text = candidates.join(unclear, list(group), "left_semi").groupBy(*group).agg(F.min(order).alias("first"))
    return clear.unionByName(by_text.select(*group, "first.place.*"))


def stored_fingerprints(history: DataFrame) -> DataFrame:
    """Distinct (storage_table, sha_key) of stored rows; repeated stored keys collapse map-side."""
    return history.select(*HISTORY_KEY).where(F.col("sha_key").isNotNull()).distinct()


def mark_history(groups: DataFrame, history: DataFrame | None) -> DataFrame:
    """Add in_history to rows keyed by (storage_table, sha_key)."""
    if history is None:
        return groups.withColumn("in_history", F.lit(False))
    stored = stored_fingerprints(history).withColumn("in_history", F.lit(True))
    return groups.join(stored, list(HISTORY_KEY), "left").withColumn(
        "in_history", F.coalesce(F.col("in_history"), F.lit(False))
    )


def classify(
    parsed: DataFrame,
    history: DataFrame | None,
    batch_col: str = "batch_dir",
    position: Sequence[str] = ("file_path", "line_no", "piece_no"),
    run: str | None = None,
) -> DataFrame:
    """Parsed messages with a disposition column.

    ``history`` holds (storage_table, sha_key) of the stored rows the run is checked against; None means
    nothing is stored yet. ``run`` names a column with the number of the run that each message belongs to, if they are of
    several; what an earlier run loads is stored for the later ones.
    """
    pre = pre_disposition()
    with_pre = parsed.withColumn("_pre", pre)
    candidates = with_pre.where(F.col("_pre").isNull())
    first = mark_history(survivors(candidates, batch_col, position, GROUP if run is None else (*GROUP, run)), history)
    if run is not None:
        earliest = F.min(run).over(Window.partitionBy(*GROUP))
        first = first.withColumn("in_history", F.col("in_history") | (F.col(run) > earliest))
    marks = first.select(
        *position,
        F.when(F.col("in_history"), F.lit(DUP_HISTORY)).otherwise(F.lit(LOADED)).alias("_survivor"),
    )
    joined = with_pre.join(marks, list(position), "left")
    disposition = F.coalesce(F.col("_pre"), F.col("_survivor"), F.lit(DUP_BATCH))
    return joined.withColumn("disposition", disposition).drop("_pre", "_survivor")


def within_run_flags(
    parsed: DataFrame, batch_col: str = "batch_dir", position: Sequence[str] = ("file_path", "line_no", "piece_no")
) -> DataFrame:
    """Competing messages (payload parsed, named) with is_duplicate: false for each group's first."""
    candidates = parsed.where(pre_disposition().isNull())
    first = survivors(candidates, batch_col, position).select(*position, F.lit(False).alias("is_duplicate"))
    return candidates.join(first, list(position), "left").withColumn(
        "is_duplicate", F.coalesce(F.col("is_duplicate"), F.lit(True))
    )
