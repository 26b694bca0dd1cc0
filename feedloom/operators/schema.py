"""Schema discovery and evolution for the entity tables.

A table needs one column per lower-cased payload key and per extra envelope field of its loaded
messages, under the storage name of :mod:`feedloom.functions.names`. Tables only grow: existing columns
keep their positions, new columns go last in ascending name, nothing is dropped, renamed or retyped.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.config import EXTRA_FIELD_PREFIX, HASH_COLUMNS, LEADING_COLUMNS
from feedloom.functions.names import storage_column, storage_extra_column
from feedloom.sources.tables import small_frame

FIXED_COLUMNS = LEADING_COLUMNS + HASH_COLUMNS


def discover_keys(parsed: DataFrame) -> DataFrame:
    """(table_name, key, n_messages) over messages with a parsed payload and a name."""
    named = parsed.where(F.col("payload_ok") & F.col("table_name").isNotNull())
    return (
        named.select("table_name", F.explode(F.col("payload")["key"]).alias("key"))
        .groupBy("table_name", "key")
        .agg(F.count(F.lit(1)).alias("n_messages"))
    )


def _named_sources():
    """(kind, source_name) of every payload key and extra envelope field of a message, as one array."""
    keys = F.transform(F.col("payload")["key"], lambda k: F.struct(F.lit("key").alias("kind"), k.alias("source_name")))
    extras = F.transform(F.map_keys("extra_fields"), lambda k: F.struct(F.lit("extra").alias("kind"), k.alias("source_name")))
    return F.concat(F.coalesce(keys, F.array().cast("array<struct<kind:string,source_name:string>>")),
                    F.coalesce(extras, F.array().cast("array<struct<kind:string,source_name:string>>")))


def _with_column_name(df: DataFrame) -> DataFrame:
    name = F.when(F.col("kind") == "key", storage_column(F.col("source_name"))).otherwise(
        storage_extra_column(F.col("source_name")))
    return df.withColumn("column_name", name)


def needed_columns(loaded: DataFrame, run: str | None = None) -> DataFrame:
    """(storage_table, table_name, kind, source_name, column_name) the loaded messages need.

    kind is ``key`` for a payload key and ``extra`` for an extra envelope field. Both kinds come from one
    pass over the messages. A table with a message that has neither gets a row without a column too.
    If ``run`` names a column with the number of the run, it is added with the first run that needs the column.
    """
    sources = F.inline_outer(_named_sources())
    if run is None:
        return _with_column_name(loaded.select("storage_table", "table_name", sources).distinct())
    pairs = loaded.select("storage_table", "table_name", run, sources).groupBy("storage_table", "table_name", "kind", "source_name").agg(
        F.min(run).alias(run))
    return _with_column_name(pairs)


def stored_columns(spark: SparkSession, tables: dict[str, Sequence[str]]) -> DataFrame:
    """(storage_table, position, column_name) of existing tables, given their column lists."""
    rows = [(t, i + 1, c) for t, cols in tables.items() for i, c in enumerate(cols)]
    return small_frame(spark, rows, "storage_table string, position int, column_name string")


def schema_drift(needed: DataFrame, stored: DataFrame) -> DataFrame:
    """added / missing / kept / new_table per (table_name, column_name) of tables with loaded rows.

    The fixed envelope, lineage and hash columns are not compared. ``needed`` is read once: the per-table
    facts (its entity name, whether it has loaded rows) come from a window over the joined column list,
    which holds one row per table column and stays small.
    """
    need = needed.select("storage_table", "table_name", "column_name").distinct().withColumn("needed", F.lit(True))
    have = stored.where(~F.col("column_name").isin(*FIXED_COLUMNS)).select("storage_table", "column_name").withColumn(
        "stored", F.lit(True))
    existing = stored.select("storage_table").distinct().withColumn("table_exists", F.lit(True))
    both = need.join(have, ["storage_table", "column_name"], "full")
    per_table = Window.partitionBy("storage_table")
    both = both.withColumn("table_name", F.max("table_name").over(per_table)).withColumn(
        "any_needed", F.max(F.coalesce("needed", F.lit(False))).over(per_table))
    labelled = both.where("any_needed and column_name is not null").join(existing, "storage_table", "left").select(
        "table_name",
        "column_name",
        F.when(~F.coalesce("table_exists", F.lit(False)), F.lit("new_table"))
        .when(F.col("needed") & F.col("stored"), F.lit("kept"))
        .when(F.col("needed"), F.lit("added"))
        .otherwise(F.lit("missing"))
        .alias("status"),
    )
    return labelled


def new_table_columns(sources: dict[str, list[tuple[str, str]]]) -> list[str]:
    """Column order of a new table: envelope and lineage columns, needed columns, hash columns.

    ``sources`` gives the (kind, name) pairs that fill each needed column. Columns are sorted by that name, before it
    was made safe for storage, so ``@odata.etag`` comes before ``accountid``; an extra field counts with its prefix.
    """
    def source_name(column: str) -> str:
        return min(name if kind == "key" else EXTRA_FIELD_PREFIX + name for kind, name in sources[column])

    return list(LEADING_COLUMNS) + sorted(sources, key=lambda c: (source_name(c), c)) + list(HASH_COLUMNS)


def widened_columns(existing: Sequence[str], needed: Sequence[str]) -> list[str]:
    """Existing columns in place, then needed columns the table lacks, in ascending name."""
    have = set(existing)
    return list(existing) + sorted(set(needed) - have)


def avsc_document(columns: Sequence[str]) -> str:
    """Record schema document: every field an optional string defaulting to empty text."""
    fields = [{"name": c, "type": ["string", "null"], "default": ""} for c in columns]
    return json.dumps({"type": "record", "name": "topLevelRecord", "fields": fields}, separators=(",", ":"))
