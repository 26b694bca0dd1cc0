"""History of business records, read from the append-only change log that the entity tables hold.

A record's rows with the same fingerprint are one change, however often it was stored. A change takes place at its own
``modifiedon``, not when it was loaded, so one delivered late falls between the changes around it.

One record may have a large share of all changes. The change that follows another is therefore looked for within the
record's day, and only the first change of each day is compared across days. Times are whole seconds and one change
counts for each, so no task sorts more than the 86,400 seconds of a day or the days of a record.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.plans.inputs import Inputs
from feedloom.sources.tables import small_frame

HISTORY_SCHEMA = "table_name string, record_id string, valid_from string, valid_to string, sha_key string"
CHANGES_SCHEMA = "table_name string, record_id string, changed_ts string, column_name string, old_value string, new_value string"

# Columns that tell how and when a change came, not what it changed.
CHANGE_COLUMNS = ("entitylogicalname", "eventtype", "message__id", "process__id", "load_ts", "modifiedon", "sha_key", "sha_key2")


def valid_time(text: Column, separator: str, end: str) -> Column:
    """The digits of an existing time ``yyyy-MM-dd<separator>HH:mm:ss<end>`` as one number, NULL for any other text."""
    form = rf"\A[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}{separator}([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]{end}\z"
    return F.when(text.rlike(form) & F.substring(text, 1, 10).try_cast("date").isNotNull(), F.regexp_replace(text, "[^0-9]", "").cast("bigint"))


def written_time(digits: Column) -> Column:
    """A number that :func:`valid_time` gave, as ``yyyy-MM-ddTHH:mm:ssZ``."""
    return F.regexp_replace(F.lpad(digits.cast("string"), 14, "0"), "(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z")


def changes(table: DataFrame, record_column: str) -> DataFrame:
    """One row per record and time that counts: record_id, at (the time's digits), sha_key and deleted.

    A change's time is its smallest valid modifiedon, else its smallest valid load time; without either it is left out.
    Of the changes at one time the one with the greatest sha_key counts. It is a delete if any of its rows says Delete.
    """
    modified = F.col("modifiedon") if "modifiedon" in table.columns else F.lit(None).cast("string")
    found = table.where(F.col(record_column) != "").groupBy(F.col(record_column).alias("record_id"), "sha_key").agg(
        F.min(valid_time(modified, "T", "Z")).alias("modified"),
        F.min(valid_time(F.col("load_ts"), " ", "")).alias("loaded"),
        F.max(F.col("eventtype").eqNullSafe("Delete")).alias("deleted"),
    )
    timed = found.withColumn("at", F.coalesce("modified", "loaded")).where("at is not null")
    return timed.groupBy("record_id", "at").agg(F.max(F.struct("sha_key", "deleted")).alias("last")).select("record_id", "at", "last.*")


def versions(table: DataFrame, record_column: str) -> DataFrame:
    """One row per change that is no delete: record_id, valid_from, valid_to and sha_key.

    valid_to is the time of the record's next change, deletes included, and NULL for its last one.
    """
    timed = changes(table, record_column).withColumn("day", F.floor(F.col("at") / 1_000_000))
    # The first change is taken whole, so that both branches read the same columns and share one shuffle.
    days = timed.groupBy("record_id", "day").agg(F.min(F.struct("at", "sha_key", "deleted")).alias("first"))
    later = F.lead("first").over(Window.partitionBy("record_id").orderBy("day"))
    days = days.select("record_id", "day", later["at"].alias("next_day"))
    within = F.lead("at").over(Window.partitionBy("record_id", "day").orderBy("at"))
    return timed.withColumn("next", within).join(days, ["record_id", "day"]).where("not deleted").select(
        "record_id", written_time(F.col("at")).alias("valid_from"), written_time(F.coalesce("next", "next_day")).alias("valid_to"), "sha_key")


def values_of_changes(table: DataFrame, record_column: str, columns: list[str]) -> DataFrame:
    """For each record_id and sha_key, ``values``: the greatest text of each column, NULL where all rows are empty."""
    greatest = [F.max(F.nullif(F.col(f"`{c}`"), F.lit(""))).alias(f"c{i}") for i, c in enumerate(columns)]
    found = table.where(F.col(record_column) != "").groupBy(F.col(record_column).alias("record_id"), "sha_key").agg(*greatest)
    return found.select("record_id", "sha_key", F.array(*[f"c{i}" for i in range(len(columns))]).alias("values"))


def differences(table: DataFrame, record_column: str) -> DataFrame:
    """One row per version and column whose value differs from the version that it replaced.

    Every version is sent to the time it began and to the time it ended, so old and new values meet in groups of two. A
    record's first version and one that follows a delete meet no other.
    """
    columns = [c for c in table.columns if c not in CHANGE_COLUMNS]
    filled = versions(table, record_column).join(values_of_changes(table, record_column, columns), ["record_id", "sha_key"])
    ends = F.array(F.struct(F.col("valid_from").alias("at"), F.lit(True).alias("new")), F.struct(F.col("valid_to").alias("at"), F.lit(False).alias("new")))
    sent = filled.select("record_id", "values", F.inline(ends)).where("at is not null")
    pairs = sent.groupBy("record_id", "at").agg(
        F.first(F.when(~F.col("new"), F.col("values")), ignorenulls=True).alias("old"),
        F.first(F.when(F.col("new"), F.col("values")), ignorenulls=True).alias("new")).where("old is not null and new is not null")
    cells = F.zip_with("old", "new", lambda old, new: F.struct(old.alias("old_value"), new.alias("new_value")))
    named = F.zip_with(F.array(*[F.lit(c) for c in columns]), cells, lambda name, cell: F.struct(
        name.alias("column_name"), cell["old_value"].alias("old_value"), cell["new_value"].alias("new_value")))
    changed = F.filter(named, lambda cell: ~cell["old_value"].eqNullSafe(cell["new_value"]))
    return pairs.select("record_id", F.col("at").alias("changed_ts"), F.inline(changed))


def _of_all_tables(spark: SparkSession, folder: str, job, schema: str) -> DataFrame:
    """The job's rows for every entity table that has a record id, ``<table>id``."""
    inp = Inputs(spark, folder)
    tables = {name: inp.stored.read(name) for name in inp.entity_tables}
    parts = [job(df, f"{name}id").select(F.lit(name).alias("table_name"), "*") for name, df in tables.items() if f"{name}id" in df.columns]
    return reduce(DataFrame.unionByName, parts) if parts else small_frame(spark, [], schema)


def record_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which version of each business record was valid from when to when."""
    return _of_all_tables(spark, folder, versions, HISTORY_SCHEMA)


def field_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Which fields each change of a business record altered, with old and new value."""
    return _of_all_tables(spark, folder, differences, CHANGES_SCHEMA)


# SQL stating what these queries return (DuckDB, tables registered as views under their names), used by the tests.

_HISTORY_SQL = """
SELECT '{table}' AS table_name, record_id, changed AS valid_from, following AS valid_to, sha_key FROM (
  SELECT *, lead(changed) OVER (PARTITION BY record_id ORDER BY changed) AS following FROM (
    SELECT * FROM (
      SELECT record_id, sha_key, coalesce(min(modified), min(loaded)) AS changed, bool_or(deleted) AS deleted FROM (
        SELECT {table}id AS record_id, sha_key, coalesce(eventtype = 'Delete', false) AS deleted,
          CASE WHEN regexp_full_match(modifiedon, '\\d{{4}}-\\d\\d-\\d\\dT([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\dZ')
            AND try_cast(modifiedon[:10] AS DATE) IS NOT NULL THEN modifiedon END AS modified,
          CASE WHEN regexp_full_match(load_ts, '\\d{{4}}-\\d\\d-\\d\\d ([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d')
            AND try_cast(load_ts[:10] AS DATE) IS NOT NULL THEN replace(load_ts, ' ', 'T') || 'Z' END AS loaded
        FROM {table} WHERE {table}id <> '')
      GROUP BY record_id, sha_key)
    WHERE changed IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_id, changed ORDER BY sha_key DESC) = 1))
WHERE NOT deleted
"""

RECORD_HISTORY_SQL = _HISTORY_SQL.format(table="account") + " UNION ALL " + _HISTORY_SQL.format(table="contact")

_CELLS_SQL = """
SELECT '{table}' AS table_name, record_id, sha_key, column_name, max(value) AS value
FROM (UNPIVOT (SELECT {table}id AS record_id, * EXCLUDE ({left_out}) FROM {table}) ON COLUMNS(* EXCLUDE (record_id, sha_key)) INTO NAME column_name VALUE value)
WHERE value <> '' GROUP BY ALL
"""

_LEFT_OUT = ", ".join(c for c in CHANGE_COLUMNS if c != "sha_key")

FIELD_CHANGES_SQL = f"""
WITH history AS ({RECORD_HISTORY_SQL}),
cells AS ({_CELLS_SQL.format(table="account", left_out=_LEFT_OUT)} UNION ALL {_CELLS_SQL.format(table="contact", left_out=_LEFT_OUT)}),
pairs AS (
  SELECT new.table_name, new.record_id, new.valid_from AS changed_ts, old.sha_key AS old_key, new.sha_key AS new_key
  FROM history new JOIN history old ON new.table_name = old.table_name AND new.record_id = old.record_id AND old.valid_to = new.valid_from),
sides AS (
  SELECT p.table_name, p.record_id, changed_ts, column_name, value AS old_value, NULL AS new_value
  FROM pairs p JOIN cells c ON p.table_name = c.table_name AND p.record_id = c.record_id AND c.sha_key = old_key
  UNION ALL
  SELECT p.table_name, p.record_id, changed_ts, column_name, NULL, value
  FROM pairs p JOIN cells c ON p.table_name = c.table_name AND p.record_id = c.record_id AND c.sha_key = new_key)
SELECT table_name, record_id, changed_ts, column_name, max(old_value) AS old_value, max(new_value) AS new_value
FROM sides GROUP BY ALL HAVING max(old_value) IS DISTINCT FROM max(new_value)
"""
