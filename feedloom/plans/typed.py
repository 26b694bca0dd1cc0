"""Typed copies of the all-text entity tables, for analysis.

Loads store every value as text. A column's type is the narrowest one that all its values fit without losing anything.
Which types a value fits is a set of bits, and a column's set is the bitwise AND over its values, so one pass over a
table types all its columns, combined before the shuffle, however many columns there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.plans.inputs import Inputs
from feedloom.sources.tables import scratch_location, small_frame

# Narrowest first; the bit of a type is its place in this list.
TYPES = ("boolean", "bigint", "double", "date", "timestamp", "string")
BIT = {name: 1 << place for place, name in enumerate(TYPES)}

INTEGER = r"-?(0|[1-9][0-9]*)"
NUMBER = INTEGER + r"(\.[0-9]+)?([eE][+-]?[0-9]+)?"
DAY = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
CLOCK = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

LAYOUT_SCHEMA = "table_name string, column_name string, position int, data_type string, n_values bigint"


def fitting_types(value: Column) -> Column:
    """Bits of all types that can hold the text without loss; NULL for NULL and empty text, which are no values.

    bigint takes an integer as it would be written out, so no plus sign, leading zero or -0. double takes a JSON number
    in its range, integers only up to 2**53 in magnitude. date and timestamp take existing days and times in UTC.
    """
    def whole(form: str) -> Column:
        return value.rlike(rf"\A({form})\z")

    text, integer, double = BIT["string"], value.try_cast("bigint"), value.try_cast("double")
    exact = F.when(whole(INTEGER), integer.between(-(2**53), 2**53)).otherwise(
        (F.abs(double) < float("inf")) & ((double != 0) | ~value.rlike(r"\A-?[0.]*[1-9]")))
    number = (F.when(whole(INTEGER) & (value != "-0") & integer.isNotNull(), F.lit(BIT["bigint"])).otherwise(0)
              + F.when(exact, F.lit(BIT["double"])).otherwise(0) + text)
    exists = F.substring(value, 1, 10).try_cast("date").isNotNull()
    return (
        F.when((value == "") | value.isNull(), F.lit(None))
        .when(value.isin("true", "false"), F.lit(BIT["boolean"] + text))
        .when(~value.rlike(r"\A[-0-9]"), F.lit(text))
        .when(whole(NUMBER), number)
        .when(whole(DAY) & exists, F.lit(BIT["date"] + text))
        .when(whole(f"{DAY}(T{CLOCK}Z| {CLOCK})") & exists, F.lit(BIT["timestamp"] + text))
        .otherwise(F.lit(text))
        .cast("int")
    )


def column_types(table: DataFrame) -> list[str]:
    """The narrowest type of each column, in order; string for a column without values."""
    cells = table.select(F.posexplode(F.array(*[F.col(f"`{c}`") for c in table.columns])).alias("place", "value"))
    fits = cells.groupBy("place").agg(F.bit_and(fitting_types(F.col("value"))).alias("fits")).collect()
    found = {r["place"]: next(t for t in TYPES if r["fits"] & BIT[t]) for r in fits if r["fits"]}
    return [found.get(place, "string") for place in range(len(table.columns))]


def typed(table: DataFrame, types: list[str]) -> DataFrame:
    """The table with each column in its type; NULL and empty text become NULL. Rows and their order stay."""
    def cell(name: str, kind: str) -> Column:
        value = F.nullif(F.col(f"`{name}`"), F.lit(""))
        if kind == "timestamp":
            value = F.concat(F.substring(value, 1, 10), F.lit("T"), F.substring(value, 12, 8), F.lit("Z"))
        return value.cast(kind).alias(name)

    return table.select(*[cell(c, t) for c, t in zip(table.columns, types, strict=True)])


def write_typed(table: DataFrame, path: str) -> DataFrame:
    """Write the typed copy of an all-text table as Parquet to a new folder and read it back."""
    typed(table, column_types(table)).write.parquet(path)
    return table.sparkSession.read.parquet(path)


def filled_values(table: DataFrame) -> DataFrame:
    """Per column of a table: its name, position, type and number of values that are not NULL."""
    layout = small_frame(table.sparkSession, [(i, c, i + 1, t) for i, (c, t) in enumerate(table.dtypes)],
                         "place int, column_name string, position int, data_type string")
    cells = table.select(F.posexplode(F.array(*[F.col(f"`{c}`").isNotNull() for c in table.columns])).alias("place", "filled"))
    counts = cells.groupBy("place").agg(F.count_if("filled").alias("n"))
    return layout.join(counts, "place", "left").select(
        "column_name", "position", "data_type", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_values"))


def type_entity_tables(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Write a typed copy of every entity table to ``<location>/<table>``; returns the columns read back from the copies.

    The stored tables are only read. The location defaults to a new folder under the session's checkpoint folder.
    """
    stored = Inputs(spark, folder)
    location = location or scratch_location(spark, "typed")
    parts = [filled_values(write_typed(stored.stored.read(name), f"{location}/{name}")).select(F.lit(name).alias("table_name"), "*")
             for name in stored.entity_tables]
    return reduce(DataFrame.unionByName, parts) if parts else small_frame(spark, [], LAYOUT_SCHEMA)
