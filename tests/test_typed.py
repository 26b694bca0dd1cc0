"""Types of all-text columns and the typed copies of tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from feedloom.plans import audit, typed

VALUES = {
    "true": "boolean", "True": "string", "5": "bigint", "-0": "double", "05": "string", "+5": "string", " 5": "string", "5\n": "string",
    "9223372036854775807": "bigint", "9223372036854775808": "string", "-9007199254740992": "bigint", "1.50": "double", "1E5": "double",
    "1e999": "string", "1e-999": "string", "0e9": "double", "1.": "string", "-": "string", "2026-02-28": "date", "2026-02-29": "string",
    "2026-02-28T23:59:59Z": "timestamp", "2026-02-28 23:59:59": "timestamp", "2026-02-28T24:00:00Z": "string", "2026-02-28T23:59:59": "string",
}


def test_narrowest_type_of_single_values(spark):
    rows = spark.createDataFrame([(v,) for v in VALUES], "value string").withColumn("bits", typed.fitting_types(F.col("value"))).collect()
    assert {r.value: next(t for t in typed.TYPES if r.bits & typed.BIT[t]) for r in rows} == VALUES


def test_copies_keep_rows_and_values(spark, scratch):
    columns = "a string, b string, c string, d string, `e f` string, g string"
    rows = [("1", "1", "true", "2026-03-08 02:30:00", "", "2026-01-01"), ("-7", "1.5", "false", "2026-03-08T02:30:00Z", None, "x"),
            ("-7", "1.5", "false", "2026-03-08T02:30:00Z", None, "x"), (None, "", None, None, "", None)]
    copy = typed.write_typed(spark.createDataFrame(rows, columns), f"{scratch}/copy")
    assert [t for _, t in copy.dtypes] == ["bigint", "double", "boolean", "timestamp", "string", "string"]
    found = copy.withColumn("d", F.date_format("d", "yyyy-MM-dd HH:mm:ss")).collect()
    same = (-7, 1.5, False, "2026-03-08 02:30:00", None, "x")
    assert sorted(map(tuple, found), key=repr) == sorted([(1, 1.0, True, "2026-03-08 02:30:00", None, "2026-01-01"), same, same, (None,) * 6], key=repr)
    empty = typed.write_typed(spark.createDataFrame([], columns), f"{scratch}/empty")
    assert {t for _, t in empty.dtypes} == {"string"}
    assert {r.n_values for r in typed.filled_values(empty).collect()} == {0}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_filled_value_is_in_the_copy(spark, scale):
    filled = {(r.table_name, r.column_name): r.n_filled for r in audit.column_fill_rates(spark, data_dir(scale)).collect()}
    rows = typed.type_entity_tables(spark, data_dir(scale)).collect()
    assert {(r.table_name, r.column_name): r.n_values for r in rows} == filled
    types = {(r.table_name, r.column_name): r.data_type for r in rows}
    assert types["account", "revenue"] == "double" and types["contact", "birthdate"] == "date" and types["account", "modifiedon"] == "timestamp"


def test_times_are_read_as_utc_in_every_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = typed.typed(spark.createDataFrame([("2026-03-08 02:30:00",)], "t string"), ["timestamp"]).select(F.unix_timestamp("t").alias("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row.t == dt.datetime(2026, 3, 8, 2, 30, tzinfo=dt.timezone.utc).timestamp()
