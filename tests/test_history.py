"""Versions of business records and the fields that each change altered."""

import duckdb
import pytest

from conftest import data_dir
from feedloom.plans import history

SCHEMA = "accountid string, eventtype string, load_ts string, modifiedon string, sha_key string, name string, city string"


def log(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("query, sql", [(history.record_history, history.RECORD_HISTORY_SQL), (history.field_changes, history.FIELD_CHANGES_SQL)])
def test_queries_equal_their_sql(spark, scale, query, sql):
    folder = data_dir(scale)
    tables = duckdb.connect()
    for name in ("account", "contact"):
        tables.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    got = sorted(map(tuple, query(spark, folder).collect()), key=repr)
    assert got and got == sorted(tables.execute(sql).fetchall(), key=repr)


def test_late_changes_repeats_and_deletes(spark):
    # Invented changes: c arrives last but lies between a and b; a is stored twice; d deletes; y and z share a time.
    rows = [
        ("1", "Create", "2026-01-01 00:00:00", "2026-01-01T10:00:00Z", "a", "Ann", ""),
        ("1", "Create", "2026-01-09 00:00:00", "2026-01-01T10:00:00Z", "a", "Ann", None),
        ("1", "Update", "2026-01-05 00:00:00", "2026-01-03T10:00:00Z", "b", "Ann", "Oslo"),
        ("1", "Update", "2026-01-08 00:00:00", "2026-01-01T11:00:00Z", "c", "ann", ""),
        ("1", "Delete", "2026-01-04 00:00:00", "", "d", "", ""),
        ("1", "Create", "2026-01-08 00:00:00", "2026-01-05T00:00:00Z", "e", "Bo", ""),
        ("2", "Create", "2026-01-01 00:00:00", "2026-01-01T10:00:00Z", "y", "Lo", "Rome"),
        ("2", "Create", "2026-01-01 00:00:00", "2026-01-01T10:00:00Z", "z", "Lu", "Rome"),
        ("2", None, "no time", "2026-02-30T10:00:00Z", "x", "left out", ""),
        ("2", "Update", "2026-01-02 00:00:00", "2026-01-02 10:00:00", "w", "Lu", None),
        ("", "Create", "2026-01-01 00:00:00", "2026-01-01T10:00:00Z", "v", "no record", ""),
        (None, "Create", "2026-01-01 00:00:00", "2026-01-01T10:00:00Z", "u", "no record", ""),
    ]
    found = {tuple(r) for r in history.versions(log(spark, rows), "accountid").collect()}
    assert found == {
        ("1", "2026-01-01T10:00:00Z", "2026-01-01T11:00:00Z", "a"),
        ("1", "2026-01-01T11:00:00Z", "2026-01-03T10:00:00Z", "c"),
        ("1", "2026-01-03T10:00:00Z", "2026-01-04T00:00:00Z", "b"),
        ("1", "2026-01-05T00:00:00Z", None, "e"),
        ("2", "2026-01-01T10:00:00Z", "2026-01-02T00:00:00Z", "z"),
        ("2", "2026-01-02T00:00:00Z", None, "w"),
    }
    changed = {tuple(r) for r in history.differences(log(spark, rows), "accountid").where("column_name <> 'accountid'").collect()}
    assert changed == {
        ("1", "2026-01-01T11:00:00Z", "name", "Ann", "ann"),
        ("1", "2026-01-03T10:00:00Z", "name", "ann", "Ann"),
        ("1", "2026-01-03T10:00:00Z", "city", None, "Oslo"),
        ("2", "2026-01-02T00:00:00Z", "city", "Rome", None),
    }
    assert history.versions(log(spark, []), "accountid").count() == history.differences(log(spark, []), "accountid").count() == 0


def test_versions_of_a_busy_record_follow_each_other(spark):
    times = spark.range(0, 200_000, 7).selectExpr("timestamp_seconds(1767225600 + id * 31) as t")
    rows = times.selectExpr("'1' as accountid", "'Update' as eventtype", "'' as load_ts", "date_format(t, \"yyyy-MM-dd'T'HH:mm:ss'Z'\") as modifiedon", "sha2(string(t), 256) as sha_key")
    found = sorted((r.valid_from, r.valid_to) for r in history.versions(rows, "accountid").collect())
    assert len(found) == rows.count()
    assert [b for _, b in found] == [a for a, _ in found[1:]] + [None]
