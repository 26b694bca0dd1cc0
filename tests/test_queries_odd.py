"""Every backlog, profile and audit query runs on the small tables with nulls and repeated keys,
and the ones with laws keep them."""

import inspect

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from feedloom.plans import audit, backlog, profiles

QUERY_MODULES = (backlog, audit, profiles)


def _queries():
    for mod in QUERY_MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "folder"]:
                    yield pytest.param(fn, id=f"{mod.__name__.rsplit('.', 1)[1]}.{name}")


@pytest.mark.parametrize("query", list(_queries()))
def test_query_runs_on_odd_tables(spark, query):
    df = query(spark, data_dir("odd"))
    df.write.format("noop").mode("overwrite").save()


def test_dispositions_cover_the_backlog_once(spark):
    folder = data_dir("odd")
    c = backlog.classify_messages(spark, folder)
    n_msgs = backlog.Inputs(spark, folder).messages_pending.count()
    assert c.count() == n_msgs
    assert c.select("file_path", "line_no", "piece_no").distinct().count() == n_msgs
    summary = backlog.disposition_summary(spark, folder).agg(F.sum("n_messages")).first()[0]
    assert summary == n_msgs


def test_count_by_entity_sums_to_well_formed_envelopes(spark):
    folder = data_dir("odd")
    total = backlog.count_by_entity(spark, folder).agg(F.sum("n_messages")).first()[0]
    env = backlog.parse_envelopes(spark, folder)
    pending = backlog.Inputs(spark, folder).messages_pending.select("file_path", "line_no", "piece_no")
    assert total == env.join(pending, ["file_path", "line_no", "piece_no"]).where("envelope_ok").count()


def test_one_survivor_per_fingerprint(spark):
    d = backlog.dedupe_within_run(spark, data_dir("odd"))
    per_group = d.groupBy("table_name", "sha_key").agg(F.count_if(~F.col("is_duplicate")).alias("k"))
    assert per_group.where("k != 1").count() == 0


def test_payload_value_type_counts_sum_to_key_counts(spark):
    folder = data_dir("sf0.01")
    types = profiles.payload_value_types(spark, folder)
    total = sum(F.col(c) for c in types.columns if c.startswith("n_"))
    norm = backlog.normalize_payloads(spark, folder)
    fp = backlog.fingerprint(spark, folder).select("file_path", "line_no", "piece_no", "table_name")
    per_key = norm.join(fp, ["file_path", "line_no", "piece_no"]).where(F.col("table_name").isNotNull() & (F.col("table_name") != "")).groupBy("table_name", "key").count()
    joined = types.select("table_name", "key", total.alias("t")).join(per_key, ["table_name", "key"], "full")
    assert joined.where(~F.col("t").eqNullSafe(F.col("count"))).count() == 0


def test_row_ids_are_unique_and_sorted_output_is_ordered(spark):
    folder = data_dir("odd")
    ids = backlog.assign_row_ids(spark, folder)
    assert ids.count() == ids.select("row_id").distinct().count()
    names = [r["entitylogicalname"] for r in backlog.sort_by_entity(spark, folder).collect()]
    nulls = [n for n in names if n is None]
    rest = [n for n in names if n is not None]
    assert names[: len(nulls)] == nulls and rest == sorted(rest, key=lambda s: s.encode("utf-8"))


def test_stage_counts_only_shrink(spark):
    rows = backlog.stage_counts(spark, data_dir("sf0.01")).collect()
    assert rows
    for r in rows:
        assert r["n_read"] >= r["n_parsed"] >= r["n_unique"] >= r["n_loaded"] >= 0
    assert sum(r["n_read"] for r in rows) == backlog.classify_messages(spark, data_dir("sf0.01")).count()


def test_count_loaded_counts_missing_tables_as_zero(spark, scratch):
    from feedloom.sources.tables import TableStore

    store = TableStore(spark, scratch)
    store.create("bad_records", ["entitystring", "process__id", "load_ts", "reason"])
    got = {r["table_name"]: r["count_loaded"] for r in audit.count_loaded_in(store, "r", ["bad_records", "nope"]).collect()}
    assert got == {"bad_records": 0, "nope": 0}
