import json

import pytest
from pyspark.sql import functions as F

from feedloom.config import RunContext
from feedloom.operators import messages as M
from feedloom.operators import schema as S
from feedloom.plans import ingest
from feedloom.plans.ingest import Loader, ReconcileFailed, StopRun, align_rows, read_schema
from feedloom.sources.tables import TableStore
from fixtures_f1 import B1, B2
from helpers import envelope, landing


def _loader(spark, scratch, batches, max_batches=1):
    from feedloom.config import IngestConfig

    files, lines = landing(spark, batches)
    store = TableStore(spark, scratch)
    return store, Loader(spark, store, files, lines, IngestConfig(max_batches=max_batches))


def test_new_tables_order_columns_by_the_name_before_it_was_made_safe(spark, scratch):
    # Invented messages: one with a key that no column can be named after, and a table whose messages carry no keys.
    messages = [envelope('{"visitid":"1","@odata.etag":"W/1","_owner":"x"}', "visit", "Create", "m1"), envelope("{}", "ping", "Create", "m2")]
    store, loader = _loader(spark, scratch, {"b1": messages})
    loader.ingest_run(RunContext("run-o", "2026-03-10 00:00:00"))
    assert store.columns("visit")[5:-2] == ["x__odata_etag_d1c57aca", "_owner", "visitid"]
    assert '"x__odata_etag_d1c57aca"' in read_schema(store, "visit") and store.read("ping").count() == 1


def test_tables_whose_messages_carry_no_keys_miss_their_stored_columns(spark):
    loaded = M.parse_messages(spark.createDataFrame([(envelope("{}", "account", "Create", "m1"),)], "raw string"))
    drift = S.schema_drift(S.needed_columns(loaded), S.stored_columns(spark, {"account": ["eventtype", "name"], "contact": ["name"]}))
    assert [tuple(r) for r in drift.collect()] == [("account", "name", "missing")]


def test_rows_of_a_very_wide_table_hold_each_key_in_its_column(spark):
    # Invented messages: of 1,000 columns each fills its own, one of two names that differ in case, and a null.
    raw = [(envelope(f'{{"k{i}":"=v{i}","n":null,"e":""}}', "wide", "Create", f"m{i}")[:-1] + f',"x.Y":{i}}}',) for i in range(40)]
    rows = M.parse_messages(spark.createDataFrame(raw, "raw string"))
    sources = {f"k{i}": [("key", f"k{i}")] for i in range(1000)} | {c: [("key", c)] for c in "ne"} | {"env__x_y": [("key", "q"), ("extra", "x.y")]}
    columns = ["message__id", *sources, "unfilled"]
    found = {r["message__id"]: r.asDict() for r in align_rows(rows, columns, sources, RunContext("r", "2026-01-01 00:00:00")).collect()}
    expected = {c: "" for c in columns}
    assert found == {f"m{i}": expected | {"message__id": f"m{i}", f"k{i}": f"=v{i}", "n": None, "env__x_y": str(i)} for i in range(40)}
    named = align_rows(rows, ["n", "e"], sources, RunContext("r", "2026-01-01 00:00:00"), "NULL").distinct().collect()
    assert [tuple(r) for r in named] == [("NULL", "")]


def test_a_run_stages_each_text_once_and_side_tables_still_hold_it(spark, scratch, monkeypatch):
    # Invented messages: one sent twice with an extra field, and one whose payload is cut off.
    sent = envelope('{"id":"1"}', "account", "Create", "m1")[:-1] + ',"Region":"N"}'
    store, loader = _loader(spark, scratch, {"b1": [sent, sent, envelope('{"id":', "account", "Create", "m2")]})
    columns, stage = [], ingest._stage_bucketed
    monkeypatch.setattr(ingest, "_stage_bucketed", lambda store, df, *rest: columns.extend(df.columns) or stage(store, df, *rest))
    result = loader.ingest_run(RunContext("run-s", "2026-03-10 00:00:00"))
    assert "raw" in columns and not {"entitydata", "extras"} & set(columns)
    assert sorted((r["kind"], r["source_name"]) for r in result.needed) == [("extra", "region"), ("key", "id")]
    own = {"entitylogicalname": "account", "eventtype": "Create", "process__id": "run-s", "load_ts": "2026-03-10 00:00:00"}
    assert json.loads(store.read("duplicate_records").first()["entitystring"]) == own | {"entitydata": '{"id":"1"}', "Region": "N", "message__id": "m1"}
    assert json.loads(store.read("bad_records").first()["entitystring"]) == own | {"entitydata": '{"id":', "message__id": "m2"}


def test_two_runs_widen_account_and_commit(spark, scratch):
    store, loader = _loader(spark, scratch, {"b1": B1, "b2": B2})
    r1 = loader.ingest_run(RunContext("run-1", "2026-03-10 00:00:00"))
    assert r1.n_read == 8
    assert store.columns("account") == ["entitylogicalname", "eventtype", "message__id", "process__id", "load_ts",
                                         "city", "id", "name", "sha_key", "sha_key2"]
    r2 = loader.ingest_run(RunContext("run-2", "2026-03-11 00:00:00"))
    assert r2.n_read == 4
    assert store.columns("account")[-1] == "fax"
    rows = {r["message__id"]: (r["city"], r["id"], r["name"], r["fax"]) for r in store.read("account").collect()}
    assert rows == {"m01": ("", "1", "Ann", ""), "m02": ("Oslo", "2", "", ""), "m10": ("", "3", "", "555"),
                    "m11": ("", "3", "", "555")}
    email = store.read("contact").first()["email"]
    assert email is None
    assert sorted(r["reason"] for r in store.read("bad_records").collect()) == ["bad_envelope", "bad_payload", "no_entity"]
    assert sorted(r["reason"] for r in store.read("duplicate_records").collect()) == ["dup_batch", "dup_history", "dup_history"]
    ledger = store.read("load_ledger").collect()
    assert sorted(r["process__id"] for r in ledger) == ["run-1", "run-2"]
    assert loader.ingest_run() is None
    report = {r["entitylogicalname"]: (r["count"], r["count_loaded"]) for r in r1.report.collect()}
    assert report["account"] == (3, 2) and report["bad_records"] == (None, 3) and report[None] == (1, None)
    assert '"fax"' in read_schema(store, "account")


def test_retry_after_stop_writes_nothing_twice(spark, scratch):
    store, loader = _loader(spark, scratch, {"b1": B1}, max_batches=3)
    run = RunContext("run-r", "2026-03-10 00:00:00")
    with pytest.raises(StopRun):
        loader.ingest_run(run, stop_after=2)
    assert store.read("load_ledger").count() == 0
    result = loader.ingest_run(run)
    for t in result.written:
        df = store.read(t).where(F.col("process__id") == "run-r")
        assert df.count() == df.distinct().count() or t == "bad_records"
    assert sum(result.loaded_counts.values()) == 8
    assert store.read("load_ledger").count() == 1


def test_retry_at_a_later_time_commits(spark, scratch):
    store, loader = _loader(spark, scratch, {"b1": B1}, max_batches=3)
    with pytest.raises(StopRun):
        loader.ingest_run(RunContext("run-l", "2026-03-10 00:00:00"), stop_after=3)
    result = loader.ingest_run(RunContext("run-l", "2026-03-11 00:00:00"))
    assert sum(result.loaded_counts.values()) == 8
    assert [r["load_ts"] for r in store.read("load_ledger").collect()] == ["2026-03-10 00:00:00"]


def test_empty_input_commits_without_tables(spark, scratch):
    store, loader = _loader(spark, scratch, {"b1": ["   ", ""]})
    result = loader.ingest_run(RunContext("run-e", "2026-03-10 00:00:00"))
    assert result.n_read == 0
    assert store.read("load_ledger").count() == 1
    assert not store.exists("account")


def test_reconcile_failure_leaves_ledger_unchanged(spark, scratch, monkeypatch):
    store, loader = _loader(spark, scratch, {"b1": B1})
    import feedloom.plans.audit as audit

    real = audit.count_loaded_in

    def losing(store_, run_id, names):
        return real(store_, run_id, names).where(F.col("table_name") != "account")

    monkeypatch.setattr(audit, "count_loaded_in", losing)
    with pytest.raises(ReconcileFailed):
        loader.ingest_run(RunContext("run-x", "2026-03-10 00:00:00"))
    assert store.read("load_ledger").count() == 0


def test_positional_mode_reproduces_the_legacy_hash(spark, scratch):
    from feedloom.config import IngestConfig

    files, lines = landing(spark, {"b1": B1[:2] + B1[3:4]})
    store = TableStore(spark, scratch)
    loader = Loader(spark, store, files, lines, IngestConfig(hash_mode="positional", null_token="None"))
    loader.ingest_run(RunContext("run-p", "2026-03-10 00:00:00"))
    rows = {r["message__id"]: r["sha_key2"] for r in store.read("account").collect()}
    assert rows["m01"] == '||1||Ann||{"Id":"1","Name":"Ann"}'
    assert rows["m02"] == 'Oslo||2||||{"Id":"2","City":"Oslo"}'
    contact = store.read("contact").first()
    assert contact["email"] == "None" and contact["sha_key2"] == 'None||7||{"Id":"7","Email":null}'


@pytest.mark.parametrize("stop_after", [0, 1, 3, 4])
def test_every_stop_point_resumes_to_the_same_counts(spark, scratch, stop_after):
    import os

    base_store, base = _loader(spark, os.path.join(scratch, "base"), {"b1": B1, "b2": B2}, max_batches=3)
    ref = base.ingest_run(RunContext("run-s", "2026-03-10 00:00:00")).loaded_counts
    store, loader = _loader(spark, os.path.join(scratch, "stopped"), {"b1": B1, "b2": B2}, max_batches=3)
    run = RunContext("run-s", "2026-03-10 00:00:00")
    try:
        loader.ingest_run(run, stop_after=stop_after)
    except StopRun:
        pass
    result = loader.ingest_run(run)
    assert result.loaded_counts == ref
    ledger = store.read("load_ledger").where(F.col("process__id") == "run-s")
    assert ledger.count() == ledger.select("id").distinct().count() == 2


def test_drain_laws(spark, scratch):
    store, loader = _loader(spark, scratch, {"b1": B1, "b2": B2, "b3": B1[:3]}, max_batches=1)
    n_read = loaded = 0
    distinct = set()
    while True:
        r = loader.ingest_run(load_ts="2026-03-10 00:00:00")
        if r is None:
            break
        n_read += r.n_read
        for row in r.staged.collect():
            if row["disposition"] == "loaded":
                loaded += 1
            if row["disposition"] in ("loaded", "dup_batch", "dup_history"):
                distinct.add((row["table_name"], row["sha_key"]))
    assert n_read == len(B1) + len(B2) + 3
    assert loaded == len(distinct)
    assert store.read("load_ledger").select("id").distinct().count() == store.read("load_ledger").count() == 3


def test_remove_staging_deletes_only_the_run_folder(spark, scratch):
    import os

    store, loader = _loader(spark, scratch, {"b1": B1})
    result = loader.ingest_run(RunContext("run-c", "2026-03-10 00:00:00"))
    path = result.staging_path.replace("file:", "")
    assert os.path.isdir(path)
    loader.remove_staging(result)
    assert not os.path.exists(path)
    assert store.read("account").count() == 2 and os.path.isdir(os.path.join(scratch, "account"))


def test_repeated_message_identity_stops_before_any_write(spark, scratch):
    from feedloom.operators.quality import CheckFailed
    from helpers import FILE_SCHEMA, LINE_SCHEMA
    import datetime as dt

    files = spark.createDataFrame([("/l/b1/f", "/l/b1", "f", 10, dt.datetime(2026, 3, 1))], FILE_SCHEMA)
    # made up for the test: two lines claim the same line number of one file
    lines = spark.createDataFrame([(0, "/l/b1/f", "/l/b1", 1, B1[0]), (1, "/l/b1/f", "/l/b1", 1, B1[1])], LINE_SCHEMA)
    store = TableStore(spark, scratch)
    loader = Loader(spark, store, files, lines)
    with pytest.raises(CheckFailed):
        loader.ingest_run(RunContext("run-u", "2026-03-10 00:00:00"))
    assert not store.exists("account") and store.read("load_ledger").count() == 0


def test_drain_parses_the_backlog_once(spark, scratch, monkeypatch):
    from feedloom.operators import messages as M

    real, parses = M.parse_messages, []
    monkeypatch.setattr(M, "parse_messages", lambda *args: parses.append(1) or real(*args))
    store, loader = _loader(spark, scratch, {"b1": B1, "b2": B2, "b3": B1[:3], "b4": [" "]}, max_batches=1)
    rows = {r["batch_dir"][-2:]: tuple(r)[1:] for r in loader.drain("2026-03-10 00:00:00").collect()}
    assert len(parses) == 1
    assert rows["b1"] == (1, 8, 4, 3, 1) and rows["b3"] == (3, 3, 0, 0, 3) and rows["b4"] == (4, 0, 0, 0, 0)
    reasons = store.read("duplicate_records").groupBy("process__id", "reason").count()
    assert reasons.where("reason = 'dup_history'").count() == 2
    assert store.read("load_ledger").select("process__id").distinct().count() == 4
    assert loader.ingest_run() is None


def test_staging_keeps_all_rows_of_many_sinks(spark, scratch):
    from feedloom.plans import ingest

    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    rows = spark.range(1_000).selectExpr("id", f"id % {ingest.OPEN_FILES + 8} as sink").coalesce(1)
    staged = ingest._stage(rows, f"{scratch}/staged", "sink")
    assert sorted(staged.collect()) == sorted(rows.collect())
    assert spark.conf.get(name) == before
