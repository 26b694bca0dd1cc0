"""Removing runs that never committed, and loading again what was set aside."""

import pytest

from fixtures_f1 import B1
from feedloom.config import BAD_RECORDS_COLUMNS, RunContext
from feedloom.plans import repair
from feedloom.plans.ingest import Loader, StopRun
from feedloom.sources.tables import TableStore
from helpers import envelope, landing

TABLES = ("account", "contact", "lead", "bad_records", "duplicate_records")


def content(store):
    return {t: sorted(map(tuple, store.read(t).collect()), key=repr) for t in store.tables()}


def test_only_rows_of_uncommitted_runs_leave(spark, scratch):
    files, lines = landing(spark, {"b1": B1})
    store = TableStore(spark, scratch)
    loader = Loader(spark, store, files, lines)
    loader.ingest_run(RunContext("run-1", "2026-03-10 00:00:00"))
    before = content(store)
    columns = {t: store.columns(t) for t in TABLES}
    # Rows of two runs that committed nothing: one repeats a stored change, the others bring their own.
    for run, sha in (("lost", "new"), ("lost", "new"), ("lost", store.read("account").first()["sha_key"]), ("extra", "kept")):
        store.append("account", spark.createDataFrame([("account", run, sha)], "entitylogicalname string, process__id string, sha_key string"))
    report = {r.table_name: tuple(r)[1:] for r in repair.roll_back(store, ["extra"]).collect()}
    assert report == {"account": (6, 3, 3, 1), "contact": (1, 0, 1, 0), "lead": (1, 0, 1, 0), "bad_records": (3, 0, 3, None), "duplicate_records": (1, 0, 1, None)}
    assert {t: store.columns(t) for t in TABLES} == columns
    assert {r.table_name: r.n_removed for r in repair.roll_back(store).collect()}["account"] == 1
    assert content(store) == before
    assert sum(r.n_removed for r in repair.roll_back(store).collect()) == 0
    assert loader.ingest_run() is None


# Invented messages that were set aside although they pass: texts as they came, and snapshots with their old lineage.
SNAPSHOT = '{"entitydata":"%s","entitylogicalname":"%s","eventtype":"Create","message__id":"%s","depth":"1","process__id":"old","load_ts":"2026-01-01 00:00:00"}'
ASIDE = [
    (envelope('{"Id":"50"}', "account", "Create", "q1"), "bad_envelope"),
    (SNAPSHOT % ('{\\"Id\\":\\"50\\"}', "Account", "q2"), "bad_payload"),
    (SNAPSHOT % ('{\\"Id\\":\\"51\\",\\"Zip\\":\\"0150\\"}', "account", "q3"), "no_entity"),
    (SNAPSHOT % ('{\\"Id\\":\\"1\\",\\"Name\\":\\"Ann\\"}', "account", "q4"), "no_entity"),
    (SNAPSHOT % ('{\\"Id\\":\\"1\\",\\"Name\\":\\"Ann\\"}', "account", "q4"), "no_entity"),
    (SNAPSHOT % ("{}", "visit", "q5"), "no_entity"),
    (SNAPSHOT % ("{", "account", "q6"), "no_entity"),
    ("{", "bad_payload"),
]


def set_aside(spark, location):
    files, lines = landing(spark, {"b1": B1[:2]})
    store = TableStore(spark, location)
    Loader(spark, store, files, lines).ingest_run(RunContext("run-1", "2026-03-10 00:00:00"))
    store.create("bad_records", BAD_RECORDS_COLUMNS)
    store.append("bad_records", spark.createDataFrame([(t, "old", "2026-01-01 00:00:00", r) for t, r in ASIDE], ", ".join(f"{c} string" for c in BAD_RECORDS_COLUMNS)))
    return store


def test_messages_that_pass_now_are_loaded(spark, scratch):
    store = set_aside(spark, scratch)
    found = {tuple(r) for r in repair.reload(store).collect()}
    assert found == {("account", "loaded", 2), ("account", "dup_batch", 2), ("account", "dup_history", 1), ("visit", "loaded", 1),
                     ("account", "bad_payload", 1), (None, "bad_envelope", 1)}
    rows = {r.message__id: r for r in store.read("account").where("process__id = 'old'").collect()}
    assert rows["q3"].zip == "0150" and rows["q3"].env__depth == "1" and rows["q3"].load_ts == "2026-01-01 00:00:00"
    assert len(rows) == 2 and ("q1" in rows) != ("q2" in rows)
    assert {(r.entitystring, r.reason) for r in store.read("bad_records").collect()} == {ASIDE[6], ASIDE[7]}
    assert store.read("duplicate_records").count() == 3
    after = content(store)
    assert {tuple(r) for r in repair.reload(store).collect()} == {("account", "bad_payload", 1), (None, "bad_envelope", 1)}
    assert content(store) == after


@pytest.mark.parametrize("writes", [0, 1, 2, 3])
def test_a_stopped_reload_goes_on_where_it_was(spark, scratch, writes):
    store = set_aside(spark, scratch)
    with pytest.raises(StopRun):
        repair.reload(store, stop_after=writes)
    assert sum(r.n_rows for r in repair.reload(store).collect()) == len(ASIDE)
    assert {t: len(rows) for t, rows in content(store).items()} == {"account": 4, "visit": 1, "bad_records": 2, "duplicate_records": 3, "load_ledger": 1}
