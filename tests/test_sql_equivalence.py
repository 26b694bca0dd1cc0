"""Queries compared with DuckDB running their SQL over the same tables."""

import duckdb
import pytest

from conftest import data_dir
from feedloom.plans import audit, backlog
from helpers import rows_as_set

TABLES = ("landing_files", "landing_lines", "load_ledger", "account", "contact", "bad_records", "duplicate_records")

CASES = [
    (backlog.list_batches, backlog.BATCH_LISTING_SQL),
    (backlog.pending_batches, backlog.PENDING_BATCHES_SQL),
    (backlog.limit_batches, backlog.CHOSEN_BATCHES_SQL),
    (backlog.read_batches, backlog.CHOSEN_LINES_SQL),
    (backlog.split_messages, backlog.SPLIT_MESSAGES_SQL),
    (audit.ledger_anomalies, audit.LEDGER_ANOMALIES_SQL),
    (audit.file_integrity_check, audit.FILE_SIZE_MISMATCH_SQL),
    (audit.duplicate_summary, audit.DUPLICATE_SUMMARY_SQL),
    (audit.history_integrity, audit.HISTORY_INTEGRITY_SQL),
    (audit.run_history, audit.RUN_HISTORY_SQL),
    (audit.rows_of_run, audit.ROWS_OF_LATEST_RUN_SQL),
    (audit.count_loaded, audit.COUNT_LOADED_LATEST_RUN_SQL),
    (audit.scan_loaded, audit.STORED_LAYOUT_SQL),
]


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_its_sql(spark, scale, query, sql):
    folder = data_dir(scale)
    got = query(spark, folder)
    con = _duck(folder)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    expected = sorted(tuple(_norm(v) for v in row) for row in rel.fetchall())
    assert names == got.columns
    assert rows_as_set(got) == expected


def _norm(v):
    from helpers import _norm as n

    return n(v)
