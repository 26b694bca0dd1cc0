"""classify_messages against an independent plain-Python classifier on the stored tables."""

import pyarrow.parquet as pq
import pytest

from brute_force import classify, split_line
from conftest import data_dir
from feedloom.plans import backlog


def _pending_messages(folder):
    files = pq.read_table(f"{folder}/landing_files.parquet").to_pylist()
    lines = pq.read_table(f"{folder}/landing_lines.parquet").to_pylist()
    ledger = {r["id"] for r in pq.read_table(f"{folder}/load_ledger.parquet").to_pylist()}
    readable = {f["file_path"] for f in files
                if not f["file_name"].startswith(("_", ".")) and f["size_bytes"] > 0}
    listed = {f["batch_dir"] for f in files if f["file_path"] in readable}
    pending = listed - ledger
    msgs = []
    for line in lines:
        if line["file_path"] in readable and line["batch_dir"] in pending:
            for i, raw in enumerate(split_line(line["value"]), start=1):
                msgs.append({"file_path": line["file_path"], "batch_dir": line["batch_dir"],
                             "line_no": line["line_no"], "piece_no": i, "raw": raw})
    history = set()
    for t in ("account", "contact"):
        for r in pq.read_table(f"{folder}/{t}.parquet", columns=["sha_key"]).to_pylist():
            history.add((t, r["sha_key"]))
    return msgs, history


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_classify_messages_matches_brute_force(spark, scale):
    folder = data_dir(scale)
    msgs, history = _pending_messages(folder)
    expected = classify(msgs, history)
    got = {(r["file_path"], r["line_no"], r["piece_no"]): (r["disposition"], r["table_name"], r["sha_key"])
           for r in backlog.classify_messages(spark, folder).collect()}
    assert set(got) == set(expected)
    diff = [(k, got[k], expected[k]) for k in expected if got[k] != expected[k]]
    assert diff == []
