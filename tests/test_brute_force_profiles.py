"""Profile and backlog queries against the plain-Python parser, over every readable message."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from brute_force import parsed_messages, split_line
from conftest import data_dir
from feedloom.plans import backlog, profiles


@pytest.fixture(scope="module")
def feed():
    folder = data_dir("sf0.01")
    files = pq.read_table(f"{folder}/landing_files.parquet").to_pylist()
    readable = {f["file_path"] for f in files if not f["file_name"].startswith(("_", ".")) and f["size_bytes"] > 0}
    msgs = []
    for line in pq.read_table(f"{folder}/landing_lines.parquet").to_pylist():
        if line["file_path"] in readable:
            for i, raw in enumerate(split_line(line["value"]), start=1):
                msgs.append({"file_path": line["file_path"], "batch_dir": line["batch_dir"],
                             "line_no": line["line_no"], "piece_no": i, "raw": raw})
    return folder, parsed_messages(msgs)


def _key(r):
    return (r["file_path"], r["line_no"], r["piece_no"])


def _name(m):
    e = m["envelope"]
    n = e.get("entitylogicalname") if e else None
    return n.lower() if n else None


def test_parse_envelopes(spark, feed):
    folder, msgs = feed
    got = {_key(r): (r["envelope_ok"], r["entitylogicalname"], r["eventtype"], r["messageid"], dict(r["extras"] or {}) if r["envelope_ok"] else None)
           for r in backlog.parse_envelopes(spark, folder).collect()}
    want = {}
    for m in msgs:
        e = m["envelope"]
        if e is None:
            want[_key(m)] = (False, None, None, None, None)
        else:
            extras = {k: v for k, v in e.items() if k not in ("entitydata", "entitylogicalname", "eventtype", "messageid")}
            want[_key(m)] = (True, e.get("entitylogicalname"), e.get("eventtype"), e.get("messageid"), extras)
    assert got == want


def test_normalize_payloads(spark, feed):
    folder, msgs = feed
    got = sorted((r["file_path"], r["line_no"], r["piece_no"], r["key"], r["value"])
                 for r in backlog.normalize_payloads(spark, folder).collect())
    want = sorted(_key(m) + (k, v) for m in msgs if m["payload"] is not None for k, v in m["payload"].items())
    assert got == want


def test_discover_keys_and_value_types(spark, feed):
    folder, msgs = feed
    counts, types = Counter(), defaultdict(Counter)
    for m in msgs:
        if m["payload"] is not None and _name(m):
            for k in m["payload"]:
                counts[(_name(m), k)] += 1
                types[(_name(m), k)][m["types"][k]] += 1
    got = {(r["table_name"], r["key"]): tuple(r[c] for c in ("n_string", "n_integer", "n_decimal", "n_boolean", "n_null", "n_object", "n_array"))
           for r in profiles.payload_value_types(spark, folder).collect()}
    want = {k: tuple(types[k][t] for t in ("string", "integer", "decimal", "boolean", "null", "object", "array")) for k in counts}
    assert got == want


def test_message_size_stats(spark, feed):
    folder, msgs = feed
    agg = defaultdict(list)
    for m in msgs:
        agg[_name(m) if m["envelope"] is not None else None].append(len(m["raw"]))
    got = {r["table_name"]: (r["n_messages"], r["total_chars"], r["max_chars"]) for r in profiles.message_size_stats(spark, folder).collect()}
    assert got == {t: (len(v), sum(v), max(v)) for t, v in agg.items()}


def test_record_versions(spark, feed):
    folder, msgs = feed
    from brute_force import _written
    import hashlib

    rec = defaultdict(lambda: [0, set(), 0, 0])
    for m in msgs:
        t = _name(m)
        if m["payload"] is None or not t:
            continue
        rid = m["payload"].get(t + "id")
        if rid is None:
            continue
        p = m["payload"]
        text = "||".join(_written(k) + "=" + _written(p[k]) for k in sorted(p)) + "##" + _written(m["envelope"].get("eventtype"))
        r = rec[(t, rid)]
        r[0] += 1
        r[1].add(hashlib.sha256(text.encode()).hexdigest())
        r[2] += m["envelope"].get("eventtype") == "Create"
        r[3] += m["envelope"].get("eventtype") == "Delete"
    got = {(r["table_name"], r["record_id"]): (r["n_messages"], r["n_versions"], r["n_create"], r["n_delete"])
           for r in profiles.record_versions(spark, folder).collect()}
    assert got == {k: (v[0], len(v[1]), v[2], v[3]) for k, v in rec.items()}


def test_envelope_extra_fields(spark, feed):
    folder, msgs = feed
    n, types = Counter(), defaultdict(set)
    for m in msgs:
        if m["envelope"] is not None:
            for k, t in m["extra_types"].items():
                n[k] += 1
                types[k].add(t)
    got = {r["field_name"]: (r["n_messages"], list(r["json_types"])) for r in profiles.envelope_extra_fields(spark, folder).collect()}
    assert got == {k: (n[k], sorted(types[k])) for k in n}
