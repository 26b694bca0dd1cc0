"""Small landing areas built in the tests, and row comparison helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

FILE_SCHEMA = "file_path string, batch_dir string, file_name string, size_bytes bigint, modified_ts timestamp"
LINE_SCHEMA = "line_id bigint, file_path string, batch_dir string, line_no int, value string"


def landing(spark: SparkSession, batches: dict[str, list[str]], one_line: bool = False, root: str = "/landing/feed"):
    """Files and lines frames: one file per batch directory, one message per line unless ``one_line``."""
    files, lines = [], []
    line_id = 0
    for i, (batch, msgs) in enumerate(sorted(batches.items())):
        d = f"{root}/{batch}"
        path = f"{d}/part-0.json"
        texts = ["".join(msgs)] if one_line else list(msgs)
        size = sum(len(t.encode("utf-8")) + 1 for t in texts)
        files.append((path, d, "part-0.json", size, dt.datetime(2026, 3, 1 + i, 12, 0, 0)))
        files.append((f"{d}/_SUCCESS", d, "_SUCCESS", 0, dt.datetime(2026, 3, 1 + i, 12, 5, 0)))
        for n, t in enumerate(texts, start=1):
            lines.append((line_id, path, d, n, t))
            line_id += 1
    return spark.createDataFrame(files, FILE_SCHEMA), spark.createDataFrame(lines, LINE_SCHEMA)


def envelope(payload: str, entity: str | None, eventtype: str, messageid: str, close: bool = True) -> str:
    """One envelope line with the payload JSON-escaped into entitydata."""
    esc = payload.replace("\\", "\\\\").replace('"', '\\"')
    body = '{"entitydata":"' + esc + '"'
    if entity is not None:
        body += ',"entitylogicalname":"' + entity + '"'
    body += ',"eventtype":"' + eventtype + '","messageid":"' + messageid + '"'
    return body + ("}" if close else "")


def rows_as_set(df, columns=None):
    cols = columns or df.columns
    return sorted(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    return v
