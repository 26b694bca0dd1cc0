import os

from pyspark.sql import functions as F

from feedloom.config import IngestConfig, RunContext
from feedloom.plans.ingest import Loader
from feedloom.sources import landing as L
from feedloom.sources.tables import TableStore
from fixtures_f1 import B1, B2


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_directory_reader_skips_markers_and_partial_files(spark, scratch):
    root = os.path.join(scratch, "landing")
    _write(os.path.join(root, "b1", "part-0.json"), "\n".join(B1) + "\n")
    _write(os.path.join(root, "b1", "_SUCCESS"), "")
    _write(os.path.join(root, "b2", "part-0.json"), "".join(B2))  # no newline at all
    _write(os.path.join(root, "b2", ".inprogress-1.json"), B2[0] + "\n")
    _write(os.path.join(root, "b3", "_SUCCESS"), "")
    files, lines = L.read_landing_directory(spark, root)
    batches = {r["batch_dir"].rsplit("/", 1)[1]: r["n_files"] for r in L.list_batches(files).collect()}
    assert batches == {"b1": 1, "b2": 1}
    msgs = L.split_messages(L.all_readable_lines(files, lines))
    assert msgs.count() == len(B1) + len(B2)
    per_line = {r["line_no"] for r in msgs.where(F.col("batch_dir").endswith("/b1")).collect()}
    assert per_line == set(range(1, len(B1) + 1))


def test_loads_from_real_directories_oldest_first(spark, scratch):
    root = os.path.join(scratch, "landing")
    _write(os.path.join(root, "b1", "part-0.json"), "\n".join(B1) + "\n")
    _write(os.path.join(root, "b2", "part-0.json"), "\n".join(B2) + "\n")
    os.utime(os.path.join(root, "b1", "part-0.json"), (1_700_000_000, 1_700_000_000))
    os.utime(os.path.join(root, "b2", "part-0.json"), (1_700_100_000, 1_700_100_000))
    files, lines = L.read_landing_directory(spark, root)
    store = TableStore(spark, os.path.join(scratch, "store"))
    loader = Loader(spark, store, files, lines, IngestConfig(max_batches=1))
    first = loader.ingest_run(RunContext("r1", "2026-03-10 00:00:00"))
    assert [d.rsplit("/", 1)[1] for d in first.directories] == ["b1"]
    second = loader.ingest_run(RunContext("r2", "2026-03-11 00:00:00"))
    assert [d.rsplit("/", 1)[1] for d in second.directories] == ["b2"]
    assert loader.ingest_run() is None
    assert store.read("account").count() == 4


def test_line_numbers_across_file_splits(spark, scratch):
    root = os.path.join(scratch, "landing")
    body = [f"line {i} " + "x" * 200 for i in range(1, 3001)]
    _write(os.path.join(root, "b1", "big.json"), "\n".join(body) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        files, lines = L.read_landing_directory(spark, root)
        got = {r["line_no"]: r["value"] for r in lines.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {i: body[i - 1] for i in range(1, 3001)}
