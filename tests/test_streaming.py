import os

from pyspark.sql import functions as F

from feedloom.config import IngestConfig
from feedloom.plans.ingest import Loader
from feedloom.sources.tables import TableStore
from feedloom.streaming import feed
from fixtures_f1 import B1, B2
from helpers import envelope, landing


def test_stream_ingest_ends_with_the_tables_of_batch_loading(spark, scratch):
    files, lines = landing(spark, {"b1": B1, "b2": B2})
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    lines.coalesce(1).write.parquet(os.path.join(src, "landing_lines.parquet"))
    stream = spark.readStream.schema(feed.LINE_SCHEMA).parquet(os.path.join(src, "landing_lines.parquet"))
    store = TableStore(spark, os.path.join(scratch, "streamed"))
    feed.stream_ingest(stream, files, store, os.path.join(scratch, "ckpt"), IngestConfig(), "2026-03-10 00:00:00")

    batch_store = TableStore(spark, os.path.join(scratch, "batch"))
    loader = Loader(spark, batch_store, files, lines, IngestConfig())
    while loader.ingest_run(load_ts="2026-03-10 00:00:00") is not None:
        pass

    for t in ("account", "contact", "lead"):
        streamed = sorted(r["sha_key"] for r in store.read(t).collect())
        batch = sorted(r["sha_key"] for r in batch_store.read(t).collect())
        assert streamed == batch
    assert store.read("load_ledger").select("id").distinct().count() == 2
    again = feed.stream_ingest(
        spark.readStream.schema(feed.LINE_SCHEMA).parquet(os.path.join(src, "landing_lines.parquet")),
        files, store, os.path.join(scratch, "ckpt2"), IngestConfig(), "2026-03-11 00:00:00")
    assert again is not None
    assert store.read("account").count() == batch_store.read("account").count()


def test_quarantine_monitor_counts_per_file(spark, scratch):
    files, lines = landing(spark, {"b1": B1})
    src = os.path.join(scratch, "src")
    lines.coalesce(1).write.parquet(os.path.join(src, "landing_lines.parquet"))
    stream = spark.readStream.schema(feed.LINE_SCHEMA).parquet(os.path.join(src, "landing_lines.parquet"))
    counts = feed.quarantine_monitor(stream, files)
    q = counts.writeStream.outputMode("complete").format("memory").queryName("monitor_test").trigger(availableNow=True).start()
    q.awaitTermination()
    row = spark.table("monitor_test").first()
    assert (row["n_bad_envelope"], row["n_no_entity"]) == (1, 1)


def test_a_directory_spread_over_micro_batches_loads_whole(spark, scratch):
    files, lines = landing(spark, {"b1": B1, "b2": B2})
    src = os.path.join(scratch, "landing_lines.parquet")
    lines.repartition(3, "line_id").write.parquet(src)
    stream = spark.readStream.schema(feed.LINE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
    store = TableStore(spark, os.path.join(scratch, "streamed"))
    feed.stream_ingest(stream, files, store, os.path.join(scratch, "ckpt"))
    assert feed.stored_outcomes(store).agg(F.sum("n_messages")).first()[0] == len(B1) + len(B2)
    assert sorted(r["id"] for r in store.read("load_ledger").collect()) == ["/landing/feed/b1", "/landing/feed/b2"]


def test_extra_fields_that_differ_in_case_fill_one_column(spark, scratch):
    # Messages made up for the test.
    texts = [envelope(f'{{"accountid":"{i}"}}', "account", "Create", str(i), close=False) + end
             for i, end in enumerate((',"Region":"n"}', ',"region":"s"}', ',"region":"x","Region":"w"}'))]
    files, lines = landing(spark, {"b1": texts})
    store = TableStore(spark, os.path.join(scratch, "store"))
    Loader(spark, store, files, lines).ingest_run()
    found = store.read("account").select("accountid", "env__region").collect()
    assert sorted(map(tuple, found)) == [("0", "n"), ("1", "s"), ("2", "w")]
