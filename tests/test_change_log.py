import os

from pyspark.sql import functions as F

from conftest import data_dir
from feedloom.functions.jsonparse import with_strict_entries
from feedloom.plans import audit, streams


def test_texts_are_judged_by_their_json_alone(spark):
    texts = ['{"a":"feedloom-end"}', '{"a":1},{"b":2}', '{"a":1}] x', '{"\\u0000feedloom-end":0}', " {} ", None]
    rows = with_strict_entries(spark.createDataFrame([(t,) for t in texts], "text string"), "text", "entries").collect()
    assert [r.entries is not None for r in rows] == [True, False, False, True, True, False]


def test_deleted_records_have_no_state(spark):
    folder = data_dir("sf0.1")
    live = audit.current_record_state(spark, folder).where("table_name = 'account'")
    log = spark.read.parquet(f"{folder}/account.parquet").where("accountid <> ''")
    last = log.groupBy("accountid").agg(
        F.max(F.when(F.col("eventtype") == "Delete", F.col("load_ts"))).alias("deleted"),
        F.max(F.when(~F.col("eventtype").eqNullSafe("Delete"), F.col("load_ts"))).alias("changed")).collect()
    want = {r.accountid for r in last if r.changed and (not r.deleted or r.deleted < r.changed)}
    assert len(want) < len(last)
    assert {r.record_id for r in live.collect()} == want


def test_streams_read_a_folder_of_part_files_like_one_file(spark, scratch):
    source, copy = data_dir("sf0.001"), f"{scratch}/copy"
    os.mkdir(copy)
    for name in set(os.listdir(source)) - {"landing_lines.parquet"}:
        os.symlink(f"{source}/{name}", f"{copy}/{name}")
    spark.read.parquet(f"{source}/landing_lines.parquet").repartition(5).write.parquet(f"{copy}/landing_lines.parquet")
    for query in (streams.stream_ingest, streams.stream_quarantine_monitor):
        one, many = (sorted(map(str, query(spark, folder).collect())) for folder in (source, copy))
        assert one and one == many
