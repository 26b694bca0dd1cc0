import pytest
from pyspark.sql import functions as F

from feedloom.operators import classify as C
from feedloom.operators import messages as M
from feedloom.sources import landing as L
from fixtures_f1 import B1
from helpers import landing

def message_id():
    return F.coalesce(F.col("messageid"), F.regexp_extract("raw", '"messageid":"(m[0-9]+)"', 1))


def test_dispositions_partition_and_replay_loads_nothing(spark):
    files, lines = landing(spark, {"b1": B1 + B1})
    parsed = M.parse_messages(L.split_messages(L.all_readable_lines(files, lines)))
    first = C.classify(parsed, None)
    assert first.count() == 2 * len(B1)
    assert first.select(*M.POSITION).distinct().count() == 2 * len(B1)
    loaded = first.where("disposition = 'loaded'").select("storage_table", "sha_key")
    again = C.classify(parsed, loaded)
    assert again.where("disposition = 'loaded'").count() == 0


def test_key_order_and_white_space_do_not_change_dispositions(spark):
    msgs = [
        '{"entitydata":"{\\"b\\":1,\\"a\\":\\"x\\"}","entitylogicalname":"Account","eventtype":"Create","messageid":"1"}',
        '{"entitydata":" { \\"A\\" : \\"x\\" , \\"b\\":1 } ","entitylogicalname":"account","eventtype":"Create","messageid":"2"}',
    ]
    files, lines = landing(spark, {"b1": msgs})
    out = C.classify(M.parse_messages(L.split_messages(L.all_readable_lines(files, lines))), None)
    assert sorted(r["disposition"] for r in out.collect()) == ["dup_batch", "loaded"]
    assert {r["table_name"] for r in out.collect()} == {"account"}


def test_texts_decide_between_messages_of_one_id(spark):
    # Invented: one change sent three times under one message id, two of them written differently.
    texts = ['{"entitydata":"{\\"a\\":%s1}","entitylogicalname":"visit","eventtype":"Create","messageid":"m1"}' % gap for gap in ("  ", "", "  ")]
    files, lines = landing(spark, {"b1": [*texts, texts[1].replace("visit", "call"), texts[1].replace("visit", "call")]})
    out = C.classify(M.parse_messages(L.split_messages(L.all_readable_lines(files, lines))), None)
    first = min(range(3), key=lambda i: (texts[i], i)) + 1
    assert {(r.table_name, r.line_no) for r in out.where("disposition = 'loaded'").collect()} == {("visit", first), ("call", 4)}


def test_only_the_bad_payload_is_quarantined(spark):
    files, lines = landing(spark, {"b1": B1})
    out = C.classify(M.parse_messages(L.split_messages(L.all_readable_lines(files, lines))), None)
    lead = {r["disposition"] for r in out.where("table_name = 'lead'").collect()}
    assert lead == {"bad_payload", "loaded"}
