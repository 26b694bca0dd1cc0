import random

import pytest
from pyspark.sql import functions as F

from feedloom.functions import fingerprint as fp
from feedloom.functions.jsonparse import REPEATED_KEYS, with_last_wins, with_strict_entries, with_strict_typed_entries
from feedloom.functions.names import safe_name_py, storage_column, storage_extra_column, storage_table
from feedloom.operators import quality as Q
from feedloom.sources import landing
from feedloom.sources.tables import session_setting

# Payload texts and what they must give: None means the payload is rejected.
PAYLOAD_CASES = [
    ("{}", {}),
    ('  {"a":1}  ', {"a": "1"}),
    ('{"a":1,"a":2}', {"a": "2"}),
    ('{"A":1,"a":2,"b":null}', {"a": "2", "b": None}),
    ('{"b":1.50}', {"b": "1.5"}),
    ('{"x":1e3,"y":1e7,"z":1.5e-4,"w":123456789012345678901234567890}', {"x": "1000.0", "y": "1.0E7", "z": "1.5E-4", "w": "123456789012345678901234567890"}),
    ('{"t":true,"o":{"p":[1, 2.50]},"s":"caf\\u00e9"}', {"t": "true", "o": '{"p":[1,2.5]}', "s": "café"}),
    ('{"a":', None),
    ("{'a':1}", None),
    ('{"a":1} x', None),
    ('{"a":1}{"a":2}', None),
    ('{"a":1},{"a":2}', None),
    ('{"a":1}] x', None),
    ('{"a":1},{}] x', None),
    ('{"a":NaN}', None),
    ("[1]", None),
    ('[{"a":1}]', None),
    ("3", None),
    ("null", None),
    ("", None),
    ("   ", None),
    (None, None),
]


def test_types_are_read_only_from_texts_with_other_than_known_keys(spark):
    texts = spark.createDataFrame([(1, '{"a":"x"}'), (2, ' {"a":"x","b":1,"c":"1"} '), (3, '{"b":1} x')], "n int, t string")
    found = with_strict_typed_entries(texts, "t", "types", known=["a"])
    assert {r["n"]: r["types"] and [tuple(e) for e in r["types"]] for r in found.collect()} == {
        1: None, 2: [("a", "string"), ("b", "integer"), ("c", "string")], 3: None}


def test_lines_are_split_alike_with_one_marker_or_several(spark):
    marked = '{"entitydata":1}'
    lines = [None, "", " \t", "x", marked, f" {marked}\r", f"x {marked}", f"{marked} \t{marked} ", "{x} "]
    rows = spark.createDataFrame([("f", "b", i, v) for i, v in enumerate(lines)], "file_path string, batch_dir string, line_no int, value string")
    found = sorted((r["line_no"], r["piece_no"], r["raw"]) for r in landing.split_messages(rows).collect())
    assert found == [(3, 1, "x"), (4, 1, marked), (5, 1, marked), (6, 1, "x"), (6, 2, marked), (7, 1, marked), (7, 2, marked), (8, 1, "{x}")]


def test_strict_payload_parse(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(PAYLOAD_CASES)], "i int, t string")
    out = with_last_wins(with_strict_entries(df, "t", "e"), "e", "p", lower_keys=True)
    got = {r["i"]: (None if r["p"] is None else {x["key"]: x["value"] for x in r["p"]}) for r in out.collect()}
    for i, (text, expected) in enumerate(PAYLOAD_CASES):
        assert got[i] == expected, text


def test_texts_and_numbers_of_any_length(spark):
    long = {"text": F.concat(F.lit('{"a":"'), F.repeat(F.lit("x"), 21_000_000), F.lit('"}')), "digits": F.concat(F.lit('{"a":'), F.repeat(F.lit("7"), 1001), F.lit("}"))}
    df = spark.range(1).select(F.explode(F.array(*long.values())).alias("t"))
    assert {r[0] for r in with_strict_entries(df, "t", "e").select(F.length(F.get("e", 0)["value"])).collect()} == {21_000_000, 1001}


def test_doubles_have_their_shortest_text(spark):
    made = random.Random(1)
    numbers = [f"{made.randint(1, 10 ** made.randint(1, 17))}e{made.randint(0, 60)}" for _ in range(3000)] + ["-1e23", "8.41E21"]
    df = spark.createDataFrame([('{"a":%s,"b":"8.409999999999999E22"}' % n, n) for n in numbers], "t string, n string")

    def digits(text):
        return text.lower().split("e")[0].replace(".", "").strip("-0")

    for r in with_strict_entries(df, "t", "e").collect():
        value = r.e[0].value
        assert float(value) == float(r.n) and len(digits(value)) <= len(digits(repr(float(r.n))))
        assert r.e[1].value == "8.409999999999999E22"
    assert value == "8.41E21"


def test_last_wins_keeps_sorted_unique_keys(spark):
    df = spark.createDataFrame([('{"b":1,"B":2,"a":3,"_x":4,"@y":5}',)], "t string")
    out = with_last_wins(with_strict_entries(df, "t", "e"), "e", "p", lower_keys=True).first()["p"]
    assert [(x["key"], x["value"]) for x in out] == [("@y", "5"), ("_x", "4"), ("a", "3"), ("b", "2")]


def test_typed_entries(spark):
    df = spark.createDataFrame([('{"s":"1","i":-2,"d":1.0,"e":1e3,"b":false,"n":null,"o":{},"a":[]}',)], "t string")
    out = with_strict_typed_entries(df, "t", "e").first()["e"]
    assert {x["key"]: x["value"] for x in out} == {
        "s": "string", "i": "integer", "d": "decimal", "e": "decimal", "b": "boolean", "n": "null",
        "o": "object", "a": "array",
    }


def test_types_of_values_that_repeat_a_key_inside(spark):
    df = spark.createDataFrame([('{"o":{"x":1,"x":"2"},"s":"{}"}',)], "t string")
    with session_setting(spark, REPEATED_KEYS, "true"):
        out = with_strict_typed_entries(df, "t", "e").first()["e"]
    assert [(x["key"], x["value"]) for x in out] == [("o", "object"), ("s", "string")]


def test_canonical_and_positional_vectors(spark):
    df = spark.createDataFrame([('{"Id":"1","Name":"Ann"}', "Create")], "t string, eventtype string")
    p = with_last_wins(with_strict_entries(df, "t", "e"), "e", "payload", lower_keys=True)
    canon = p.select(fp.canonical_text(F.col("payload"), [F.col("eventtype")]).alias("k2")).withColumn("k", fp.digest(F.col("k2"))).first()
    assert canon["k2"] == "2:id=1:1||4:name=3:Ann##6:Create"
    assert canon["k"] == "9a5e09ac1e11d4d377e3942c7afe73cfa4f0cbf503ae5b6172a82d8433875bcd"
    union = F.array(F.lit("city"), F.lit("id"), F.lit("name"))
    pos = p.select(fp.positional_text(F.map_from_entries("payload"), union, F.col("t")).alias("k2")).withColumn("k", fp.digest(F.col("k2"))).first()
    assert pos["k2"] == '||1||Ann||{"Id":"1","Name":"Ann"}'
    assert pos["k"] == "baec468f5c7fb42e85fb11cd370927e110e58e09c0f329586dfe99db95116cfb"


def test_canonical_ignores_key_order_and_white_space(spark):
    df = spark.createDataFrame([('{"b":"x","a":null}',), ('{ "a" : null ,\n "B":"x" }',)], "t string")
    p = with_last_wins(with_strict_entries(df, "t", "e"), "e", "payload", lower_keys=True)
    keys = {r[0] for r in p.select(fp.canonical_text(F.col("payload"), [F.lit(None).cast("string")])).collect()}
    assert keys == {"1:a=-||1:b=1:x##-"}


def test_storage_names(spark):
    df = spark.createDataFrame([("@odata.etag",), ("_ownerid_value",), ("eventtype",), ("sha_key",), ("env__x",), ("bad_records",), ("name\n",)], "k string")
    got = {r["k"]: (r["c"], r["t"], r["x"]) for r in df.select("k", storage_column(F.col("k")).alias("c"), storage_table(F.col("k")).alias("t"), storage_extra_column(F.col("k")).alias("x")).collect()}
    assert got["@odata.etag"][0] == "x__odata_etag_d1c57aca"
    assert got["_ownerid_value"][0] == "_ownerid_value"
    assert got["eventtype"][0].startswith("x_eventtype_") and got["sha_key"][0].startswith("x_sha_key_")
    assert got["env__x"][0].startswith("x_env__x_")
    assert got["bad_records"][1].startswith("x_bad_records_") and got["eventtype"][1] == "eventtype"
    assert got["name\n"][0].startswith("x_name__") and got["name\n"][1].startswith("x_name__")
    assert got["_ownerid_value"][2] == "env___ownerid_value" and got["eventtype"][2] == got["eventtype"][0]
    assert safe_name_py("@odata.etag") == "x__odata_etag_d1c57aca"
    assert {r[0] for r in df.select(storage_column(F.col("k"))).collect()} == {
        safe_name_py(r[0], ("entitydata", "entitylogicalname", "eventtype", "load_ts", "message__id", "messageid", "process__id", "sha_key", "sha_key2"), "env__")
        for r in df.collect()}


def test_split_messages_with_and_without_newlines(spark):
    a = '{"entitydata":"{\\"x\\":\\"{\\\\\\"entitydata\\\\\\":1}\\"}","entitylogicalname":"a","eventtype":"Create","messageid":"1"}'
    b = '{"entitydata":"{}","entitylogicalname":"b","eventtype":"Create","messageid":"2"}'
    lines = spark.createDataFrame(
        [(0, "f1", "d", 1, "  " + a + "\t"), (1, "f1", "d", 2, "   "), (2, "f1", "d", 3, b), (3, "f2", "d", 1, a + " \r\n" + b + "  ")],
        "line_id bigint, file_path string, batch_dir string, line_no int, value string")
    out = landing.split_messages(lines)
    got = sorted((r["file_path"], r["line_no"], r["piece_no"], r["raw"]) for r in out.collect())
    assert got == [("f1", 1, 1, a), ("f1", 3, 1, b), ("f2", 1, 1, a), ("f2", 1, 2, b)]


@pytest.mark.parametrize("condition,diverted", [("null", {3}), ("Not Null", {1, 2}), ("x", {1}), (None, {3})])
def test_divert_rows_partitions_input(spark, condition, diverted):
    df = spark.createDataFrame([(1, "x"), (2, "y"), (3, None)], "i int, c string")
    kept, div = Q.divert_rows(df, "c", condition)
    assert {r["i"] for r in div.collect()} == diverted
    assert {r["i"] for r in kept.collect()} == {1, 2, 3} - diverted


def test_divert_rows_missing_column_diverts_nothing(spark):
    df = spark.createDataFrame([(1,)], "i int")
    kept, div = Q.divert_rows(df, "c", "null")
    assert kept.count() == 1 and div.count() == 0


def test_check_unique_stops_on_repeats(spark):
    df = spark.createDataFrame([(1,), (2,), (2,)], "row_id int")
    with pytest.raises(Q.CheckFailed):
        Q.require_unique(df, "row_id")
    Q.require_unique(df.distinct(), "row_id")
