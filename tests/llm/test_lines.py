"""Removal of lines that other documents hold, against a plain version."""

import hashlib
import random

from feedloom.llm.lines import deduplicate_lines, repeated_lines

SCHEMA = "doc_id long, text string, id string, key string, first long, dropped string"
SPACES = " \t\n\x0b\x0c\r"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def plain(rows):
    keys, holders = {}, {}
    for i, text in rows:
        lines = (text or "").split("\n")
        keys[i, text] = [(line, lower(line.strip(SPACES))) for line in lines]
        for _, key in keys[i, text]:
            if i is not None and len(key) >= 10:
                holders.setdefault(key, set()).add(i)
    found = []
    for i, text in rows:
        kept = [line for line, key in keys[i, text] if i is None or len(holders.get(key, ())) < 2 or min(holders[key]) == i]
        found.append((i, "\n".join(kept), len(keys[i, text]), len(keys[i, text]) - len(kept)))
    return sorted(found, key=repr)


def odd_texts():
    made = random.Random(4)
    # Lines made up for the test: long and short ones, other cases and white space, beyond ASCII.
    pool = [f"line number {i} of the pool" for i in range(40)] + ["short", "", "  ", "éééééééééé", "ééééééééé", "ÉÉÉÉÉÉÉÉÉÉ", "same line here", " SAME line here\r", "\x0bsame line here\t"]
    texts = ["\n".join(made.choices(pool, k=made.randrange(1, 12))) for _ in range(150)]
    return [*texts, None, "", "\n", "\n\n", "same line here\n", "\nsame line here", "same line here\nsame line here", "long " * 100_000 + "\nsame line here\n" + "x" * 3_000_000]


def test_lines_equal_the_plain_version(spark):
    rows = list(enumerate(odd_texts()))
    rows += [rows[3], (3, "same line here\nline of a repeated id"), (None, "same line here\nline of no id at all"), (None, None), (999, "line of no id at all\nline of a repeated id")]
    made = random.Random(1)
    made.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x", "y", 1, "z") for i, t in rows], SCHEMA).repartition(7)
    found = sorted((tuple(r) for r in deduplicate_lines(docs).collect()), key=repr)
    assert found == plain(rows)
    assert deduplicate_lines(docs.limit(0)).count() == 0
    assert sum(r.n_dropped for r in deduplicate_lines(docs.where("doc_id = 3")).collect()) == 0


def test_digests_of_what_is_kept(spark, scratch):
    rows = list(enumerate(odd_texts()[:30]))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    want = [(i, n, d, hashlib.sha256(text.encode()).hexdigest()) for i, text, n, d in plain(rows)]
    assert sorted(tuple(r) for r in repeated_lines(spark, scratch).collect()) == sorted(want)
