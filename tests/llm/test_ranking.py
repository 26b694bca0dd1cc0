"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

import pytest

from feedloom.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain(docs, queries, n_best):
    counts = {i: Counter(terms(t)) for i, t in docs}
    sizes = {i: sum(c.values()) for i, c in counts.items()}
    n, total = sum(s > 0 for s in sizes.values()), sum(sizes.values())
    held = Counter(t for c in counts.values() for t in c)
    found = []
    for item, text in queries:
        scores = []
        for i, c in counts.items():
            m = 50 + 50 * sizes[i] * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if c[t])
            if score > 0:
                scores.append((-score, i))
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:n_best], 1)]
    return sorted(found, key=repr)


@pytest.mark.parametrize("block_bytes", [300, 1 << 22])
def test_ranks_equal_scoring_every_document(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(ranking, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(ranking, "QUERIES_AT_ONCE", 7)
    made = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["Éa", "éa", "naïve", "x_y", "B2"]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [" ".join(made.choices(words, weights, k=made.randrange(1, 40))) for _ in range(400)]
    texts += [None, "", " .,;\x7f", texts[0], texts[0].upper(), "w50 " * 3000, "\x00w59\x01w58"]
    docs = list(enumerate(texts))
    queries = [(i, " ".join(made.choices(words, k=made.randrange(1, 15)))) for i in range(16)]
    queries += [(20, None), (21, ""), (22, "unheard of"), (None, "w59 w58, w59"), queries[0]]
    index = ranking.build_index(spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, id string, rank int").repartition(3))
    found = ranking.rank_documents(index, spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id long, text string, score int"), 12)
    assert sorted(map(tuple, found.collect()), key=repr) == plain(docs, queries, 12)


def test_nothing_is_found_in_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a word")], "item_id long, text string")
    assert ranking.rank_documents(ranking.build_index(empty), queries).count() == 0
    assert ranking.rank_documents(ranking.build_index(spark.createDataFrame([(1, "a word")], "doc_id long, text string")), queries.limit(0)).count() == 0
