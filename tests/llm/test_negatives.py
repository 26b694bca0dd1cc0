"""Hard negatives against comparing every anchor with every row."""

import math

import numpy as np
import pytest

from feedloom.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, anchor long, vector string"


def plain(rows):
    rows = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows
            if None not in (i, v, label) and v and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for a, vector, label in rows:
        if a % 20:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, v, other in rows if i != a and len(v) == len(vector))
        for p, positive, _ in [s for s in scores if s[2] == label][:5]:
            hard = [(i, -s) for s, i, other in scores if other != label and -30 * p <= -100 * s <= -90 * p][:10]
            found += [(a, positive, rank, i, -p, s) for rank, (i, s) in enumerate(hard, 1)]
    return sorted(found)


@pytest.mark.parametrize("bucket, at_once", [(50, 7), (4096, 20_000)])
def test_negatives_equal_all_comparisons(spark, monkeypatch, bucket, at_once):
    monkeypatch.setattr(negatives, "BUCKET", bucket)
    monkeypatch.setattr(negatives, "ANCHORS_AT_ONCE", at_once)
    made = np.random.default_rng(2)
    centres = made.normal(size=(6, 12))
    vectors = [(centres[i % 6] + made.normal(size=12) * made.choice([0.1, 0.6])) * made.choice([0.02, 0.3, 0.3, 1]) for i in range(500)]
    rows = [(i, v.tolist(), int(made.integers(0, 4))) for i, v in enumerate(vectors)]
    rows += [(500 + i, rows[40][1], i % 3) for i in range(60)]
    odd = [[0.0] * 12, None, [], [None] * 12, [math.nan] * 12, [math.inf] * 12, [1.0, 2.0], [1.0, 1.5], [0.5, 0.5]]
    rows += [(600 + 20 * i, v, i % 2) for i, v in enumerate(odd)] + [(None, rows[1][1], 1), (1000, rows[1][1], None)]
    table = spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA).repartition(3)
    found = negatives.hard_negatives(table, "vec_id % 20 = 0").collect()
    assert sorted(map(tuple, found)) == plain(rows) != []
    assert negatives.hard_negatives(table.limit(0), "vec_id % 20 = 0").count() == 0


def test_narrow_ranges_skip_most_vectors(spark):
    made = np.random.default_rng(5)
    vectors = (negatives.unit(made.normal(size=(4000, 6))) * 1000).astype(np.int64)
    row = {"ids": np.arange(4000), "labels": np.zeros(4000, np.int64), "vectors": vectors, "orders": np.argsort(negatives.unit(vectors), axis=0).astype(np.uint16)}
    bucket = negatives.Bucket({k: v.tobytes() for k, v in row.items()})
    scores = vectors @ vectors[0]
    least = np.sort(scores)[-5]
    places = bucket.candidates(vectors[0], least)
    assert set(np.flatnonzero(scores >= least)) <= set(places.tolist()) and len(places) < 400
