"""Mine hard negatives: for an anchor and one that is like it, the most similar vectors of other labels, but not too similar.

Vectors are sorted by length into buckets, and each bucket keeps, for every coordinate, its vectors in the order of that
coordinate after scaling to length 1. The least score that still counts, over the anchor's length and the greatest in the
bucket, is a least cosine. It bounds the coordinates of every vector that can reach it. For the few coordinates where the
anchor is largest, the vectors within the bounds are read off the sorted lists and intersected; only those left are
compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.graphs import stored

POSITIVES, NEGATIVES = 5, 10
LEAST_PERCENT, MOST_PERCENT = 30, 90
STEPS = 256
BUCKET = 4096
FOCUS = 3
#: Anchors compared in one pass over the buckets, and so the size of what every task holds.
ANCHORS_AT_ONCE = 20_000
ENDLESS = float(2**63)

BUCKET_SCHEMA = "dimensions int, ids binary, labels binary, vectors binary, orders binary"


def length_buckets(rows: DataFrame) -> DataFrame:
    """Buckets of rows (id, label, vector, norm), stored once. Rows of one length may be many, so ids part them too."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def bucket(rows: pa.Table) -> pa.RecordBatch:
            vectors = np.array(rows["vector"].to_pylist(), np.int64)
            orders = np.argsort(unit(vectors), axis=0, kind="stable").astype(np.uint16)
            parts = [rows["id"].to_numpy(), rows["label"].to_numpy(), vectors, orders]
            return pa.RecordBatch.from_arrays([pa.array([vectors.shape[1]], pa.int32()), *[pa.array([p.tobytes()], pa.binary()) for p in parts]],
                                              [c.split()[0] for c in BUCKET_SCHEMA.split(", ")])

        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            while held.num_rows >= BUCKET:
                yield bucket(held.slice(0, BUCKET))
                held = held.slice(BUCKET)
        if held is not None and held.num_rows:
            yield bucket(held)

    return stored(rows.repartitionByRange("norm", "id").sortWithinPartitions("norm", "id").select("id", "label", "vector").mapInArrow(pack, BUCKET_SCHEMA))


def unit(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors.astype(float), axis=-1, keepdims=True)
    return vectors / np.maximum(norms, 1e-300)


@dataclass
class Anchors:
    """ids, labels and vectors of some anchors, and for each the ranges (lows to highs) in which it seeks scores."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


class Found:
    """The best rows found so far for one anchor, up to ``most`` in each of its ranges."""

    def __init__(self, lows: np.ndarray, highs: np.ndarray, most: int):
        self.ranges, self.most = [(lo, hi) for lo, hi in zip(lows, highs) if lo <= hi], most
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.least = min((lo for lo, _ in self.ranges), default=ENDLESS)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take the scores in; least becomes the lowest one that could still change what is kept."""
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort([ids, -scores])
        scores, ids = scores[order], ids[order]
        keep, needed = np.zeros(len(scores), bool), []
        for lo, hi in self.ranges:
            inside = np.flatnonzero((scores >= lo) & (scores <= hi))[: self.most]
            keep[inside] = True
            needed.append(scores[inside[-1]] if len(inside) == self.most else lo)
        self.scores, self.ids, self.least = scores[keep], ids[keep], min(needed)


class Bucket:
    def __init__(self, row: dict):
        self.ids, self.labels = (np.frombuffer(row[c], np.int64) for c in ("ids", "labels"))
        self.vectors = np.frombuffer(row["vectors"], np.int64).reshape(len(self.ids), -1)
        self.orders = np.frombuffer(row["orders"], np.uint16).reshape(self.vectors.shape)
        self.units = unit(self.vectors)
        self.sorted = np.take_along_axis(self.units, self.orders.astype(np.int64), axis=0)
        self.longest = float(np.linalg.norm(self.vectors.astype(float), axis=1).max())

    def candidates(self, anchor: np.ndarray, least: float) -> np.ndarray:
        """Places of all vectors whose score with the anchor can be at least least, and maybe some others."""
        everything = np.arange(len(self.ids))
        if least <= 0:
            return everything
        reach = float(np.linalg.norm(anchor.astype(float))) * self.longest
        if least > reach * (1 + 1e-9):
            return everything[:0]
        direction = unit(anchor)
        focus = np.argsort(-np.abs(direction))[:FOCUS]
        own, most = np.arccos(np.clip(direction[focus], -1, 1)), np.arccos(min(least / reach, 1))
        lows, highs = np.cos(np.minimum(own + most, np.pi)) - 1e-7, np.cos(np.maximum(own - most, 0)) + 1e-7
        spans = [np.searchsorted(self.sorted[:, f], [lo, hi]) for f, lo, hi in zip(focus, lows, highs)]
        shortest = min(range(len(focus)), key=lambda i: spans[i][1] - spans[i][0])
        places = self.orders[slice(*spans[shortest]), focus[shortest]]
        for i, f in enumerate(focus):
            if i != shortest:
                value = self.units[places, f]
                places = places[(value >= lows[i]) & (value <= highs[i])]
        return places


def search(buckets: DataFrame, anchors: Anchors, same_label: bool, most: int) -> DataFrame:
    """For each anchor (its place), ids and scores of at least the best ``most`` rows in each of its ranges.

    Only rows of the anchor's label count, or only those of others. Every task returns its own best.
    """
    shared = buckets.sparkSession.sparkContext.broadcast(anchors)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = shared.value
        found = [Found(lo, hi, most) for lo, hi in zip(anchors.lows, anchors.highs)]
        for batch in batches:
            for i in range(batch.num_rows):
                bucket = Bucket(batch.slice(i, 1).to_pylist()[0])
                for own_id, label, vector, best in zip(anchors.ids, anchors.labels, anchors.vectors, found):
                    places = bucket.candidates(vector, best.least)
                    fits = (bucket.labels[places] == label) == same_label
                    places = places[fits & (bucket.ids[places] != own_id)]
                    scores = bucket.vectors[places] @ vector
                    enough = scores >= best.least
                    if enough.any():
                        best.add(scores[enough], bucket.ids[places[enough]])
        if found:
            owners = np.repeat(np.arange(len(found)), [len(f.ids) for f in found])
            yield pa.record_batch({"anchor": owners, "id": np.concatenate([f.ids for f in found]), "score": np.concatenate([f.scores for f in found])})

    return buckets.select(*[c.split()[0] for c in BUCKET_SCHEMA.split(", ")]).mapInArrow(compare, "anchor long, id long, score long")


def hard_negatives(table: DataFrame, is_anchor: str, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each row that meets the SQL condition is_anchor, and each of its positives, the best negatives: ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``.

    Components are rounded down to 1/256, in whole steps, and a score is the inner product of two vectors in these. An
    anchor's positives are the POSITIVES other rows of its label with the highest scores. The negatives of both are the
    first NEGATIVES rows of other labels whose scores are 30 to 90 percent of the positive's. Equal scores are ordered by
    id. Ids are integers. Rows without id, label or vector, or with a component that is null or not finite, take no part;
    vectors are only compared with those of as many dimensions. Other columns are ignored.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"), F.expr(is_anchor).alias("is_anchor"))
    rows = rows.where("id is not null and label is not null and vector is not null").where(finite & (F.size("vector") > 0))
    rows = rows.withColumns({"label": F.xxhash64("label"), "vector": F.transform("vector", lambda x: F.floor(STEPS * x))})
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    spark = table.sparkSession
    result = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for (dimensions,) in rows.where("is_anchor").select(F.size("vector")).distinct().collect():
        equal = rows.where(F.size("vector") == dimensions)
        buckets = length_buckets(equal.withColumn("norm", norm))
        waiting: list = []
        for row in equal.where("is_anchor").select("id", "label", "vector").toLocalIterator():
            waiting.append(row)
            if len(waiting) == ANCHORS_AT_ONCE:
                result, waiting = result.unionByName(_negatives_of(buckets, waiting)), []
        if waiting:
            result = result.unionByName(_negatives_of(buckets, waiting))
    return result


def _negatives_of(buckets: DataFrame, rows: list) -> DataFrame:
    """The result for some anchors, given as rows (id, label, vector)."""
    spark, n = buckets.sparkSession, len(rows)
    anchors = Anchors(*[np.array([r[c] for r in rows], np.int64) for c in ("id", "label", "vector")], np.full((n, 1), -ENDLESS), np.full((n, 1), ENDLESS))
    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    positives = search(buckets, anchors, True, POSITIVES).withColumn("place", F.row_number().over(order)).where(F.col("place") <= POSITIVES).collect()

    anchors.lows, anchors.highs = np.full((n, POSITIVES), ENDLESS), np.full((n, POSITIVES), -ENDLESS)
    wanted = []
    for p in positives:
        low, high = -(-LEAST_PERCENT * p["score"] // 100), MOST_PERCENT * p["score"] // 100
        anchors.lows[p["anchor"], p["place"] - 1], anchors.highs[p["anchor"], p["place"] - 1] = low, high
        wanted.append((p["anchor"], rows[p["anchor"]]["id"], p["id"], p["score"], low, high))
    pairs = spark.createDataFrame(wanted, "anchor long, anchor_id long, positive_id long, positive_score long, low long, high long")
    found = search(buckets, anchors, False, NEGATIVES).join(F.broadcast(pairs), "anchor").where("score between low and high")
    rank = F.row_number().over(Window.partitionBy("anchor", "positive_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= NEGATIVES).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
