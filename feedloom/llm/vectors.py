"""Link nearly parallel vectors by an epsilon grid order join.

On unit vectors, a cosine of at least c is a distance of at most sqrt(2 - 2c). Vectors are projected on the leading
principal directions, which never lengthens a distance, and sorted by the grid cells of that width they fall into. The
sorted sequence is cut into blocks, and two blocks are joined unless their bounding boxes are further apart than the
distance. Within a join, both intervals are halved again and again, boxes too far apart are skipped, and short intervals
are compared vector by vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.graphs import components, stored

LEAST_COSINE = 0.93
DIRECTIONS = 8
CELL_DIRECTIONS = 4
#: Vectors that the principal directions are taken from. They only decide how much is skipped, not what is found.
SAMPLE = 5_000
BLOCK, SHORT = 512, 128


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(float)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64)


def principal_directions(sample: np.ndarray) -> np.ndarray:
    """Orthonormal columns along which the sample spreads most."""
    _, directions = np.linalg.eigh(np.cov(sample.T).reshape(sample.shape[1], -1))
    return directions[:, ::-1][:, :DIRECTIONS]


def apart(a: np.ndarray, b: np.ndarray) -> float:
    """Distance between the bounding boxes of two sets of points."""
    gap = np.maximum(a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0))
    return float(np.linalg.norm(np.maximum(gap, 0)))


class Interval:
    """Consecutive vectors of the sorted sequence: numbers, how many copies each stands for, and projections."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray, vectors: np.ndarray, projected: np.ndarray):
        self.nodes, self.copies, self.vectors, self.projected = nodes, copies, vectors, projected

    def halves(self) -> list[Interval]:
        half = len(self.nodes) // 2
        if half < SHORT // 2:
            return [self]
        parts = (self.nodes, self.copies, self.vectors, self.projected)
        return [Interval(*[p[:half] for p in parts]), Interval(*[p[half:] for p in parts])]


def join_intervals(a: Interval, b: Interval, least: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Nodes with links between a and b, their numbers of links, and for each the smallest node it reaches by them.

    If a and b are the same interval, each link is met from both ends.
    """
    if apart(a.projected, b.projected) > math.sqrt(2 - 2 * least) + 1e-9:
        return
    if max(len(a.nodes), len(b.nodes)) > SHORT:
        first = a.halves()
        for i, x in enumerate(first):
            for y in first[i:] if a is b else b.halves():
                yield from join_intervals(x, y, least)
        return
    linked = a.vectors @ b.vectors.T >= least
    if a is b:
        np.fill_diagonal(linked, False)
    rows, columns = linked.any(axis=1), linked.any(axis=0)
    if not rows.any():
        return
    linked = linked[rows][:, columns]
    nodes_a, nodes_b = a.nodes[rows], b.nodes[columns]
    none = np.iinfo(np.int64).max
    reached_a, reached_b = nodes_a, nodes_b
    while True:
        new_b = np.minimum(reached_b, np.where(linked, reached_a[:, None], none).min(axis=0))
        new_a = np.minimum(reached_a, np.where(linked, new_b, none).min(axis=1))
        if (new_a == reached_a).all() and (new_b == reached_b).all():
            break
        reached_a, reached_b = new_a, new_b
    yield nodes_a, linked @ b.copies[columns], reached_a
    if a is not b:
        yield nodes_b, a.copies[rows] @ linked, reached_b


def parallel_groups(table: DataFrame, least_cosine: float = LEAST_COSINE, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per row of table: its id, ``n_links`` (other vectors with equal label and at least the cosine),
    ``component_id`` (smallest id reachable by links) and ``kept`` (is it its own).

    Ids are integers. A row without id or label, and a vector that is null, empty, zero or holds a null or a value that
    is not finite, is linked with nothing and kept. Vectors of one label have one length. Other columns are ignored.
    """
    spark = table.sparkSession
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).alias("label"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite).withColumn("size", F.size("vector"))

    # Equal vectors are one node that counts several times.
    nodes = stored(usable.groupBy("label", "size", "vector").agg(F.min("id").alias("node"), F.count("*").alias("copies")))
    found = None
    for size in [r[0] for r in nodes.select("size").distinct().collect()]:
        links = stored(join_nodes(nodes.where(F.col("size") == size), least_cosine))
        found = links if found is None else found.unionAll(links)
    if found is None:
        found = spark.createDataFrame([], "node long, links long, reached long")

    same = usable.join(nodes, ["label", "size", "vector"]).select("id", "node", F.col("copies"))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    same = same.join(counts, "node", "left").select("id", "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    groups = components(found.select(F.col("node").alias("a"), F.col("reached").alias("b"))).select("node", "component")
    same = same.join(groups, "node", "left").select("id", "n_links", F.coalesce("component", "node").alias("component"))
    out = rows.select("id").join(same.dropDuplicates(["id"]), "id", "left")
    return out.select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("component").isNull() | (F.col("component") == F.col("id")), F.lit(True)).alias("kept"),
    )


def join_nodes(nodes: DataFrame, least: float) -> DataFrame:
    """Links of vectors of one length, as (node, links, reached); a node may occur in several rows."""
    sample = nodes.select("vector").orderBy(F.xxhash64("node")).limit(SAMPLE).toArrow()["vector"]
    sample = unit(as_matrix(sample))
    directions = principal_directions(sample) if len(sample) > 1 else np.eye(sample.shape[1])[:, :DIRECTIONS]
    width = math.sqrt(2 - 2 * least)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cell = np.floor(unit(as_matrix(batch.column("vector"))) @ directions[:, :CELL_DIRECTIONS] / width).astype(np.int32)
                yield batch.append_column("cell", pa.array(cell.tolist(), pa.list_(pa.int32())))

    label = nodes.schema["label"].dataType.simpleString()
    order = ["label", "cell", "node"]
    placed = nodes.select("label", "node", "copies", "vector").mapInArrow(cells, f"label {label}, node long, copies long, vector array<double>, cell array<int>")
    placed = placed.repartitionByRange(*order).sortWithinPartitions(*order)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks of up to BLOCK vectors of one label, with their bounding boxes."""
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            labels = batch.column("label").dictionary_encode().indices.to_numpy()
            i = 0
            while i < batch.num_rows:
                n = min(BLOCK, int(np.searchsorted(labels[i:], labels[i], side="right")))
                part = batch.slice(i, n)
                vectors = unit(as_matrix(part.column("vector")))
                box = vectors @ directions
                row = {
                    "label": part.column("label").slice(0, 1),
                    "block": pa.array([number]),
                    "low": pa.array([box.min(axis=0).tolist()]),
                    "high": pa.array([box.max(axis=0).tolist()]),
                    "nodes": pa.array([part.column("node").to_numpy().tobytes()]),
                    "copies": pa.array([part.column("copies").to_numpy().tobytes()]),
                    "vectors": pa.array([vectors.tobytes()]),
                }
                yield pa.RecordBatch.from_arrays(list(row.values()), list(row))
                number, i = number + 1, i + n

    blocks = stored(placed.mapInArrow(cut, f"label {label}, block long, low array<double>, high array<double>, nodes binary, copies binary, vectors binary"))
    boxes = blocks.select("label", "block", "low", "high")
    gaps = F.zip_with(F.arrays_zip(F.col("a.low"), F.col("a.high")), F.arrays_zip(F.col("b.low"), F.col("b.high")), lambda a, b: F.greatest(a["low"] - b["high"], b["low"] - a["high"], F.lit(0.0)))
    distance = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)
    near = boxes.alias("a").join(boxes.alias("b"), (F.col("a.label") == F.col("b.label")) & (F.col("a.block") <= F.col("b.block")))
    near = near.where(distance <= width * width + 1e-9).select(F.col("a.block").alias("a"), F.col("b.block").alias("b"))
    payload = F.struct("nodes", "copies", "vectors")
    pairs = near.join(blocks.select(F.col("block").alias("a"), payload.alias("of_a")), "a").join(blocks.select(F.col("block").alias("b"), payload.alias("of_b")), "b")

    def interval(block: dict) -> Interval:
        ids = np.frombuffer(block["nodes"], np.int64)
        vectors = np.frombuffer(block["vectors"]).reshape(len(ids), -1)
        return Interval(ids, np.frombuffer(block["copies"], np.int64), vectors, vectors @ directions)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in ("a", "b", "of_a", "of_b")}
                first = interval(row["of_a"])
                second = first if row["a"] == row["b"] else interval(row["of_b"])
                for part in join_intervals(first, second, least):
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in part], ["node", "links", "reached"])

    return pairs.mapInArrow(join, "node long, links long, reached long")


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of nearly equal embeddings within each label, and which vector of each group stays."""
    return parallel_groups(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
