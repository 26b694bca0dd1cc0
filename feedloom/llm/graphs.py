"""Connected groups of a graph whose links are rows, and results kept in the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.sources.tables import checkpoint_root

#: Links that one task joins at a time.
CHUNK = 1 << 20


def scratch_path(spark: SparkSession) -> str:
    return f"{checkpoint_root(spark).rstrip('/')}/feedloom-{uuid.uuid4().hex}"


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """Write df as a new Parquet table under the checkpoint folder, which all executors share, and read it back.

    Later steps then neither compute df again nor depend on the executors that did. The table stays there for as long
    as results may be read, like a checkpoint.
    """
    return write_and_read(df, scratch_path(df.sparkSession))


def joined_within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace up to CHUNK links at a time by links from each of their nodes to the smallest one connected to it."""

    def stars(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        ends = np.concatenate([b.column(c).to_numpy() for c in ("a", "b") for b in held])
        nodes, places = np.unique(ends, return_inverse=True)
        x, y = places.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[x] != root[y]).any():
            np.minimum.at(root, np.maximum(root[x], root[y]), np.minimum(root[x], root[y]))
            while (root[root] != root).any():
                root = root[root]
        inner = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.record_batch({"a": nodes[inner], "b": nodes[root[inner]]})

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= CHUNK:
            yield stars(held)
            held = []
    if held:
        yield stars(held)


def unsettled(edges: DataFrame) -> bool:
    """Whether any node points at two others, or at one that points further."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")).unionByName(edges.select(F.col("b").alias("node"), F.lit(0).alias("up")))
    per_node = ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("n"))
    return per_node.agg(F.count_if(F.expr("up > 1 or up = 1 and n > 1"))).first()[0] > 0


def components(links: DataFrame) -> DataFrame:
    """For each node of links (a, b), ``node`` and ``component``: the smallest node that it is connected to.

    Up to CHUNK links are joined by one task, so a graph with no more of them is done at once. In a larger one, every
    round then points each node's larger neighbours, and after that its smaller ones, at its smallest neighbour, until all
    point at the smallest node of their group. The number of links never grows and the rounds needed grow with the
    logarithm of the longest path. Minima are combined before the shuffle, so a node with very many links does not slow a
    round down.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").cast("long").alias("a"), F.least("a", "b").cast("long").alias("b"))
    edges = stored(edges)
    n_tasks = -(-edges.count() // CHUNK) or 1
    edges = stored(edges.coalesce(n_tasks).mapInArrow(joined_within, "a long, b long"))
    while n_tasks > 1 and unsettled(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        edges = stored(smaller.unionByName(least.withColumnRenamed("least", "b")).distinct().mapInArrow(joined_within, "a long, b long"))
    roots = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def with_components(nodes: DataFrame, links: DataFrame, id_col: str) -> DataFrame:
    """nodes with ``component_id``; a node without links is its own component."""
    found = components(links).select(F.col("node").alias(id_col), F.col("component").alias("_component"))
    joined = nodes.join(found, id_col, "left")
    return joined.withColumn("component_id", F.coalesce("_component", id_col)).drop("_component")


def partitions_for(spark: SparkSession, n_bytes: int, each: int) -> int:
    """Number of partitions that hold about each bytes, at least as many as the session shuffles into."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_bytes // each))
