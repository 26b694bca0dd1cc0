"""Find passages that several texts share, with sorted suffixes at selected positions.

A full suffix array has an entry for each word. Here only positions are kept where a run of KEY words has the least hash
among SPREAD neighbouring runs. The words themselves decide that, so a passage of MIN_WORDS words has a kept position
wherever it stands, and at least KEY of its words follow. Suffixes whose first KEY words occur in one text only are
dropped; the others are sorted, each is compared with its nearest neighbours from other texts, and the matches are
extended to the left. Matches that touch within a text are one passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.llm.graphs import stored
from feedloom.llm.words import hash_words, run_hashes, sliced

MIN_WORDS = 50
KEY = 25
SPREAD = MIN_WORDS - KEY + 1
#: Words kept with a suffix: enough to reach the next kept position to the right, and the last one to the left.
RIGHT, LEFT = MIN_WORDS, SPREAD - 1

ENTRY = "id long, place long, right binary, left binary"


def least_places(runs: np.ndarray) -> np.ndarray:
    """Places of the least value, the leftmost of equals, in each SPREAD neighbouring ones."""
    if len(runs) < SPREAD:
        return np.zeros(0, np.int64)
    found = []
    for i in range(0, len(runs) - SPREAD + 1, 1 << 16):
        part = np.lib.stride_tricks.sliding_window_view(runs[i : i + (1 << 16) + SPREAD - 1], SPREAD)
        found.append(np.unique(part.argmin(axis=1) + np.arange(len(part)) + i))
    return np.unique(np.concatenate(found))


def select_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, "text"):
        words = hash_words(batch.column("text"))
        runs = run_hashes(words.hashes, KEY)
        places = least_places(runs)
        rows = np.searchsorted(words.bounds, places, side="right") - 1
        inside = (places + KEY <= words.bounds[rows + 1]) & (words.counts()[rows] >= MIN_WORDS)
        places, rows = places[inside], rows[inside]
        columns = [batch.column("id").take(pa.array(rows)), pa.array(places - words.bounds[rows]), pa.array(runs[places].view(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, ["id", "place", "key"])


def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words to the right and, backwards, to the left of each place, as four-byte hashes; 0 lies outside the text."""
    for batch in sliced(batches, "text", 1 << 21):
        words = hash_words(batch.column("text"))
        short = np.append((words.hashes >> np.uint64(32)).astype(">u4") | 1, np.zeros(1, ">u4"))
        listed = batch.column("places")
        rows = np.repeat(np.arange(batch.num_rows), np.diff(listed.offsets.to_numpy()))
        places = listed.flatten().to_numpy()
        low, high = words.bounds[rows][:, None], words.bounds[rows + 1][:, None]
        for i in range(0, len(places), 1 << 16):
            j = slice(i, i + (1 << 16))
            at = places[j, None] + low[j]
            right, left = at + np.arange(RIGHT), at - 1 - np.arange(LEFT)
            right, left = np.where(right < high[j], right, -1), np.where(left >= low[j], left, -1)
            sides = [packed(short[x]) for x in (right, left)]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows[j])), pa.array(places[j]), *sides], ["id", "place", "right", "left"])


def packed(values: np.ndarray) -> pa.Array:
    """Each row of big-endian numbers as one binary value, which sorts like the row."""
    fixed = pa.binary(values.shape[1] * 4)
    return pa.Array.from_buffers(fixed, len(values), [None, pa.py_buffer(values.tobytes())]).cast(pa.binary())


def unpacked(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), ">u4").reshape(-1, size)


def matches(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first word and end of each match of MIN_WORDS words with the nearest rows of other texts on both sides."""
    ids, places = rows["id"].to_numpy(), rows["place"].to_numpy()
    right, left = unpacked(rows["right"], RIGHT), unpacked(rows["left"], LEFT)
    turns = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    run = np.searchsorted(turns, np.arange(len(ids)), side="right") - 1
    after = np.append(turns[1:], len(ids))[run]
    found = []
    for other in (turns[run] - 1, np.where(after < len(ids), after, -1)):
        row = np.flatnonzero(other >= 0)
        other = other[row]
        reach = []
        for side in (right, left):
            differs = (side[row] != side[other]) | (side[row] == 0)
            reach.append(np.where(differs.any(axis=1), differs.argmax(axis=1), side.shape[1]))
        long = reach[0] + reach[1] >= MIN_WORDS
        found.append((row[long], (places[row] - reach[1])[long], (places[row] + reach[0])[long]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matches in a partition of sorted suffixes, and the rows at its edges, whose other neighbours lie elsewhere.

    Rows of the last text stay for the next batch, together with the row before them.
    """
    kept: pa.Table | None = None
    edge = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch]) if kept is None else pa.concat_tables([kept, pa.Table.from_batches([batch])])
        ids = rows["id"].to_numpy()
        turns = np.flatnonzero(ids[1:] != ids[:-1]) + 1
        if edge is None and len(turns):
            edge = int(turns[0])
            yield outcome(rows.slice(0, edge))
        yield spans(rows)
        kept = rows.slice(int(turns[-1]) - 1) if len(turns) else rows
    if kept is not None:
        ids = kept["id"].to_numpy()
        yield outcome(kept.slice(int(np.flatnonzero(ids != ids[-1]).max(initial=-1)) + 1))


def spans(rows: pa.Table) -> pa.RecordBatch:
    row, first, end = matches(rows)
    n = len(row)
    columns = [rows["id"].to_numpy()[row], first, end, *[pa.nulls(n, t) for t in (pa.int64(), pa.binary(), pa.binary())]]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "first", "end", "place", "right", "left"])


def outcome(edges: pa.Table) -> pa.RecordBatch:
    none = pa.nulls(len(edges), pa.int64())
    columns = [edges["id"], none, none, edges["place"], edges["right"], edges["left"]]
    columns = [pa.concat_arrays(c.chunks) if isinstance(c, pa.ChunkedArray) else c for c in columns]
    return pa.RecordBatch.from_arrays(columns, ["id", "first", "end", "place", "right", "left"])


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text that shares passages of at least 50 words with other texts: its id, ``n_passages``,
    ``n_words`` in them and ``passages``, an array of (first, end) in words counted from 0, end exclusive.

    Ids are integers. Texts without such a passage, null texts and rows without id give no row. Rows that repeat an id
    are one text, so they don't share passages with each other. Other columns are ignored.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")
    suffixes = stored(source.mapInArrow(select_suffixes, "id long, place long, key long"))
    shared = suffixes.groupBy("key").agg(F.min("id").alias("x"), F.max("id").alias("y")).where("x <> y").select("key")
    places = suffixes.join(shared, "key").groupBy("id").agg(F.collect_set("place").alias("places"))  # within one text
    entries = stored(source.join(places, "id").mapInArrow(around, ENTRY))

    found = []
    for order in (["right", "left", "id", "place"], ["left", "right", "id", "place"]):
        compared = stored(entries.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare, "id long, first long, end long, " + ENTRY[9:]))
        # At most two texts' rows for each partition; together they hold all neighbours that partitions separated.
        edges = compared.where("right is not null").select("id", "place", "right", "left").distinct().coalesce(1).sortWithinPartitions(*order)
        found += [compared, edges.mapInArrow(compare, compared.schema)]
    spans = found[0]
    for more in found[1:]:
        spans = spans.unionAll(more)
    spans = spans.where("first is not null").select("id", "first", "end").distinct()

    before = Window.partitionBy("id").orderBy("first", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("begins", F.coalesce(F.col("first") > F.max("end").over(before), F.lit(True)).cast("int"))
    so_far = before.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    passages = spans.withColumn("number", F.sum("begins").over(so_far)).groupBy("id", "number").agg(F.min("first").alias("first"), F.max("end").alias("end"))
    return passages.groupBy(F.col("id").alias(id_col)).agg(
        F.count("*").alias("n_passages"),
        F.sum(F.col("end") - F.col("first")).alias("n_words"),
        F.sort_array(F.collect_list(F.struct("first", "end"))).alias("passages"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that share long passages with other documents, and where those passages stand."""
    return shared_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
