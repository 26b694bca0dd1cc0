"""Remove lines that other documents hold too, but for the one with the smallest id.

Two Bloom filters tell which lines may repeat: the first holds the lines seen so far, the second those that were there
already. Every task lists the slots its lines fall into, and a slot that two tasks list, or that a task met twice, goes
into the second filter. Only lines found in it are shuffled, as digests, to see which document holds them first; no line
that repeats is missed, and a line that the filter takes for one by chance turns out to be alone there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.graphs import stored
from feedloom.llm.words import BYTE_CODES, SPACES, mix, sliced, span_hashes, text_bytes

MIN_LENGTH = 10
SLOTS_PER_LINE = 16
#: Bound on the filter's size: 128 MB. With more than about 200 million lines it fills up, and more lines are shuffled.
MAX_SLOTS = 1 << 30
SEGMENTS = 64
#: A line with this share of all suspected ones is looked up without a shuffle; there are at most 1 / HOT of them.
HOT = 1e-3


@dataclass
class Lines:
    """Lines of a batch of texts. Those of text i are numbers bounds[i] to bounds[i + 1]; starts and ends are byte positions.

    long tells which lines have a key long enough, and hashes, key_starts and key_ends belong to these alone.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    long: np.ndarray
    key_starts: np.ndarray
    key_ends: np.ndarray
    hashes: np.ndarray

    def texts(self) -> np.ndarray:
        """For each line with a hash, the number of its text."""
        return np.searchsorted(self.bounds, self.long, side="right") - 1


def lines_of(texts: pa.Array, min_length: int) -> Lines:
    """Split texts at line feeds. A line's key lacks white space at both ends and ignores the case of A-Z."""
    data, bounds = text_bytes(texts)
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([bounds[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([bounds[1:], breaks]))
    filled = np.flatnonzero(~SPACES[data])
    first, last = np.searchsorted(filled, starts), np.searchsorted(filled, ends)
    long = np.flatnonzero(last > first)
    key_starts, key_ends = filled[first[long]], filled[last[long] - 1] + 1
    characters = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=characters[1:])
    enough = characters[key_ends] - characters[key_starts] >= min_length
    long, key_starts, key_ends = long[enough], key_starts[enough], key_ends[enough]
    return Lines(data, np.arange(len(bounds)) + np.searchsorted(breaks, bounds), starts, ends, long, key_starts, key_ends,
                 span_hashes(BYTE_CODES, data, key_starts, key_ends))


def slots_of(hashes: np.ndarray, n_slots: int) -> np.ndarray:
    """Two slots of the filter for each hash, one column each."""
    return np.stack([hashes % np.uint64(n_slots), mix(hashes) % np.uint64(n_slots)], axis=1).astype(np.int64)


def in_filter(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return ((bits[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1).all(axis=1)


def repeated_slots(texts: DataFrame, n_slots: int, min_length: int) -> np.ndarray:
    """The second filter, as bits: all slots of lines that were seen at least twice."""
    size = n_slots // SEGMENTS

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", 1 << 24):
            hashes, counts = np.unique(lines_of(batch.column("text"), min_length).hashes, return_counts=True)
            slots = slots_of(hashes, n_slots)
            for repeated, chosen in ((False, slots), (True, slots[counts > 1])):
                listed = np.unique(chosen)
                edges = np.searchsorted(listed, np.arange(SEGMENTS + 1) * size)
                parts = [(listed[a:b] - i * size).astype(np.uint32).tobytes() for i, (a, b) in enumerate(zip(edges, edges[1:]))]
                yield pa.record_batch({"segment": np.arange(SEGMENTS, dtype=np.int32), "repeated": [repeated] * SEGMENTS, "slots": pa.array(parts, pa.binary())})

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, once, twice = None, np.zeros(size, bool), np.zeros(size, bool)

        def packed() -> pa.RecordBatch:
            return pa.record_batch({"segment": pa.array([current], pa.int32()), "bits": pa.array([np.packbits(twice, bitorder="little").tobytes()], pa.binary())})

        for batch in batches:
            for row in batch.to_pylist():
                if row["segment"] != current:
                    if current is not None:
                        yield packed()
                    current = row["segment"]
                    once[:] = twice[:] = False
                slots = np.frombuffer(row["slots"], np.uint32)
                if row["repeated"]:
                    twice[slots] = True
                else:
                    twice[slots] |= once[slots]
                    once[slots] = True
        if current is not None:
            yield packed()

    listed = texts.mapInArrow(seen, "segment int, repeated boolean, slots binary")
    parts = listed.repartition("segment").sortWithinPartitions("segment").mapInArrow(merged, "segment int, bits binary").collect()
    bits = np.zeros(n_slots // 8, np.uint8)
    for part in parts:
        bits[part["segment"] * size // 8 :][: size // 8] = np.frombuffer(part["bits"], np.uint8)
    return bits


def suspected_lines(rows: DataFrame, bits: np.ndarray, n_slots: int, min_length: int) -> DataFrame:
    """For each id, the lines that the filter holds: ``key``, a digest of the line, and ``hash``, by which it is found again."""
    shared = rows.sparkSession.sparkContext.broadcast(bits)

    def suspect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", 1 << 24):
            lines = lines_of(batch.column("text"), min_length)
            chosen = np.flatnonzero(in_filter(shared.value, slots_of(lines.hashes, n_slots)))
            texts = lines.texts()[chosen]
            _, one_each = np.unique(np.stack([texts.astype(np.uint64), lines.hashes[chosen]], axis=1), axis=0, return_index=True)
            chosen, texts = chosen[one_each], texts[one_each]
            spans = zip(lines.key_starts[chosen].tolist(), lines.key_ends[chosen].tolist())
            keys = [hashlib.blake2b(lines.data[a:b].tobytes().lower(), digest_size=16).digest() for a, b in spans]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(texts)), pa.array(keys, pa.binary()), pa.array(lines.hashes[chosen].view(np.int64))], ["id", "key", "hash"])

    return rows.mapInArrow(suspect, f"id {rows.schema['id'].dataType.simpleString()}, key binary, hash long")


def lines_to_drop(suspected: DataFrame) -> DataFrame:
    """For each id, the hashes of the lines that a smaller id holds too.

    The first holder of every line is known before the lines are matched with it. Very frequent lines are few, so that
    they are matched where they lie, and no task gets all documents that hold one.
    """
    firsts = stored(suspected.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("n")))
    total = firsts.agg(F.sum("n")).first()[0] or 0
    repeated = firsts.where("first < last").select("key", "first", (F.col("n") > HOT * total).alias("hot"))
    hot, others = (repeated.where(c).select("key", "first") for c in ("hot", "not hot"))
    here = suspected.join(F.broadcast(hot), "key")
    there = suspected.join(F.broadcast(hot), "key", "left_anti").join(others, "key")
    later = here.unionByName(there).where("first < id")
    return later.groupBy("id").agg(F.collect_set("hash").alias("dropped"))


def without_lines(lines: Lines, dropped: np.ndarray) -> pa.Array:
    """The texts without the lines numbered in dropped; the others stay as they are, joined by line feeds."""
    keep = np.ones(len(lines.starts), bool)
    keep[dropped] = False
    ends = lines.bounds[1:]
    broken = np.ones(len(keep), bool)
    broken[ends - 1] = False
    left = np.where(keep, lines.ends - lines.starts + broken, 0)
    # The last line that stays has no line feed after it.
    order = np.maximum.accumulate(np.where(keep, np.arange(len(keep)), -1))[ends - 1]
    cut = (order >= lines.bounds[:-1]) & (order < ends - 1)
    sizes = np.add.reduceat(left, lines.bounds[:-1]) - cut if len(ends) else left
    mask = np.repeat(keep, lines.ends - lines.starts + broken)
    mask[lines.ends[order[cut]]] = False
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(ends), pa.py_buffer(offsets.tobytes()), pa.py_buffer(lines.data[mask].tobytes()))


def deduplicate_lines(docs: DataFrame, min_length: int = MIN_LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of docs: its id, ``kept_text``, ``n_lines`` (before) and ``n_dropped``.

    Lines are compared without white space at their ends and without regard to the case of A-Z. One of at least
    min_length characters that several ids hold stays only with the smallest of them, there with all its repeats. A null
    or empty text is one empty line. Rows without an id keep all lines and take none from others; rows that share an id
    count as one document. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = rows.where("id is not null and text is not null")
    n_lines = known.agg(F.sum(F.length("text") - F.length(F.translate("text", "\n", "")) + 1)).first()[0] or 0
    n_slots = min(max(1 << 20, 1 << (SLOTS_PER_LINE * n_lines).bit_length()), MAX_SLOTS)
    bits = repeated_slots(known.select("text"), n_slots, min_length)
    dropped = lines_to_drop(stored(suspected_lines(known, bits, n_slots, min_length)))
    key = rows.schema["id"].dataType.simpleString()

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", 1 << 24):
            lines = lines_of(batch.column("text"), min_length)
            lists = batch.column("dropped")
            owners = np.repeat(np.arange(batch.num_rows), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            listed = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            found = lines.long[np.isin(lines.hashes ^ mix(lines.texts().astype(np.uint64)), listed ^ mix(owners.astype(np.uint64)))]
            n_dropped = np.diff(np.searchsorted(found, lines.bounds))
            yield pa.RecordBatch.from_arrays([batch.column("id"), without_lines(lines, found).cast(pa.string()), pa.array(np.diff(lines.bounds)), pa.array(n_dropped)],
                                             ["id", "kept_text", "n_lines", "n_dropped"])

    joined = rows.join(dropped, "id", "left")
    return joined.mapInArrow(clean, f"id {key}, kept_text string, n_lines long, n_dropped long").withColumnRenamed("id", id_col)


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines of every document before and after those that earlier documents hold were dropped, with a digest of the rest."""
    found = deduplicate_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
