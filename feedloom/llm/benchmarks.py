"""Find test items that leaked into texts, whole or with a few words changed.

With at most k changed words, one of any k + 1 pieces of an item is still intact. So every item is cut into that many
pieces, texts are searched for the pieces, and around each hit the least number of word edits that turns the item into a
passage of the text is computed with Myers's bit-parallel method. Words are compared without case of A-Z and without
punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.words import hash_words, run_hashes, sliced

#: Share of an item's words that may be changed, missing or added.
ERRORS = 0.15
#: At most so many words of a piece are looked up; all of them if the item's shortest piece has fewer.
PIECE = 4
BLOCK_TEXT = 1 << 25
FILTER = 1 << 20


@dataclass
class Items:
    """Word hashes of a block of items, with the looked-up part of each piece, ascending by hash within its length."""

    ids: list[int]
    words: list[np.ndarray]
    errors: list[int]
    pieces: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]


def cut_items(ids: list[int], texts: list[str], errors: float = ERRORS) -> Items:
    hashed = hash_words(pa.array(texts, pa.string()), signs=False)
    words = [hashed.hashes[a:b] for a, b in zip(hashed.bounds[:-1], hashed.bounds[1:], strict=True)]
    budgets = [int(errors * len(w)) for w in words]
    found: dict[int, list[tuple[int, int, int]]] = {}
    for item, (w, k) in enumerate(zip(words, budgets, strict=True)):
        for start in np.linspace(0, len(w), k + 1, endpoint=False).astype(int).tolist() if len(w) else []:
            n = min(PIECE, max(1, len(w) // (k + 1)))
            found.setdefault(n, []).append((int(run_hashes(w[start : start + n], n)[0]), item, start))
    pieces = {}
    for n, rows in found.items():
        rows.sort()
        hashes, items, starts = zip(*rows, strict=True)
        pieces[n] = np.array(hashes, np.uint64), np.array(items), np.array(starts)
    return Items(ids, words, budgets, pieces)


def closest_end(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Least number of edits between pattern and any run of text, and where the first such run ends (exclusive)."""
    m = len(pattern)
    where: dict[int, int] = {}
    for i, p in enumerate(pattern):
        where[p] = where.get(p, 0) | 1 << i
    full, top = (1 << m) - 1, 1 << (m - 1)
    plus, minus, distance = full, 0, m
    best = m, 0
    for end, t in enumerate(text, 1):
        equal = where.get(t, 0)
        down = equal | minus
        across = (((equal & plus) + plus) ^ plus) | equal
        up = minus | ~(across | plus) & full
        low = plus & across
        distance += bool(up & top) - bool(low & top)
        up, low = up << 1 & full, low << 1 & full
        plus, minus = low | ~(down | up) & full, up & down
        if distance < best[0]:
            best = distance, end
    return best


def piece_hits(hashes: np.ndarray, items: Items) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Items with a piece in a sequence of words, and where each item would begin."""
    for n, (keys, owners, starts) in items.pieces.items():
        runs = run_hashes(hashes, n)
        seen = np.zeros(FILTER, bool)
        seen[keys % np.uint64(FILTER)] = True
        at = np.flatnonzero(seen[runs % np.uint64(FILTER)])
        low, high = np.searchsorted(keys, runs[at], "left"), np.searchsorted(keys, runs[at], "right")
        many = high - low
        row = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        yield owners[row], np.repeat(at, many) - starts[row]


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", errors: float = ERRORS) -> DataFrame:
    """One row per text and item found in it: id_col, ``item_id``, ``edits`` of the closest passage, its ``first_word``
    and ``n_words``, and the item's ``item_words``.

    benchmark has item_id and text; items may have a share of errors of their words changed, so those of up to six words
    must occur unchanged. Items are compared with all texts in blocks of a bounded size. Null and empty texts and items
    match nothing, and rows that repeat an item count once. Other columns are ignored.
    """
    key = docs.schema[id_col].dataType.simpleString()
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    schema = f"id {key}, item_id long, edits int, first_word long, n_words int, item_words int"

    def search(items: Items) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in sliced(batches, "text"):
                found = list(leaks_in(batch.column("text"), shared.value))
                rows, *columns = zip(*found, strict=True) if found else [()] * 6
                types = pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32()
                arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
                names = ["id", "item_id", "edits", "first_word", "n_words", "item_words"]
                yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows, pa.int64())), *arrays], names)

        return source.mapInArrow(look, schema)

    out, ids, texts, size = None, [], [], 0
    listed = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    for item, text in listed.toLocalIterator():
        ids.append(item)
        texts.append(text)
        size += len(text)
        if size >= BLOCK_TEXT:
            found = search(cut_items(ids, texts, errors))
            out, ids, texts, size = found if out is None else out.unionAll(found), [], [], 0
    if ids or out is None:
        found = search(cut_items(ids, texts, errors))
        out = found if out is None else out.unionAll(found)
    return out.withColumnRenamed("id", id_col)


def leaks_in(texts: pa.Array, items: Items) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Row, item id, edits, first word, words and the item's words for the closest passage of each item in each text."""
    words = hash_words(texts, signs=False)
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    for owners, begins in piece_hits(words.hashes, items):
        if not len(owners):
            continue
        middle = np.clip(begins + [len(items.words[i]) // 2 for i in owners], 0, len(words.hashes) - 1)
        rows = np.searchsorted(words.bounds, middle, side="right") - 1
        for row, item, begin in np.unique(np.stack([rows, owners, begins]), axis=1).T.tolist():
            pattern, k = items.words[item].tolist(), items.errors[item]
            low, high = words.bounds[row], words.bounds[row + 1]
            a, b = max(low, begin - k), min(high, begin + len(pattern) + k)
            text = words.hashes[a:b].tolist()
            edits, end = closest_end(pattern, text)
            if edits <= k and edits < best.get((row, item), (k + 1,))[0]:
                _, length = closest_end(pattern[::-1], text[:end][::-1])
                best[row, item] = edits, int(a + end - length - low), length
    for (row, item), (edits, first, length) in sorted(best.items()):
        yield row, items.ids[item], edits, first, length, len(items.words[item])


def leaked_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the closest passage."""
    return find_leaks(*(spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark")))
