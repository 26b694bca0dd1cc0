"""Score texts with a probabilistic suffix tree over their characters.

A text is read as its words in lower case with one space between them, and an end. The tree holds contexts of up to
MAX_DEPTH characters (bytes), which run on across word ends and begin at the text's start. A context is kept if it is
seen often enough to count and what follows it differs from what follows its shorter form; the next character's
distribution after it is smoothed with that of the shorter one. So each character's chance is that of the longest kept
context before it.

Counts come from all texts learnt from. A task cuts its texts into slices of some megabytes and lists each slice's
distinct words and windows (a character with the context before it) once. The lists are cut into BUCKETS parts, by word
or by the characters nearest before the last one, so that all contexts which build on each other lie in one bucket.
Buckets are dealt over the cluster, and the slices get counts and chances back from them. So the tree grows with the
texts and never has to fit into one task; only its top, contexts of up to TOP characters, is known to all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.graphs import stored
from feedloom.llm.words import BASE, SPACES, Words, hash_words, powers, sliced

SLICE_TEXT = 1 << 25
BUCKETS = 512
#: A character and so many bytes before it fit into a 64-bit number that is not negative.
MAX_DEPTH = 6
#: Contexts of up to so many bytes are the same for all buckets.
TOP = 2
#: How often a context must be seen, in collections of every size.
MIN_COUNT = 16
#: What a context must save over its shorter form on all characters after it, in nats.
MIN_GAIN = 12.0
#: Weight of the shorter context's distribution, as a number of characters seen.
PRIOR = 4.0
UNSEEN = 0.1
#: Logarithms of chances are kept as multiples of this.
LOG_STEP = 2.0**-36

#: Stands before and after each text; no UTF-8 text holds this byte.
EDGE = 255
SPACE = 32
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_windows(texts: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each character of each text and its end, itself and the MAX_DEPTH bytes before it, nearest first, as one number.

    Those of text i are windows[bounds[i]:bounds[i + 1]]; every text has at least the one of its end.
    """
    first = np.zeros(len(words.starts) + 1, bool)
    first[words.bounds[:-1]] = True
    gaps = words.starts[~first[:-1]] - 1
    used = ~SPACES[words.data]
    used[gaps] = True
    chars = LOWER[words.data]
    chars[gaps] = SPACE
    sizes = np.ones(len(texts), np.int64)
    filled = np.flatnonzero(words.counts())
    if len(filled):
        sizes[filled] = np.add.reduceat(words.ends - words.starts + 1, words.bounds[filled])
    bounds = np.concatenate([[0], np.cumsum(sizes)])

    lines = np.full(bounds[-1] + MAX_DEPTH + 1, EDGE, np.uint8)
    inner = np.ones(len(lines), bool)
    inner[: MAX_DEPTH + 1] = False
    inner[bounds[1:] + MAX_DEPTH] = False
    lines[inner] = chars[used]
    # Eight bytes read as one little-endian number have the last one on top; the first one is too far away.
    windows = (np.ndarray(bounds[-1], "<u8", lines, strides=(1,)) >> 8).view(np.int64)
    for k in range(MAX_DEPTH - 1):
        at = bounds[:-1] + k
        windows[at[at < bounds[1:]]] |= (1 << 8 * (MAX_DEPTH - 1 - k)) - 1
    return windows, bounds


def summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in ascending order and the sum of n for each."""
    order = np.argsort(keys, kind="stable")
    keys, n = keys[order], n[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[starts], np.add.reduceat(n, starts) if len(starts) else n


def counted(keys: np.ndarray, learnt: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in ascending order and how often each is among the learnt ones."""
    seen, n = np.unique(keys[learnt], return_counts=True)
    other = np.unique(keys[~learnt])
    return summed(np.concatenate([seen, other]), np.concatenate([n, np.zeros(len(other), n.dtype)]))


def packed(lists: list[np.ndarray]) -> pa.Array:
    """Lists of 64-bit integers as compressed bytes: the steps between neighbours, all their first bytes first."""
    steps = [np.diff(values, prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes() for values in lists]
    return pa.array([pa.compress(b, codec="zstd", asbytes=True) for b in steps], pa.binary())


def unpacked(column: pa.ChunkedArray, sizes: pa.ChunkedArray) -> list[np.ndarray]:
    """The lists in a packed column, each of the given size."""
    steps = [pa.decompress(b, 8 * n, "zstd", asbytes=True) for b, n in zip(column.to_pylist(), sizes.to_pylist(), strict=True)]
    return [np.cumsum(np.ascontiguousarray(np.frombuffer(b, np.uint8).reshape(8, -1).T).view(np.int64)) for b in steps]


def packed_texts(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def finder(keys: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function that gives the positions in distinct keys of values that are all among them."""
    tables, left = [], np.arange(len(keys), dtype=np.int32)
    while len(left):
        factor, shift = powers(BASE, len(tables) + 2)[-1], np.uint64(63 - len(left).bit_length())
        place = (keys[left].view(np.uint64) * factor) >> shift
        table = np.zeros(1 << 64 - int(shift), np.int32)
        table[place] = left
        tables.append((factor, shift, table))
        left = left[table[place] != left]

    def find(wanted: np.ndarray) -> np.ndarray:
        found, open_ = np.zeros(len(wanted), np.int32), slice(None)
        for factor, shift, table in tables:
            values = wanted[open_]
            at = table[(values.view(np.uint64) * factor) >> shift]
            found[open_] = at
            missed = np.flatnonzero(keys[at] != values)
            open_ = missed if isinstance(open_, slice) else open_[missed]
            if not len(open_):
                break
        return found

    return find


def list_slices(docs: DataFrame, id_col: str, text_col: str, learn: Column) -> DataFrame:
    """Rows of four kinds for each slice of texts.

    text: packed texts with their ids; n of them are learnt from. word, window: the slice's distinct words (by their
    hash) or windows that fall into a bucket, n packed keys with their packed numbers in the texts learnt from. top: the
    number n of windows in those texts with the last character and the TOP bytes before it that make up ``top``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        number, held, size = 0, [], 0
        for batch in sliced(batches, "text", SLICE_TEXT >> 3):
            words = hash_words(batch.column("text"))
            windows, bounds = text_windows(batch.column("text"), words)
            learnt = batch.column("learn").to_numpy(zero_copy_only=False)
            held.append((counted(words.hashes.view(np.int64), np.repeat(learnt, words.counts())), counted(windows, np.repeat(learnt, np.diff(bounds)))))
            if len(held) == 3:
                held = [merged(held)]
            yield rows(part + number, "text", [int(learnt.sum())], data=pa.array([packed_texts(batch.select(["id", "text"]))], pa.binary()))
            size += len(words.data)
            if size >= SLICE_TEXT:
                yield from entries(part + number, held)
                number, held, size = number + 1, [], 0
        if held:
            yield from entries(part + number, held)

    def merged(held: list) -> tuple:
        return tuple(summed(*[np.concatenate(c) for c in zip(*lists, strict=True)]) for lists in zip(*held, strict=True))

    def entries(number: int, held: list) -> Iterator[pa.RecordBatch]:
        words, (windows, n) = merged(held)
        yield in_buckets(number, "word", *words, words[0] >> 48)
        yield in_buckets(number, "window", windows, n, (windows >> 8 * (MAX_DEPTH - TOP - 1) & 0xFFFFFF) * 0x9E3779B1 >> 20)
        top, n = summed(windows >> 8 * (MAX_DEPTH - TOP), n)
        yield rows(number, "top", n, top=pa.array(top))

    def in_buckets(number: int, kind: str, keys: np.ndarray, n: np.ndarray, spread: np.ndarray) -> pa.RecordBatch:
        bucket = (spread % BUCKETS).astype(np.uint16)
        order = np.argsort(bucket, kind="stable")
        used, starts, sizes = np.unique(bucket[order], return_index=True, return_counts=True)
        keys, n = (packed(np.split(x[order].astype(np.int64), starts[1:])[: len(used)]) for x in (keys, n))
        return rows(number, kind, sizes, bucket=pa.array(used.astype(np.int32)), data=keys, counts=n)

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    schema = {"bucket": pa.int32(), "data": pa.binary(), "counts": pa.binary(), "top": pa.int64()}

    def rows(number: int, kind: str, n: np.ndarray | list, **columns: pa.Array) -> pa.RecordBatch:
        arrays = [pa.array(np.full(len(n), number)), pa.array([kind] * len(n), pa.string()), pa.array(n, pa.int64())]
        return pa.RecordBatch.from_arrays([*arrays, *[columns.get(c, pa.nulls(len(n), t)) for c, t in schema.items()]], ["slice", "kind", "n", *schema])

    return source.mapInArrow(cut, "slice long, kind string, n long, bucket int, data binary, counts binary, top long")


def with_values(lists: DataFrame, value: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Listed words or windows with packed ``values`` in place of their numbers in the slice.

    value gets a bucket's distinct keys in ascending order and their numbers in all slices, and gives integers. One row of
    each bucket also has those numbers' sum and how many are not 0, as total and seen.
    """

    def merge(table: pa.Table) -> pa.Table:
        keys, counts = (unpacked(table[c], table["n"]) for c in ("data", "counts"))
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        n = np.bincount(place, np.concatenate(counts))
        values = packed(np.split(value(distinct, n)[place], np.cumsum([len(k) for k in keys])[:-1]))
        figures = {c: pa.array([int(x)] + [0] * (len(keys) - 1)) for c, x in (("total", n.sum()), ("seen", np.count_nonzero(n)))}
        return pa.table({**{c: table[c] for c in ("slice", "kind", "n", "data")}, "values": values, **figures})

    return lists.select("slice", "kind", "n", "bucket", "data", "counts").groupBy("bucket").applyInArrow(
        merge, "slice long, kind string, n long, data binary, values binary, total long, seen long")


def chances(windows: np.ndarray, n: np.ndarray, depths: range, chance: np.ndarray) -> np.ndarray:
    """The chance of each window's character after the longest kept context before it.

    windows are distinct and ascending and reach back as far as the last depth; all those after a context are given.
    chance is that after contexts shorter than the first depth.
    """
    for depth in depths:
        ending = windows >> 8 * (depths[-1] - depth)
        starts = np.flatnonzero(np.diff(ending, prepend=-1))
        seen, shorter = np.add.reduceat(n, starts), chance[starts]
        _, context = np.unique(ending[starts] & (1 << 8 * depth) - 1, return_inverse=True)
        total = np.bincount(context, seen)[context]
        saved = seen * np.log(np.maximum(seen, 1) / np.maximum(total, 1) / shorter)
        kept = (total >= MIN_COUNT) & (np.bincount(context, saved)[context] >= MIN_GAIN) | (depth == 0)
        longer = np.where(kept, (seen + PRIOR * shorter) / (total + PRIOR), shorter)
        chance = np.repeat(longer, np.diff(starts, append=len(windows)))
    return chance


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of docs: its id, ``score`` (log10 of the text's probability) and figures of a plain word count.

    learn says which rows the model learns from; where it is null, a row is only scored. For the word count, a text is a
    sequence of words and one end, which counts as a token: n_tokens, n_known (tokens seen in texts learnt from),
    train_tokens (all of those), base_score (log10 of the probability by word counts alone, each raised by 0.1). A null
    or empty text is only an end. Repeated rows each count and each give a row; other columns are ignored.
    """
    key = docs.schema[id_col].dataType.simpleString()
    listed = stored(list_slices(docs, id_col, text_col, learn))
    words = stored(with_values(listed.where("kind = 'word'"), lambda _, n: n.astype(np.int64)))
    n_words, n_distinct = words.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("seen"), F.lit(0))).first()
    n_texts = listed.where("kind = 'text'").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    total, distinct = n_words + n_texts, n_distinct + (n_texts > 0)
    top = listed.where("kind = 'top'").groupBy("top").agg(F.sum("n").alias("n")).orderBy("top").toArrow()
    top_windows = top["top"].to_numpy()
    top_chances = chances(top_windows, top["n"].to_numpy(), range(TOP + 1), np.full(len(top), 1 / 256))

    def log_chances(windows: np.ndarray, n: np.ndarray) -> np.ndarray:
        shorter = top_chances[np.searchsorted(top_windows, windows >> 8 * (MAX_DEPTH - TOP))]
        return np.rint(np.log10(chances(windows, n, range(TOP + 1, MAX_DEPTH + 1), shorter)) / LOG_STEP).astype(np.int64)

    def base(n: np.ndarray) -> np.ndarray:
        return np.log10((n + UNSEEN) / (total + UNSEEN * (distinct + 1)))

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        def lookup(kind: str) -> Callable[[np.ndarray], np.ndarray]:
            rows = known.filter(pc.equal(known["kind"], kind))
            keys, values = (np.concatenate([np.zeros(0, np.int64), *unpacked(rows[c], rows["n"])]) for c in ("data", "values"))
            find = finder(keys)
            return lambda wanted: values[find(wanted)]

        count, log_chance = lookup("word"), lookup("window")
        ids, parts = [], []
        batches = (b for data in texts["data"] for b in pa.ipc.open_stream(data.as_buffer()))
        for batch in sliced(batches, "text", 1 << 21):
            ids.append(batch.column("id"))
            words = hash_words(batch.column("text"))
            windows, bounds = text_windows(batch.column("text"), words)
            n = count(words.hashes.view(np.int64))
            sums = [np.diff(np.concatenate([[0], np.cumsum(x)])[words.bounds]) for x in (n > 0, base(n))]
            parts.append([words.counts() + 1, *sums, np.add.reduceat(log_chance(windows), bounds[:-1])])
        size, seen, plain, steps = (np.concatenate(c) for c in zip(*parts, strict=True))
        columns = {
            "id": pa.chunked_array(ids),
            "n_tokens": size.astype(np.int64),
            "n_known": seen.astype(np.int64) + (n_texts > 0),
            "train_tokens": np.full(len(size), total),
            "base_score": plain + base(np.array(n_texts)),
            "score": steps * LOG_STEP,
        }
        return pa.table(columns)

    known = words.unionByName(with_values(listed.where("kind = 'window'"), log_chances)).select(F.col("slice").alias("of"), "kind", "n", "data", "values")
    texts = listed.where("kind = 'text'").select("slice", "data")
    schema = f"id {key}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    out = texts.groupBy("slice").cogroup(known.groupBy("of")).applyInArrow(score, schema)
    return out.withColumnRenamed("id", id_col)


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability of every document under a model learnt from nine tenths of them, chosen by a checksum of the id."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    scored = score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
