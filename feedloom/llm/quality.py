"""Score how good texts are with a small network trained on labelled examples.

Words, and apart from them their outward shapes (capitals, digits, which signs), get vectors by random indexing: every
word has a fixed sparse random vector, and a word's learnt vector is the sum of those of its neighbours. A text's mean
vectors feed a network of two layers, and a temperature fitted on examples kept back turns its output into a
probability. Words meet in a fixed number of buckets, so the model has the same size for every collection.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.words import BYTE_CODES, SLICE_BYTES, Words, hash_words, mix, sliced

MAX_EXAMPLES = 12_000
THRESHOLD = 0.7

BUCKETS, SIZE, FILLED = 1 << 14, 64, 4
POOL = 1 << 17

#: Kind of each byte: small letters and all beyond ASCII 97, capitals 65, digits 48, every sign its own.
KINDS = np.arange(256, dtype=np.uint8)
KINDS[97:123] = 97
KINDS[128:] = 97
KINDS[65:91] = 65
KINDS[48:58] = 48
KIND_CODES = mix(BYTE_CODES + np.arange(256, dtype=np.uint64))


def shape_hashes(words: Words) -> np.ndarray:
    """A number for the kinds of characters in each word, runs of one kind counted once: Abc. and Xy. are alike."""
    out = np.empty(len(words.starts), np.uint64)
    i = 0
    while i < len(out):
        first = words.starts[i]
        j = max(i + 1, int(np.searchsorted(words.ends, first + SLICE_BYTES, side="right")))
        starts, ends = words.starts[i:j] - first, words.ends[i:j] - first
        kinds = KINDS[words.data[first : words.ends[j - 1]]]
        turns = np.ones(len(kinds), bool)
        turns[1:] = kinds[1:] != kinds[:-1]
        turns[starts] = True
        sums = np.zeros(len(kinds) + 1, np.uint64)
        np.cumsum(KIND_CODES[kinds] * turns, out=sums[1:])
        out[i:j] = sums[ends] - sums[starts]
        i = j
    return mix(out)


def token_buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    n = np.uint64(BUCKETS)
    return (words.hashes % n).astype(np.int64), (shape_hashes(words) % n).astype(np.int64)


def neighbour_sums(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per bucket, the sum of the random vectors of the tokens next to it within each text."""
    rng = np.random.default_rng(7)
    place = rng.integers(0, SIZE, (BUCKETS, FILLED))
    sign = rng.choice([-1.0, 1.0], (BUCKETS, FILLED))
    paired = np.ones(max(len(tokens) - 1, 0), bool)
    inner = bounds[1:-1]
    paired[inner[(inner > 0) & (inner < len(tokens))] - 1] = False
    left, right = tokens[:-1][paired], tokens[1:][paired]
    sums = np.zeros(BUCKETS * SIZE)
    for a, b in ((left, right), (right, left)):
        for k in range(FILLED):
            sums += np.bincount(a * SIZE + place[b, k], sign[b, k], len(sums))
    return sums.reshape(BUCKETS, SIZE)


def pooled(vectors: np.ndarray, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mean vector of each text's tokens; zeros for a text without any."""
    n = len(bounds) - 1
    sums = np.zeros((n, vectors.shape[1]))
    for i in range(0, len(tokens), POOL):
        part = tokens[i : i + POOL]
        edges = np.clip(bounds - i, 0, len(part))
        filled = np.flatnonzero(np.diff(edges))
        sums[filled] += np.add.reduceat(vectors[part], edges[filled], axis=0)
    return sums / np.maximum(np.diff(bounds), 1)[:, None]


@dataclass
class QualityModel:
    """word and shape: learnt vectors by bucket; the rest: scaling of the inputs, both layers and the temperature."""

    word: np.ndarray
    shape: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: np.ndarray

    def inputs(self, texts: pa.Array) -> np.ndarray:
        words = hash_words(texts)
        word, shape = token_buckets(words)
        parts = [pooled(self.word, word, words.bounds), pooled(self.shape, shape, words.bounds)]
        repeated = np.zeros(len(words.hashes) + 1)
        repeated[2:] = np.cumsum(words.hashes[1:] == words.hashes[:-1])
        first = np.minimum(words.bounds[:-1] + 1, words.bounds[1:])
        share = (repeated[words.bounds[1:]] - repeated[first]) / np.maximum(words.counts(), 1)
        return np.hstack([*parts, np.log1p(words.counts())[:, None], share[:, None]])

    def logits(self, x: np.ndarray) -> np.ndarray:
        x = np.hstack([(x - self.mean) / self.scale, np.ones((len(x), 1))])
        return np.hstack([np.tanh(x @ self.hidden), np.ones((len(x), 1))]) @ self.output

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is good."""
        return sigmoid(self.logits(self.inputs(texts)) / self.temperature)

    def to_bytes(self) -> bytes:
        np.savez(out := io.BytesIO(), **vars(self))
        return out.getvalue()

    @staticmethod
    def from_bytes(data: bytes) -> QualityModel:
        return QualityModel(**np.load(io.BytesIO(data)))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def log_loss(logits: np.ndarray, good: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - good * logits))


def train(texts: list[pa.Array], good: np.ndarray, hidden: int = 24, steps: int = 1500) -> QualityModel:
    """Fit vectors, network and temperature; every sixth example only serves to choose the temperature.

    The texts come in slices, which are read one after another, so that working memory doesn't grow with them.
    """
    sums = np.zeros((2, BUCKETS, SIZE))
    for part in texts:
        words = hash_words(part)
        sums += [neighbour_sums(tokens, words.bounds) for tokens in token_buckets(words)]
    vectors = (sums / np.maximum(np.linalg.norm(sums, axis=2), 1e-9)[:, :, None]).astype(np.float32)
    del sums, words
    width = 2 * SIZE + 2
    rng = np.random.default_rng(3)
    layers = [rng.normal(0, width**-0.5, (width + 1, hidden)), np.zeros(hidden + 1)]
    model = QualityModel(*vectors, np.zeros(width), np.ones(width), *layers, np.array(1.0))
    x = np.vstack([model.inputs(part) for part in texts])
    model.mean, model.scale = x.mean(axis=0), x.std(axis=0) + 1e-3

    kept_back = np.arange(len(x)) % 6 == 5
    fit_x, fit_y = x[~kept_back], good[~kept_back]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in layers]
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(fit_x), 256)
        a = np.hstack([(fit_x[rows] - model.mean) / model.scale, np.ones((256, 1))])
        h = np.hstack([np.tanh(a @ model.hidden), np.ones((256, 1))])
        error = (sigmoid(h @ model.output) - fit_y[rows]) / 256
        back = np.outer(error, model.output[:-1]) * (1 - h[:, :-1] ** 2)
        slopes = (a.T @ back + 1e-4 * model.hidden, h.T @ error + 1e-4 * model.output)
        for w, g, (m, v) in zip((model.hidden, model.output), slopes, moments, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= 0.01 * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if kept_back.any():
        logits = model.logits(x[kept_back])
        model.temperature = min(np.geomspace(0.25, 8, 41), key=lambda t: log_loss(logits / t, good[kept_back]))
    return model


def fit_quality(examples: DataFrame, max_examples: int = MAX_EXAMPLES) -> bytes:
    """Train on at most max_examples rows (id, text, good), chosen by a hash of their ids; good is 0 or 1.

    Rows without a label are left out. Without any example of both kinds there is nothing to learn, which is an error.
    The bounded sample is fitted in one task, and only the model, about 8 MB, comes back.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if rows := list(batches):
            table = pa.Table.from_batches(rows).sort_by([("order", "ascending"), ("text", "ascending")])
            good = table["good"].to_numpy().astype(float)
            if 0 < good.mean() < 1:
                texts = [batch.column("text") for batch in sliced(table.to_batches(), "text", SLICE_BYTES)]
                yield pa.record_batch({"model": [train(texts, good).to_bytes()]})

    rows = examples.where(F.col("good").isNotNull()).select("text", F.col("good").cast("int").alias("good"), F.xxhash64("id").alias("order"))
    found = rows.orderBy("order").limit(max_examples).coalesce(1).mapInArrow(fit, "model binary").collect()
    if not found:
        raise ValueError("the examples need rows of both labels")
    return bytes(found[0]["model"])


def score_quality(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of docs: its id and ``score``, from 0 to 1, higher for better texts.

    Null and empty texts get the score of a text without words. Nothing but the text counts; other columns are ignored.
    """
    key = docs.schema[id_col].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quality = QualityModel.from_bytes(shared.value)
        for batch in sliced(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(quality.score(batch.column("text")))], ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(score, f"id {key}, score double").withColumnRenamed("id", id_col)


def held_out(id_col: str = "doc_id"):
    """Every fourth document, by a checksum of its id, is never learnt from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def train_on_labels(spark: SparkSession, sf_dir: str, max_examples: int = MAX_EXAMPLES) -> bytes:
    """Fit on labelled documents other than those held out."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(F.col("quality").isNotNull() & ~held_out())
    chosen = labels.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    rows = docs.join(F.broadcast(chosen), "doc_id").select(F.col("doc_id").alias("id"), "text", F.col("quality").alias("good"))
    return fit_quality(rows, max_examples)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels of three quarters of them."""
    scored = score_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"), train_on_labels(spark, sf_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
