"""Rank texts for given queries with an inverted index, exactly.

The index is a table of blocks. Each covers some documents whole: for every term, which of them hold it and how often.
A query is answered block by block. Its short lists are summed term by term into accumulators; these then act as one
more list with a bound, its greatest sum, among the long lists, which are gone through document by document: lists that
even together can't reach the worst of the best documents so far name no candidates, and candidates that can't reach it
with the bounds of the lists still to come are skipped there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.llm.graphs import stored
from feedloom.llm.words import BYTE_CODES, sliced, span_hashes, text_bytes, word_spans

BEST = 50
#: Bytes of text in one block, and queries answered in one pass over the index.
BLOCK_BYTES = 1 << 22
QUERIES_AT_ONCE = 5_000
#: A list is short if it names at most this share of a block's documents.
SHORT = 1 / 16

#: Bytes that end a term: ASCII other than letters and digits.
TERM_BYTES = np.arange(256, dtype=np.uint8)
TERM_BYTES[[b for b in range(128) if not chr(b).isalnum()]] = 32

INDEX_SCHEMA = "n_holding long, n_terms long, ids binary, lengths binary, terms binary, ends binary, holders binary, counts binary"


def terms_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of a batch of texts, and the n + 1 positions where those of each text begin and end."""
    data, bounds = text_bytes(texts)
    data = TERM_BYTES[data]
    starts, ends = word_spans(data, bounds)
    return span_hashes(BYTE_CODES, data, starts, ends), np.searchsorted(starts, bounds)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Index blocks of all texts, stored once. Ids are integers; rows without one, and texts without a term, are not found.

    terms holds the sorted hashes of a block's terms, ends where the list of each ends; lists name documents by their
    place in ids, in ascending order.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", BLOCK_BYTES):
            hashes, bounds = terms_of(batch.column("text"))
            if not len(hashes):
                continue
            lengths = np.diff(bounds)
            terms, places = np.unique(hashes, return_inverse=True)
            pairs, counts = np.unique(places * len(lengths) + np.repeat(np.arange(len(lengths)), lengths), return_counts=True)
            parts = [batch.column("id").to_numpy(), lengths, terms, np.searchsorted(pairs // len(lengths), np.arange(len(terms)), side="right").astype(np.uint32),
                     (pairs % len(lengths)).astype(np.uint32), counts.astype(np.uint32)]
            row = [np.array([np.count_nonzero(lengths)]), np.array([len(hashes)]), *[pa.array([p.tobytes()], pa.binary()) for p in parts]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in row], [c.split()[0] for c in INDEX_SCHEMA.split(", ")])

    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return stored(rows.mapInArrow(index, INDEX_SCHEMA))


@dataclass
class Queries:
    """vocabulary: sorted hashes of all terms; weights: their weights; terms: for each query, places of its own, once each."""

    vocabulary: np.ndarray
    weights: np.ndarray
    terms: list[np.ndarray]


class Best:
    """The best documents for one query so far."""

    def __init__(self, size: int):
        self.size, self.scores, self.ids = size, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """The score that a document needs at least to get in."""
        return int(self.scores[-1]) if len(self.scores) == self.size else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort([ids, -scores])[: self.size]
        self.scores, self.ids = scores[order], ids[order]


class Block:
    """One block of the index with the scores that each of its entries adds."""

    def __init__(self, row: dict, queries: Queries, mean_length: tuple[int, int]):
        def part(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(row[name], kind)

        self.ids, lengths = part("ids", np.int64), part("lengths", np.int64)
        terms, ends = part("terms", np.uint64), part("ends", np.uint32).astype(np.int64)
        self.holders, counts = part("holders", np.uint32), part("counts", np.uint32).astype(np.int64)
        places = np.minimum(np.searchsorted(terms, queries.vocabulary), len(terms) - 1)
        self.known = terms[places] == queries.vocabulary
        self.starts = np.where(places > 0, ends[places - 1], 0)
        self.ends = ends[places]
        weights = np.zeros(len(terms), np.int64)
        weights[places[self.known]] = queries.weights[self.known]
        n_holding, n_terms = mean_length
        norms = 20 * (50 + 50 * lengths * n_holding // n_terms)
        self.scores = np.repeat(weights, np.diff(ends, prepend=0)) * (1_000_000_000 * counts // (1000 * counts + norms[self.holders]))
        self.bounds = np.maximum.reduceat(self.scores, np.concatenate([[0], ends[:-1]]))[places]

    def answer(self, terms: np.ndarray, best: Best) -> None:
        """Put the block's documents for a query's terms among the best."""
        terms = terms[self.known[terms]]
        sizes = self.ends[terms] - self.starts[terms]
        short = sizes <= SHORT * len(self.ids)
        sums = np.zeros(len(self.ids), np.int64)
        for t in terms[short]:
            # A list names a document once, so plain indexing adds every entry.
            sums[self.holders[self.starts[t] : self.ends[t]]] += self.scores[self.starts[t] : self.ends[t]]
        long = terms[~short]
        long = long[np.argsort(-self.bounds[long])]
        bounds = self.bounds[long]
        least, greatest_sum = best.least(), int(sums.max())
        # Documents named by none but the lists after the first n_naming can't reach the least score needed.
        rest = np.concatenate([np.cumsum(bounds[::-1])[::-1], [0]])
        n_naming = int(np.count_nonzero(rest[:-1] >= least))
        named = sums > 0 if greatest_sum + rest[n_naming] >= least else np.zeros(len(sums), bool)
        for t in long[:n_naming]:
            named[self.holders[self.starts[t] : self.ends[t]]] = True
        found = np.flatnonzero(named)
        scores = sums[found]
        for t, coming in zip(long, rest):
            able = scores + coming >= least
            found, scores = found[able], scores[able]
            if not len(found):
                return
            holders = self.holders[self.starts[t] : self.ends[t]]
            at = np.minimum(np.searchsorted(holders, found), len(holders) - 1)
            scores = scores + np.where(holders[at] == found, self.scores[self.starts[t] + at], 0)
        able = scores >= least
        if able.any():
            best.add(scores[able], self.ids[found[able]])


def document_counts(index: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """For each term, how many indexed documents hold it."""
    shared = index.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                terms, sizes = np.frombuffer(row["terms"], np.uint64), np.diff(np.frombuffer(row["ends"], np.uint32).astype(np.int64), prepend=0)
                places = np.minimum(np.searchsorted(terms, shared.value), len(terms) - 1)
                totals += np.where(terms[places] == shared.value, sizes[places], 0)
        held = np.flatnonzero(totals)
        yield pa.record_batch({"term": held, "n": totals[held]})

    rows = index.select("terms", "ends").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(len(vocabulary), np.int64)
    counts[[r["term"] for r in rows]] = [r["n"] for r in rows]
    return counts


def rank_block_of_queries(index: DataFrame, texts: list[str | None], n_best: int) -> DataFrame:
    """Best documents for each of some queries: query (its place in the list), rank, doc_id and score."""
    spark = index.sparkSession
    totals = index.agg(F.sum("n_holding"), F.sum("n_terms")).first()
    n_holding, n_terms = (int(n or 0) for n in totals)
    hashes, bounds = terms_of(pa.array(texts, pa.large_string()))
    vocabulary = np.unique(hashes)
    terms = [np.searchsorted(vocabulary, np.unique(hashes[a:b])) for a, b in zip(bounds, bounds[1:])]
    held = document_counts(index, vocabulary) if len(vocabulary) else np.zeros(0, np.int64)
    weights = np.floor(1000 * np.log((2 * n_holding + 2) / (2 * held + 1))).astype(np.int64)
    shared = spark.sparkContext.broadcast(Queries(vocabulary, weights, terms))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        best = [Best(n_best) for _ in queries.terms]
        for batch in batches:
            for i in range(batch.num_rows):
                block = Block(batch.slice(i, 1).to_pylist()[0], queries, (n_holding, n_terms))
                for own, top in zip(queries.terms, best):
                    block.answer(own, top)
        owners = np.repeat(np.arange(len(best)), [len(b.ids) for b in best])
        if len(owners):
            yield pa.record_batch({"query": owners, "doc_id": np.concatenate([b.ids for b in best]), "score": np.concatenate([b.scores for b in best])})

    found = index.mapInArrow(answer, "query long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= n_best).select("query", "rank", "doc_id", "score")


def rank_documents(index: DataFrame, queries: DataFrame, n_best: int = BEST, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """For each query its n_best documents with a score above 0: id, ``rank`` from 1, ``doc_id`` and ``score``.

    Terms are runs of letters, digits and characters beyond ASCII; A-Z count as a-z. N documents hold terms, L in all. A
    term that df of them hold weighs w = floor(1000 ln((2N + 2) / (2df + 1))). A document of n terms, tf of them this one,
    gets w * (10**9 tf div (1000 tf + 20 m)) for it, with m = 50 + 50 n N div L. Equal scores are ordered by doc_id. Each
    row of queries is answered, repeated ones too, in groups of bounded size; a null or empty text finds nothing.
    """
    spark, key = queries.sparkSession, queries.schema[id_col].dataType.simpleString()
    answers = spark.createDataFrame([], f"{id_col} {key}, rank int, doc_id long, score long")
    waiting: list = []

    def answered() -> DataFrame:
        names = spark.createDataFrame([(i, row[0]) for i, row in enumerate(waiting)], f"query long, {id_col} {key}")
        ranked = rank_block_of_queries(index, [row[1] for row in waiting], n_best)
        return ranked.join(F.broadcast(names), "query").select(id_col, "rank", "doc_id", "score")

    for row in queries.select(id_col, text_col).toLocalIterator():
        waiting.append(row)
        if len(waiting) == QUERIES_AT_ONCE:
            answers, waiting = answers.unionByName(answered()), []
    return answers.unionByName(answered()) if waiting else answers


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    index = build_index(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return rank_documents(index, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
