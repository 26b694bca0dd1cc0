"""Turn raw documents into token ids for training: five stages, each working on what the one before it kept.

Every stage takes (spark, docs, sf_dir) with the columns doc_id, text, lang, source and n_chars; all but the last return
the same columns. sf_dir holds the tables that a stage looks things up in. Rows without a doc_id can't be matched with
a decision that removes documents, so they stay; other nulls stay as they are. Columns beyond these five are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.benchmarks import find_leaks
from feedloom.llm.graphs import stored
from feedloom.llm.near_copies import near_copies
from feedloom.llm.pieces import encode_pieces, read_model
from feedloom.llm.quality import THRESHOLD, score_quality, train_on_labels
from feedloom.llm.secrets import scan_secrets

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def without(docs: DataFrame, removed: DataFrame) -> DataFrame:
    return docs.select(COLUMNS).join(removed.select("doc_id").distinct(), "doc_id", "left_anti").select(COLUMNS)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that a classifier learnt from the labels rejects."""
    return without(docs, score_quality(docs, train_on_labels(spark, sf_dir)).where(F.col("score") < THRESHOLD))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and one row of those that repeat a doc_id."""
    repeated = docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null")
    once = docs.join(repeated, "doc_id", "left_semi").select(COLUMNS).dropDuplicates(["doc_id"])
    return without(without(docs, repeated).unionByName(once), near_copies(docs).where(~F.col("kept")))


def remove_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark item."""
    return without(docs, find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of every secret; all documents stay."""
    rows = docs.select(F.struct("doc_id", "lang", "source", "n_chars").alias("row"), "text")
    n_chars = F.when(F.size("spans") > 0, F.length("clean_text")).otherwise(F.col("row.n_chars"))
    found = scan_secrets(rows, id_col="row").select("row.*", F.col("clean_text").alias("text"), n_chars.cast("long").alias("length"))
    return found.withColumn("n_chars", F.col("length")).select(COLUMNS)


def to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, unsigned 32-bit little-endian, their number, and the text that they decode to."""
    rows = docs.select(F.struct("doc_id", "lang", "source").alias("row"), "text")
    coded = encode_pieces(rows, read_model(), id_col="row")
    return coded.select("row.*", F.col("decoded").alias("text"), "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("quality classifier", keep_good),
    ("near copies", keep_one_copy),
    ("benchmark decontamination", remove_leaks),
    ("secrets", hide_secrets),
    ("token ids", to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in sf_dir; each stage's result is written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
