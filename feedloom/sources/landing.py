"""The landing area: batch directories, their files and the lines in them.

The landing area is described by two DataFrames:

* files: ``file_path, batch_dir, file_name, size_bytes, modified_ts``, one row per file found;
* lines: ``line_id, file_path, batch_dir, line_no, value``, one row per text line of a file.

:func:`read_landing_directory` builds both from a real directory tree; :func:`load_landing` reads them
from stored Parquet tables. Everything else works on the DataFrames, so the same code serves both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions.jsonparse import trim_ws

FILE_COLUMNS = ("file_path", "batch_dir", "file_name", "size_bytes", "modified_ts")
LINE_COLUMNS = ("line_id", "file_path", "batch_dir", "line_no", "value")


def load_landing(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Landing files and lines stored as ``<folder>/landing_files.parquet`` and ``landing_lines.parquet``."""
    files = spark.read.parquet(f"{folder}/landing_files.parquet")
    lines = spark.read.parquet(f"{folder}/landing_lines.parquet")
    return files, lines


def read_landing_directory(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Files and lines of a landing root whose children are batch directories.

    The listing reads no file content. Spark already skips names starting with ``_`` or ``.``.
    Line numbers follow the order of lines in each file: within a file split, rows keep file order,
    so (split start, row position) orders the lines of a file.
    """
    listing = (
        spark.read.format("binaryFile")
        .load(root.rstrip("/") + "/*/*")
        .select(
            F.col("path").alias("file_path"),
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").alias("modified_ts"),
        )
    )
    files = listing.select(
        "file_path",
        F.regexp_extract("file_path", r"^(.*)/[^/]*$", 1).alias("batch_dir"),
        F.substring_index("file_path", "/", -1).alias("file_name"),
        "size_bytes",
        F.col("modified_ts").cast("timestamp").alias("modified_ts"),
    )
    raw = spark.read.text(root.rstrip("/") + "/*/*").select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_pos"),
        "value",
    )
    # Rows of one file split are consecutive in one partition, so a line's number is the lines of the
    # file's earlier splits plus its place in its own split. The per-split table has one row per split,
    # so no task ever holds all lines of a big file.
    splits = raw.groupBy("file_path", "block_start").agg(
        F.min("row_pos").alias("first_pos"), F.count(F.lit(1)).alias("n_lines"))
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("offset", F.coalesce(F.sum("n_lines").over(earlier), F.lit(0)))
    lines = raw.join(splits, ["file_path", "block_start"]).select(
        F.xxhash64("file_path", "block_start", "row_pos").alias("line_id"),
        "file_path",
        F.regexp_extract("file_path", r"^(.*)/[^/]*$", 1).alias("batch_dir"),
        (F.col("offset") + F.col("row_pos") - F.col("first_pos") + 1).cast("int").alias("line_no"),
        "value",
    )
    return files, lines


def is_readable(file_name: Column, size_bytes: Column) -> Column:
    """A data file: its name does not start with ``_`` or ``.`` and it is not empty."""
    return ~file_name.startswith("_") & ~file_name.startswith(".") & (size_bytes > 0)


def readable_files(files: DataFrame) -> DataFrame:
    """Files that hold data, leaving out markers, partial writes and empty files."""
    return files.where(is_readable(F.col("file_name"), F.col("size_bytes")))


def list_batches(files: DataFrame) -> DataFrame:
    """One row per batch directory holding at least one readable file.

    date_ts is the latest modification time of its readable files and date_ that time as yyyy-MM-dd;
    n_files and n_bytes count its readable files and their bytes. No date filter applies.
    """
    return (
        readable_files(files)
        .groupBy("batch_dir")
        .agg(
            F.max("modified_ts").alias("date_ts"),
            F.count(F.lit(1)).alias("n_files"),
            F.sum("size_bytes").alias("n_bytes"),
        )
        .select(
            "batch_dir",
            "date_ts",
            F.date_format("date_ts", "yyyy-MM-dd").alias("date_"),
            "n_files",
            "n_bytes",
        )
    )


def pending_batches(batches: DataFrame, ledger: DataFrame) -> DataFrame:
    """Listed directories the ledger does not hold, compared as exact text.

    Files added later to a directory the ledger holds do not make it pending.
    """
    committed = ledger.select(F.col("id").alias("batch_dir"))
    return batches.join(committed, "batch_dir", "left_anti")


def limit_batches(pending: DataFrame, max_batches: int) -> DataFrame:
    """The oldest ``max_batches`` pending directories, by date then path, ranked 1..n.
    """
    return ranked_batches(pending.orderBy("date_ts", "batch_dir").limit(max_batches))


def ranked_batches(batches: DataFrame) -> DataFrame:
    """The directories with their rank, from 1 on, by date then path; they are few enough to be sorted as one array."""
    ranked = batches.agg(F.array_sort(F.collect_list(F.struct("date_ts", "batch_dir", "date_"))).alias("directories"))
    return ranked.select(F.posexplode("directories").alias("place", "d")).select(
        "d.batch_dir", "d.date_ts", "d.date_", (F.col("place") + 1).cast("int").alias("batch_rank")
    )


def readable_bytes(files: DataFrame, directories: DataFrame | None = None) -> int:
    """Bytes in the readable files, of the given directories (column batch_dir) or of all."""
    chosen = readable_files(files)
    if directories is not None:
        chosen = chosen.join(directories.select("batch_dir"), "batch_dir", "left_semi")
    return int(chosen.agg(F.sum("size_bytes")).first()[0] or 0)


def lines_of_directories(files: DataFrame, lines: DataFrame, directories: DataFrame) -> DataFrame:
    """Every line of the readable files directly inside the given directories (column batch_dir)."""
    chosen_files = readable_files(files).join(directories.select("batch_dir"), "batch_dir", "left_semi")
    return lines.join(chosen_files.select("file_path"), "file_path", "left_semi")


def lines_of_files(lines: DataFrame, chosen_files: DataFrame) -> DataFrame:
    """Every line of the given files (column file_path)."""
    return lines.join(chosen_files.select("file_path"), "file_path", "left_semi")


def all_readable_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every line of every readable file in every directory."""
    return lines.join(readable_files(files).select("file_path"), "file_path", "left_semi")


def _marker_regex(marker: str) -> str:
    if "\\E" in marker:
        raise ValueError("record marker must not contain \\E")
    return "(?=\\Q" + marker + "\\E)"


def split_messages(lines: DataFrame, marker: str = '{"entitydata":') -> DataFrame:
    """Cut each line before every occurrence of the marker; one row per non-blank piece.

    piece_no counts the kept pieces of a line from 1, left to right, and raw is the piece with spaces,
    tabs, CR and LF removed at both ends. Pieces are numbered inside the line's own array, so splitting
    needs no shuffle, and a file without newlines gives the same texts as one with a message per line.
    A line without a marker after its first character is one piece, which is found faster than by splitting it.
    """
    value = F.col("value")
    several = F.locate(marker, value, 2) > 0
    pieces = F.filter(
        F.transform(F.when(several, F.split(value, _marker_regex(marker))).otherwise(F.array(value)), lambda p: trim_ws(p)),
        lambda p: p != "",
    )
    return lines.select(
        "file_path", "batch_dir", "line_no", F.posexplode(pieces).alias("piece_pos", "raw")
    ).select(
        "file_path",
        "batch_dir",
        "line_no",
        (F.col("piece_pos") + 1).cast("int").alias("piece_no"),
        "raw",
    )
