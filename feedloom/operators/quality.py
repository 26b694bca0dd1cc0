"""Quarantine, lineage and guards.

The general diversion step splits a frame in two on one column, both sides complete; the quarantine
steps build side-table rows for malformed messages; the guards stop a run before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.config import BAD_ENVELOPE, RunContext
from feedloom.operators.messages import snapshot


class CheckFailed(RuntimeError):
    """A run's guard failed; nothing has been written."""


def divert_rows(df: DataFrame, column: str, condition) -> tuple[DataFrame, DataFrame]:
    """(kept, diverted): rows whose column meets the condition, and all others.

    The condition is "null" or "not null", in any case and spacing, or a value to equal. A missing column diverts nothing.
    """
    if column not in df.columns:
        return df, df.limit(0)
    value = F.col(column)
    words = "".join(condition.lower().split()) if isinstance(condition, str) else ""
    tests = {"null": value.isNull(), "notnull": value.isNotNull()}
    meets = tests.get(words, value.eqNullSafe(F.lit(condition)))
    return df.where(~meets), df.where(meets)


def project_envelope(df: DataFrame) -> DataFrame:
    """Envelope columns as entity tables store them: messageid renamed, helper columns dropped."""
    out = df.withColumnRenamed("messageid", "message__id")
    return out.drop("entitydata", "raw", "row_id", "entitystring", "extras")


def stamp_lineage(df: DataFrame, run: RunContext) -> DataFrame:
    """Add the run id and load time that every written row carries."""
    return df.withColumns({"process__id": F.lit(run.run_id), "load_ts": F.lit(run.load_ts)})


def assign_row_ids(df: DataFrame) -> DataFrame:
    """A bigint row id unique within the frame, without a single-partition window.

    The id encodes the partition and the row's place in it, so numbering needs no shuffle.
    """
    return df.withColumn("row_id", F.monotonically_increasing_id())


def sort_by_entity(df: DataFrame, *ties: str) -> DataFrame:
    """Order by entity name ascending, NULLs first, text compared by code point; then by ties.

    Ties let the rows of one frequent name be sorted by several tasks.
    """
    return df.orderBy(F.col("entitylogicalname").asc_nulls_first(), *ties)


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` held by more than one row, with n_messages."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_messages"))
        .where(F.col("n_messages") > 1)
    )


def require_unique(df: DataFrame, *columns: str) -> None:
    """Stop the run when a value of ``columns`` repeats (NULLs in a single column are ignored)."""
    if len(columns) == 1:
        repeats = repeated_values(df, columns[0]).limit(5).collect()
    else:
        repeats = (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_messages"))
                   .where(F.col("n_messages") > 1).limit(5).collect())
    if repeats:
        shown = ", ".join(str(tuple(r[c] for c in columns)) for r in repeats)
        raise CheckFailed(f"{', '.join(columns)} repeats: {shown}")


def bad_envelope_rows(parsed: DataFrame, run: RunContext) -> DataFrame:
    """bad_records rows for messages whose envelope is not one JSON object: the text verbatim."""
    return parsed.where(~F.col("envelope_ok")).select(
        F.col("raw").alias("entitystring"),
        F.lit(run.run_id).alias("process__id"),
        F.lit(run.load_ts).alias("load_ts"),
        F.lit(BAD_ENVELOPE).alias("reason"),
    )


def snapshot_rows_for(parsed: DataFrame, run: RunContext, reason: str) -> DataFrame:
    """Side-table rows carrying a JSON snapshot of each message and the run's lineage."""
    return parsed.select(
        "*",
        snapshot(F.lit(run.run_id), F.lit(run.load_ts)).alias("entitystring"),
        F.lit(run.run_id).alias("process__id"),
        F.lit(run.load_ts).alias("load_ts"),
        F.lit(reason).alias("reason"),
    )
