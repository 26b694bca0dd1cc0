"""Load jobs over a folder of stored tables: each works on a copy of that state in a fresh store.

Each job gets a new :class:`TableStore` under the session's checkpoint folder, with the ledger and empty
tables of the folder's columns; stored rows are only read where they lie. The returned DataFrame reads back
what the job wrote. Production runs use :class:`feedloom.plans.ingest.Loader` on their own store directly.
"""

from __future__ import annotations

from collections import Counter

from feedloom.sources.tables import small_frame

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.config import (
    BAD_DISPOSITIONS,
    BAD_ENVELOPE,
    BAD_PAYLOAD,
    BAD_RECORDS,
    BAD_RECORDS_COLUMNS,
    DUPLICATE_DISPOSITIONS,
    DUPLICATE_RECORDS,
    LEDGER,
    LOADED,
    NO_ENTITY,
    IngestConfig,
    RunContext,
)
from feedloom.operators import messages as M
from feedloom.operators import quality as Q
from feedloom.operators import schema as S
from feedloom.plans import audit
from feedloom.plans.backlog import loaded_pending
from feedloom.plans.ingest import Loader, StopRun, _stage, column_sources, read_schema, with_cells
from feedloom.plans.inputs import Inputs
from feedloom.sources import landing
from feedloom.sources.tables import TableStore, scratch_location

POS = list(M.POSITION)


def _seeded(spark: SparkSession, folder: str, purpose: str, seed: bool = True, rows: bool = False,
            max_batches: int = IngestConfig.max_batches, location: str | None = None) -> tuple[Inputs, TableStore, Loader]:
    """Inputs, store and loader of a job; with rows, the stored rows are copied too."""
    inp = Inputs(spark, folder, IngestConfig(max_batches=max_batches))
    store = TableStore(spark, location or scratch_location(spark, purpose))
    if seed:
        store.copy_from(inp.stored, [LEDGER])
        store.copy_from(inp.stored, [*inp.entity_tables, BAD_RECORDS, DUPLICATE_RECORDS], rows)
    return inp, store, Loader(spark, store, inp.files, inp.lines, inp.config, None if rows else inp.stored)


def _backlog_run(inp: Inputs, loader: Loader, run_id=None, load_ts=None):
    """All pending directories loaded as one run."""
    run = inp.pending_run(run_id, load_ts)
    dirs = [(r["batch_dir"], r["date_"]) for r in inp.pending.select("batch_dir", F.date_format("date_ts", "yyyy-MM-dd").alias("date_")).collect()]
    dir_df = small_frame(inp.spark, dirs, "batch_dir string, date_ string")
    result = loader.load(loader.messages_of(dir_df), run, dirs, n_bytes=landing.readable_bytes(inp.files, dir_df))
    loader.remove_staging(result)
    return result


def ingest_run(spark: SparkSession, folder: str, run_id: str | None = None, load_ts: str | None = None,
               max_batches: int = IngestConfig.max_batches) -> DataFrame:
    """One incremental run over the oldest pending directories; returns the load report."""
    inp, store, loader = _seeded(spark, folder, "ingest_run", max_batches=max_batches)
    result = loader.ingest_run(inp.chosen_run(run_id, load_ts))
    if result is None:
        return small_frame(spark, [], "entitylogicalname string, count bigint, count_loaded bigint, difference bigint")
    loader.remove_staging(result)
    return result.report


def reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """The reconciliation of one incremental run, from the counts read back after its writes."""
    inp, store, loader = _seeded(spark, folder, "reconcile")
    result = loader.ingest_run(inp.chosen_run())
    if result is None:
        return small_frame(spark, [], "run_id string, n_read bigint, n_loaded bigint, n_bad bigint, n_duplicate bigint, ok boolean")
    counts = result.loaded_counts
    n_bad = counts.get(BAD_RECORDS, 0)
    n_dup = counts.get(DUPLICATE_RECORDS, 0)
    n_loaded = sum(v for k, v in counts.items() if k not in (BAD_RECORDS, DUPLICATE_RECORDS))
    ok = result.n_read == n_loaded + n_bad + n_dup
    return small_frame(spark, [(result.run.run_id, result.n_read, n_loaded, n_bad, n_dup, ok)],
                                 "run_id string, n_read bigint, n_loaded bigint, n_bad bigint, n_duplicate bigint, ok boolean")


def commit_ledger(spark: SparkSession, folder: str, run_id: str | None = None, load_ts: str | None = None) -> DataFrame:
    """Ledger rows one reconciled incremental run appended."""
    inp, store, loader = _seeded(spark, folder, "commit_ledger")
    result = loader.ingest_run(inp.chosen_run(run_id, load_ts))
    ledger = store.read(LEDGER)
    if result is None:
        return ledger.limit(0)
    return ledger.where(F.col("process__id") == F.lit(result.run.run_id))


def drain_backlog(spark: SparkSession, folder: str, run_prefix: str = "drain", load_ts: str | None = None,
                  max_batches: int = IngestConfig.max_batches) -> DataFrame:
    """Incremental runs back to back until nothing is pending; what each directory contributed."""
    inp, store, loader = _seeded(spark, folder, "drain_backlog", max_batches=max_batches)
    return loader.drain(load_ts or inp.chosen_run().load_ts, run_prefix)


def resume_after_stop(spark: SparkSession, folder: str, stop_after: int = 2, run_id: str | None = None, load_ts: str | None = None,
                      max_batches: int = IngestConfig.max_batches) -> DataFrame:
    """A run stopped after ``stop_after`` table writes, then retried with the same run id."""
    inp, store, loader = _seeded(spark, folder, "resume_after_stop", max_batches=max_batches)
    run = inp.chosen_run(run_id, load_ts)
    try:
        loader.ingest_run(run, stop_after=stop_after)
    except StopRun:
        pass
    result = loader.ingest_run(run)
    names = result.written if result else []
    parts = []
    for n in names:
        df = store.read(n).where(F.col("process__id") == F.lit(run.run_id))
        keep = [c for c in df.columns if c != "load_ts"]
        copies = df.groupBy(*keep).agg(F.count(F.lit(1)).alias("n"))
        parts.append(copies.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")).select(
            F.lit(n).alias("table_name"), "n_rows", "n_distinct"))
    return audit._union(parts, "table_name string, n_rows bigint, n_distinct bigint", spark)


def full_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed directory loaded as one run into fresh tables, ignoring ledger and stored tables."""
    inp, store, loader = _seeded(spark, folder, "full_reload", seed=False)
    dirs = [(r["batch_dir"], r["date_"]) for r in inp.batches.select("batch_dir", "date_").collect()]
    run = RunContext.for_directories([d for d, _ in dirs], inp._run_for(inp.batches, None, None).load_ts, salt="full")
    msgs = landing.split_messages(landing.all_readable_lines(inp.files, inp.lines), inp.config.record_marker)
    result = loader.load(msgs, run, dirs, history=False, n_bytes=landing.readable_bytes(inp.files))
    loader.remove_staging(result)
    sources = Counter((r["table_name"], r["kind"]) for r in result.needed)
    rows = [(r["table_name"], r["n"], sources[r["table_name"], "key"], sources[r["table_name"], "extra"])
            for r in result.counts if r["disposition"] == LOADED]
    return small_frame(spark, rows, "table_name string, n_rows bigint, n_key_columns int, n_extra_columns int")


def load_late_files(spark: SparkSession, folder: str, run_id: str | None = None, load_ts: str | None = None) -> DataFrame:
    """Files that landed in loaded directories after their load, loaded as one extra run."""
    inp, store, loader = _seeded(spark, folder, "load_late_files")
    late = audit.late_files(inp)
    paths = sorted(r["file_path"] for r in late.select("file_path").collect())
    if not paths:
        return small_frame(spark, [], "table_name string, disposition string, n_messages bigint")
    run = RunContext.for_directories(paths, load_ts or inp.chosen_run().load_ts, salt="late")
    run = RunContext(run_id or run.run_id, run.load_ts)
    msgs = landing.split_messages(landing.lines_of_files(inp.lines, late), inp.config.record_marker)
    result = loader.load(msgs, run, None)
    bad = F.col("disposition").isin(BAD_ENVELOPE, NO_ENTITY)
    return result.staged.groupBy(F.when(bad, F.lit(None)).otherwise(F.col("table_name")).alias("table_name"), "disposition").agg(
        F.count(F.lit(1)).alias("n_messages"))


def create_entity_table(spark: SparkSession, folder: str, run_id: str | None = None, load_ts: str | None = None) -> DataFrame:
    """Tables the backlog run creates: their columns in order and row counts."""
    inp, store, loader = _seeded(spark, folder, "create_entity_table")
    before = set(store.tables())
    result = _backlog_run(inp, loader, run_id, load_ts)
    created = [t for t in result.written if t not in before and t not in (BAD_RECORDS, DUPLICATE_RECORDS)]
    cols = [(t, i + 1, c) for t in created for i, c in enumerate(store.columns(t))]
    layout = small_frame(spark, cols, "table_name string, position int, column_name string")
    counts = audit._union([store.read(t).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(t).alias("table_name"), "n_rows")
                           for t in created], "table_name string, n_rows bigint", spark)
    return layout.join(counts, "table_name")


def append_evolving(spark: SparkSession, folder: str, run_id: str | None = None, load_ts: str | None = None) -> DataFrame:
    """Stored tables the backlog run widened and appended to: rows before and after, old rows blank."""
    inp, store, loader = _seeded(spark, folder, "append_evolving", rows=True)
    existing = {t: store.columns(t) for t in inp.entity_tables if store.exists(t)}
    result = _backlog_run(inp, loader, run_id, load_ts)
    parts = []
    for t, before in existing.items():
        after = store.columns(t)
        added = after[len(before):]
        df = store.read(t)
        old = F.col("process__id") != F.lit(result.run.run_id)
        blank = F.lit(True)
        for c in added:
            blank = blank & (F.col(c) == "")
        parts.append(df.agg(
            F.count_if(old).alias("n_old"), F.count_if(~old).alias("n_new"),
            F.count_if(old & blank).alias("n_old_blank")).select(
            F.lit(t).alias("table_name"), "n_old", "n_new", F.lit(len(after)).alias("n_columns"), "n_old_blank"))
    return audit._union(parts, "table_name string, n_old bigint, n_new bigint, n_columns int, n_old_blank bigint", spark)


def publish_avro_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """The newest record schema document of every entity table the backlog run wrote."""
    inp, store, loader = _seeded(spark, folder, "publish_avro_schemas")
    result = _backlog_run(inp, loader)
    rows = []
    for t in result.written:
        if t in (BAD_RECORDS, DUPLICATE_RECORDS):
            continue
        rows.append((t, len(store.columns(t)), read_schema(store, t)))
    return small_frame(spark, rows, "table_name string, n_fields int, avsc string")


def write_quarantine(spark: SparkSession, folder: str, run_id: str | None = None, load_ts: str | None = None) -> DataFrame:
    """Side-table rows the backlog run appended, per table and reason."""
    inp, store, loader = _seeded(spark, folder, "write_quarantine")
    result = _backlog_run(inp, loader, run_id, load_ts)
    parts = [store.read(t).where(F.col("process__id") == F.lit(result.run.run_id)).groupBy("reason").agg(
        F.count(F.lit(1)).alias("n_rows")).select(F.lit(t).alias("table_name"), "reason", "n_rows")
        for t in (BAD_RECORDS, DUPLICATE_RECORDS) if store.exists(t)]
    return audit._union(parts, "table_name string, reason string, n_rows bigint", spark)


def quarantine_envelopes(spark: SparkSession, folder: str, run_id: str | None = None, load_ts: str | None = None) -> DataFrame:
    """Append pending messages whose envelope is not valid JSON to bad_records, verbatim; returns the rows read back."""
    inp, store, loader = _seeded(spark, folder, "quarantine_envelopes")
    run = inp.pending_run(run_id, load_ts)
    loader.append_new_rows(BAD_RECORDS, BAD_RECORDS_COLUMNS, Q.bad_envelope_rows(M.parse_envelopes(inp.messages_pending), run), run)
    return store.read(BAD_RECORDS).where(F.col("process__id") == run.run_id).select(*BAD_RECORDS_COLUMNS)


def quarantine_payloads(spark: SparkSession, folder: str, run_id: str | None = None, load_ts: str | None = None) -> DataFrame:
    """Append named pending messages whose payload did not parse to bad_records, as snapshots; returns them by position."""
    inp, store, loader = _seeded(spark, folder, "quarantine_payloads")
    run = inp.pending_run(run_id, load_ts)
    bad = inp.parsed_pending.where(F.col("envelope_ok") & F.col("table_name").isNotNull() & ~F.col("payload_ok"))
    rows = _stage(Q.snapshot_rows_for(bad, run, BAD_PAYLOAD).select(*POS, *BAD_RECORDS_COLUMNS), f"{store.location}/_runs/payloads")
    loader.append_new_rows(BAD_RECORDS, BAD_RECORDS_COLUMNS, rows, run)
    return rows


def align_to_table(spark: SparkSession, folder: str, run_id: str | None = None, load_ts: str | None = None) -> DataFrame:
    """Loaded backlog messages of existing tables in long form: stored columns in order, then added ones."""
    inp = Inputs(spark, folder)
    run = inp.pending_run(run_id, load_ts)
    existing = list(inp.entity_tables)
    loaded = loaded_pending(inp).where(F.col("storage_table").isin(*existing))
    needed = S.needed_columns(loaded).collect()
    parts = []
    for t in existing:
        of_table = [r for r in needed if r["storage_table"] == t]
        if not of_table:
            continue
        spec = column_sources(of_table)
        columns = S.widened_columns(inp.stored.columns(t), list(spec))
        rows, cells = with_cells(loaded.where(F.col("storage_table") == t), columns, spec, run)
        listed = F.array(*[
            F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.expr(cell).alias("value"))
            for i, (c, cell) in enumerate(zip(columns, cells, strict=True), start=1)
        ])
        parts.append(rows.select(*POS, "table_name", F.inline(listed)))
    return audit._union(parts, "file_path string, line_no int, piece_no int, table_name string, position int, "
                               "column_name string, value string", spark)
