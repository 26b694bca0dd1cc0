"""Load runs: classify a run's messages once, write every sink, reconcile, then commit the ledger.

One run, in order:

1. parse the run's messages and stage the result under ``<store>/_runs/<run id>/<attempt>``, so every
   later step reads it instead of parsing again and the lineage no longer reaches the tables about to
   change;
2. classify against the stored fingerprints of the run's tables, leaving out rows the same run wrote in
   an earlier attempt, and stage the classified rows partitioned by their sink;
3. for each entity table with loaded rows: create it or widen it, then insert its rows by name;
4. append malformed and duplicate messages to ``bad_records`` and ``duplicate_records``;
5. publish a new schema document version for each written entity table;
6. read back the rows carrying the run id and require read = loaded + bad + duplicate;
7. only then append one ledger row per directory.

A retry with the same run id appends to each table only the rows it does not already hold for that run,
so a run stopped between two writes finishes without writing anything twice. The run id is derived from
the chosen directories by default, so a plain retry reuses it.
"""

from __future__ import annotations

from feedloom.sources.tables import small_frame

import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedloom.config import (
    BAD_DISPOSITIONS,
    BAD_ENVELOPE,
    BAD_RECORDS,
    BAD_RECORDS_COLUMNS,
    DUPLICATE_DISPOSITIONS,
    DUPLICATE_RECORDS,
    DUPLICATE_RECORDS_COLUMNS,
    HASH_COLUMNS,
    LEADING_COLUMNS,
    LEDGER,
    LEDGER_COLUMNS,
    LOADED,
    IngestConfig,
    RunContext,
)
from feedloom.operators import classify as C
from feedloom.operators import messages as M
from feedloom.operators import quality as Q
from feedloom.operators import schema as S
from feedloom.plans.inputs import history_of
from feedloom.sources import landing
from feedloom.sources.tables import COMPRESSION, ParquetFolder, TableStore, quote, session_setting, written_once


class ReconcileFailed(RuntimeError):
    """The rows read back do not account for every message read; the ledger was left unchanged."""


class StopRun(RuntimeError):
    """Raised on purpose after a given number of table writes, to exercise retries."""


@dataclass
class RunResult:
    run: RunContext
    directories: list[str]
    staging_path: str | None = None
    n_read: int = 0
    counts: list = field(default_factory=list)
    needed: list = field(default_factory=list)
    written: list[str] = field(default_factory=list)
    loaded_counts: dict[str, int] = field(default_factory=dict)
    report: DataFrame | None = None
    staged: DataFrame | None = None


class Loader:
    """Runs loads from a landing area (files and lines frames) into a :class:`TableStore`."""

    def __init__(self, spark: SparkSession, store: TableStore, files: DataFrame, lines: DataFrame,
                 config: IngestConfig | None = None, earlier: ParquetFolder | None = None):
        """earlier holds tables whose rows count as loaded too, and are only read."""
        self.spark = spark
        self.store = store
        self.files = files
        self.lines = lines
        self.config = config or IngestConfig()
        self.earlier = earlier

    # ---------------------------------------------------------------- selection

    def ledger(self) -> DataFrame:
        if not self.store.exists(LEDGER):
            self.store.create(LEDGER, LEDGER_COLUMNS)
        return self.store.read(LEDGER)

    def pending(self) -> DataFrame:
        return landing.pending_batches(landing.list_batches(self.files), self.ledger())

    def choose(self, max_batches: int | None = None) -> list:
        """The oldest pending directories (batch_dir, date_) for the next run."""
        n = max_batches or self.config.max_batches
        return landing.limit_batches(self.pending(), n).select("batch_dir", "date_", "batch_rank").collect()

    def messages_of(self, directories: DataFrame) -> DataFrame:
        return landing.split_messages(landing.lines_of_directories(self.files, self.lines, directories), self.config.record_marker)

    # ---------------------------------------------------------------- runs

    def ingest_run(self, run: RunContext | None = None, load_ts: str | None = None,
                   stop_after: int | None = None) -> RunResult | None:
        """One incremental run over the oldest pending directories; None when nothing is pending."""
        chosen = self.choose()
        if not chosen:
            return None
        dirs = [(r["batch_dir"], r["date_"]) for r in chosen]
        run = run or RunContext.for_directories([d for d, _ in dirs], load_ts)
        dir_df = small_frame(self.spark, dirs, "batch_dir string, date_ string")
        n_bytes = landing.readable_bytes(self.files, dir_df)
        return self.load(self.messages_of(dir_df), run, dirs, stop_after=stop_after, n_bytes=n_bytes)

    def load(self, messages: DataFrame, run: RunContext, directories: list[tuple[str, str]] | None,
             history: bool = True, stop_after: int | None = None, n_bytes: int | None = None) -> RunResult:
        """Classify and write the given messages as one run; commit ``directories`` if reconciled.

        The parsed messages are staged for classification only; the classified ones stay until remove_staging. n_bytes
        is about the size of their text, which is measured if it isn't known.
        """
        attempt = f"{self.store.location}/_runs/{run.run_id}/{uuid.uuid4().hex[:12]}"
        writes = _WriteCounter(stop_after)
        result = RunResult(run, [d for d, _ in (directories or [])], staging_path=attempt)
        staged, tried = self._classified(messages, [run], attempt, history, n_bytes)
        run = result.run = RunContext(run.run_id, tried.get(run.run_id, run.load_ts))
        result.staged = staged

        result.counts = staged.groupBy("table_name", "storage_table", "disposition").agg(
            F.count(F.lit(1)).alias("n")).collect()
        loaded = staged.where(F.col("disposition") == LOADED)
        if any(r["disposition"] == LOADED for r in result.counts):
            result.needed = S.needed_columns(loaded).collect()
        self._write(result, staged, result.needed, directories, writes, run.run_id in tried)
        if result.n_read == 0:
            result.report = small_frame(self.spark, [], "entitylogicalname string, count bigint, count_loaded bigint, difference bigint")
            return result

        from feedloom.plans.audit import report

        inputs = small_frame(self.spark, 
            [(r["table_name"], r["storage_table"], r["n"]) for r in result.counts
             if r["disposition"] != BAD_ENVELOPE],
            "table_name string, storage_table string, n bigint",
        ).groupBy("table_name", "storage_table").agg(F.sum("n").alias("count"))
        loaded = small_frame(self.spark, list(result.loaded_counts.items()), "table_name string, count_loaded bigint")
        result.report = report(inputs, loaded)
        return result

    def drain(self, load_ts: str | None = None, salt: str = "") -> DataFrame:
        """Incremental runs over the oldest pending directories, back to back until none is pending.

        Each run writes its tables and commits its directories before the next one starts. The messages of all of them are
        parsed and classified together before, each run against the stored rows and what the earlier runs load, so that a
        run costs little more than its writes. Returns what each directory contributed, in which run.
        """
        run_no = F.floor((F.col("batch_rank") - 1) / self.config.max_batches).cast("int") + 1
        pending = written_once(landing.ranked_batches(self.pending()).withColumn("run_no", run_no), "pending")
        directories: dict[int, list[tuple[str, str]]] = {}
        for r in pending.orderBy("batch_rank").collect():
            directories.setdefault(r["run_no"], []).append((r["batch_dir"], r["date_"]))
        runs = {k: RunContext.for_directories([d for d, _ in dirs], load_ts, salt) for k, dirs in directories.items()}

        attempt = f"{self.store.location}/_runs/{uuid.uuid4().hex}"
        messages = self.messages_of(pending).join(F.broadcast(pending.select("batch_dir", "run_no")), "batch_dir")
        staged, tried = self._classified(messages, list(runs.values()), attempt, True, landing.readable_bytes(self.files, pending), "run_no")
        counts: dict[int, list] = {}
        for r in staged.groupBy("run_no", "table_name", "storage_table", "disposition").agg(F.count(F.lit(1)).alias("n")).collect():
            counts.setdefault(r["run_no"], []).append(r)
        needed = S.needed_columns(staged.where(F.col("disposition") == LOADED), "run_no").collect()
        for k, run in runs.items():
            result = RunResult(RunContext(run.run_id, tried.get(run.run_id, run.load_ts)), [d for d, _ in directories[k]], counts=counts.get(k, []))
            self._write(result, staged.where(F.col("run_no") == k), [r for r in needed if r["run_no"] <= k], directories[k],
                        _WriteCounter(None), run.run_id in tried)

        d = F.col("disposition")
        found = written_once(staged.groupBy("batch_dir").agg(
            F.count(F.lit(1)).alias("n_messages"), F.count_if(d == LOADED).alias("n_loaded"),
            F.count_if(d.isin(*BAD_DISPOSITIONS)).alias("n_bad"), F.count_if(d.isin(*DUPLICATE_DISPOSITIONS)).alias("n_duplicate")), "drained")
        _remove_folder(self.spark, attempt)
        return pending.join(found, "batch_dir", "left").select("batch_dir", "run_no", *[
            F.coalesce(c, F.lit(0)).alias(c) for c in ("n_messages", "n_loaded", "n_bad", "n_duplicate")])

    def _classified(self, messages: DataFrame, runs: list[RunContext], attempt: str, history: bool, n_bytes: int | None,
                    run_col: str | None = None) -> tuple[DataFrame, dict[str, str]]:
        """The messages with their dispositions, staged below ``attempt`` by sink, or by run if ``run_col`` numbers several.

        Also the load time of the rows that earlier attempts at the runs wrote, by run id.
        """
        if n_bytes is None:
            n_bytes = messages.agg(F.sum(F.octet_length("raw"))).first()[0] or 0
        partitions = M.partitions_for(self.spark, n_bytes)
        parsed = M.parse_messages(messages.repartition(partitions, *M.POSITION), self.config).drop("n_keys")
        if self.config.hash_mode == "positional":
            parsed = M.with_positional_fingerprint(parsed, self.config, [run_col] if run_col else [])
        elif self.config.hash_mode == "canonical":
            parsed = parsed.drop("sha_key2")  # the payload tells it, see _fingerprinted
        else:
            raise ValueError(f"unknown hash mode {self.config.hash_mode!r}")
        parsed = parsed.drop("entitydata", "extras")  # the raw text holds them, see _for_sinks
        parsed, parsed_table = _stage_bucketed(self.store, parsed, f"{attempt}/parsed", list(M.POSITION), partitions)
        # Every message must keep one identity through the run; the staged table is bucketed on it,
        # so this check aggregates without a shuffle and stops the run before anything is written.
        Q.require_unique(parsed, *M.POSITION)
        run_tables = [r["storage_table"] for r in
                      parsed.where(F.col("storage_table").isNotNull()).select("storage_table").distinct().collect()]
        tried = self._first_tried(runs, run_tables)
        hist = self._history(run_tables, runs) if history else None
        classified = _for_sinks(C.classify(parsed, hist, run=run_col))
        if run_col:
            classified = classified.hint("rebalance", run_col)
        staged = _stage(classified, f"{attempt}/classified", partition_by=run_col or "sink")
        self.spark.sql(f"DROP TABLE {parsed_table}")
        _remove_folder(self.spark, f"{attempt}/parsed")
        return staged, tried

    def _fingerprinted(self, staged: DataFrame) -> DataFrame:
        """Staged messages with the text of their fingerprint."""
        if "sha_key2" in staged.columns:
            return staged
        return staged.withColumn("sha_key2", M.canonical_fingerprint_text(self.config))

    def _write(self, result: RunResult, staged: DataFrame, needed: list, directories: list[tuple[str, str]] | None,
               writes: _WriteCounter, retried: bool) -> None:
        """Write a run's classified messages, counted in ``result``, to their tables, reconcile and commit.

        ``needed`` has the columns that the loaded ones need. ``retried`` says that tables may hold rows of the run.
        """
        run = result.run
        result.n_read = sum(r["n"] for r in result.counts)
        if result.n_read == 0:
            self.commit(directories, run)
            return
        staged = self._fingerprinted(staged)
        loaded_tables = sorted({r["storage_table"] for r in result.counts if r["disposition"] == LOADED})
        tasks = []
        layouts: dict[str, tuple[list[str], bool]] = {}
        for table in loaded_tables:
            spec = [r for r in needed if r["storage_table"] == table]
            rows = staged.where(F.col("sink") == table)
            tasks.append((table, lambda t=table, r=rows, sp=spec: layouts.__setitem__(
                t, self._write_entity_table(t, r, sp, run, writes, retried))))
        if any(r["disposition"] in BAD_DISPOSITIONS for r in result.counts):
            bad = bad_record_rows(staged.where(F.col("sink") == BAD_RECORDS), run)
            tasks.append((BAD_RECORDS, lambda b=bad: self.append_new_rows(BAD_RECORDS, BAD_RECORDS_COLUMNS, b, run, writes, not retried)))
        if any(r["disposition"] in DUPLICATE_DISPOSITIONS for r in result.counts):
            dup = duplicate_record_rows(staged.where(F.col("sink") == DUPLICATE_RECORDS), run)
            tasks.append((DUPLICATE_RECORDS, lambda d=dup: self.append_new_rows(DUPLICATE_RECORDS, DUPLICATE_RECORDS_COLUMNS, d, run, writes, not retried)))
        result.written.extend(_run_concurrently(tasks, self.config.write_threads))
        publish_schemas(self.store, {t: cols for t, (cols, _) in layouts.items()},
                        {t for t, (_, new) in layouts.items() if new})

        from feedloom.plans.audit import count_loaded_in

        read_back = count_loaded_in(self.store, run.run_id, loaded_tables + [BAD_RECORDS, DUPLICATE_RECORDS]).collect()
        result.loaded_counts = {r["table_name"]: r["count_loaded"] for r in read_back}
        accounted = sum(result.loaded_counts.values())
        if accounted != result.n_read:
            raise ReconcileFailed(
                f"run {run.run_id}: read {result.n_read} messages, tables hold {accounted} rows of the run"
            )
        self.commit(directories, run)

    def _history(self, tables: list[str], runs: list[RunContext]) -> DataFrame | None:
        found = [history_of(s, tables, *[r.run_id for r in runs]) for s in (self.store, self.earlier) if s is not None]
        found = [h for h in found if h is not None]
        return reduce(DataFrame.unionByName, found) if found else None

    def _first_tried(self, runs: list[RunContext], tables: list[str]) -> dict[str, str]:
        """The load time that rows of the runs already carry, by run id, where an earlier attempt wrote some."""
        written = [self.store.read(t).where(F.col("process__id").isin(*[r.run_id for r in runs])).select("process__id", "load_ts")
                   for t in [BAD_RECORDS, DUPLICATE_RECORDS, *tables] if self.store.exists(t)]
        if not written or not runs:
            return {}
        first = reduce(DataFrame.unionByName, written).groupBy("process__id").agg(F.min("load_ts").alias("load_ts"))
        return {r["process__id"]: r["load_ts"] for r in first.collect()}

    def remove_staging(self, result: RunResult) -> None:
        """Delete the staging folder this run wrote, once its result is no longer read.

        Only the attempt folder the run created itself is removed; ``result.staged`` is unusable after.
        """
        if not result.staging_path:
            return
        _remove_folder(self.spark, result.staging_path)
        result.staged = None
        result.staging_path = None

    # ---------------------------------------------------------------- sinks

    def _write_entity_table(self, table: str, rows: DataFrame, spec: list, run: RunContext, writes, retried: bool = True):
        sources = column_sources(spec)
        columns, created_now = fit_table(self.store, table, sources)
        aligned = align_rows(rows, columns, sources, run, self.config.null_token)
        self.append_new_rows(table, columns, aligned, run, writes, created_now or not retried)
        return columns, created_now

    def append_new_rows(self, table: str, columns, rows: DataFrame, run: RunContext, writes=None,
                        first_try: bool = False) -> None:
        """Append rows the table does not hold yet for this run (all of them on a first attempt).

        On a first try, or in a table created now, nothing of the run is stored, so that is not looked up.
        """
        if not self.store.exists(table):
            self.store.create(table, columns)
            first_try = True
        have = self.store.columns(table)
        self.store.add_columns(table, [c for c in columns if c not in have])
        rows = rows.select(*columns)
        stored = self.store.read(table).where(F.col("process__id") == F.lit(run.run_id))
        if not first_try and stored.limit(1).count() > 0:
            keep = [c for c in columns if c != "load_ts"]
            done = stored.select(*keep)
            rows = rows.select(*keep).exceptAll(done).withColumn("load_ts", F.lit(run.load_ts)).select(*columns)
        if writes is not None:
            writes.before_write()
        self.store.append(table, rows)

    def commit(self, directories: list[tuple[str, str]] | None, run: RunContext) -> None:
        """Append one ledger row per directory not yet committed under this run id."""
        if not directories:
            return
        ledger = self.ledger()
        rows = small_frame(self.spark, 
            [(d, date_, run.run_id, run.load_ts) for d, date_ in directories], ", ".join(f"{c} string" for c in LEDGER_COLUMNS)
        )
        done = ledger.where(F.col("process__id") == F.lit(run.run_id)).select("id")
        self.store.append(LEDGER, rows.join(done, "id", "left_anti"))


class _WriteCounter:
    def __init__(self, stop_after: int | None):
        self.stop_after = stop_after
        self.done = 0
        self._lock = threading.Lock()

    def before_write(self) -> None:
        with self._lock:
            if self.stop_after is not None and self.done >= self.stop_after:
                raise StopRun(f"stopped after {self.done} table writes")
            self.done += 1


def _run_concurrently(tasks: list, threads: int) -> list[str]:
    """Run independent table writes as concurrent Spark jobs; return the names written.

    Every table has its own files and catalog entry, so the writes do not interfere; submitting them
    together keeps the cluster busy when some tables are small. The first failure is raised after the
    other writes have finished, so no write is left half-submitted.
    """
    if not tasks:
        return []
    if threads <= 1 or len(tasks) == 1:
        for _, fn in tasks:
            fn()
        return [name for name, _ in tasks]
    errors = []
    with ThreadPoolExecutor(max_workers=min(threads, len(tasks))) as pool:
        futures = [(name, pool.submit(fn)) for name, fn in tasks]
        for name, fut in futures:
            try:
                fut.result()
            except BaseException as err:
                errors.append(err)
    if errors:
        raise errors[0]
    return [name for name, _ in tasks]


def _remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this run has written."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _for_sinks(classified: DataFrame) -> DataFrame:
    """Classified messages with the table that takes them as ``sink``, each with only those texts that its rows are made of.

    The side tables store envelopes. These are read from the raw text once more, so that the many messages that only
    entity tables take need not be staged with their payload as text too.
    """
    d = F.col("disposition")
    sink = F.when(d == LOADED, F.col("storage_table")).when(d.isin(*BAD_DISPOSITIONS), F.lit(BAD_RECORDS)).otherwise(F.lit(DUPLICATE_RECORDS))
    texts = M.with_envelope_texts(classified, d != LOADED)
    return texts.withColumns({"sink": sink, "raw": F.when(d == BAD_ENVELOPE, F.col("raw"))})


def _stage_bucketed(store: TableStore, df: DataFrame, path: str, keys: list[str], partitions: int) -> tuple[DataFrame, str]:
    """Stage a frame as a table bucketed on ``keys`` and read it back; also the table's name.

    Classification joins the staged messages with one mark per fingerprint group on the message
    position; with the staged side bucketed on that key only the marks are shuffled. The messages
    arrive hash-partitioned on the same key with the same count, so each task writes one bucket file.
    """
    spark = df.sparkSession
    name = "stage_" + uuid.uuid4().hex[:16]
    table = store.staging(name)
    df.write.mode("errorifexists").option("compression", COMPRESSION).bucketBy(partitions, *keys).option("path", path).saveAsTable(table)
    return spark.table(table), table


#: Files that a task writes to at the same time.
OPEN_FILES = 32


def _stage(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a frame once and read it back, cutting its lineage (survives losing executors).

    A task keeps the files of up to OPEN_FILES partitions open, so it need not sort its rows by partition first, which
    spills them to disk when they exceed its memory. Spark sorts the rest if there are more.
    """
    writer = df.write.mode("errorifexists").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    with session_setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES)):
        writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def column_sources(needed: list) -> dict[str, list[tuple[str, str]]]:
    """For each column, the payload key and the extra field (kind, name) that fill it, in this order."""
    sources: dict[str, list[tuple[str, str]]] = {}
    for r in sorted((r for r in needed if r["kind"]), key=lambda r: r["kind"] != "key"):
        sources.setdefault(r["column_name"], []).append((r["kind"], r["source_name"]))
    return sources


def fit_table(store: TableStore, table: str, sources: dict) -> tuple[list[str], bool]:
    """Create the entity table or widen it so that it has all needed columns; its columns, and whether it is new."""
    if not store.exists(table):
        columns = S.new_table_columns(sources)
        store.create(table, columns)
        return columns, True
    existing = store.columns(table)
    columns = S.widened_columns(existing, list(sources))
    store.add_columns(table, columns[len(existing):])
    return columns, False


def lineage(run: RunContext | None) -> tuple[Column, Column]:
    """Run id and load time of written rows: the run's, or without a run those that each row carries."""
    if run is None:
        return F.col("process__id"), F.col("load_ts")
    return F.lit(run.run_id), F.lit(run.load_ts)


#: Put before each value while a row is laid out, so that a JSON null (the empty text) differs from a missing key.
FILLED = "="


def _by_name(entries: Column, names: list[str]) -> Column:
    """A map's values as a struct with fields c0, c1, ... for ``names``, read in one pass over the map.

    A value follows FILLED, a null is an empty text, and a name that the map lacks is NULL.
    """
    marked = F.to_json(F.transform_values(entries, lambda _, v: F.coalesce(F.concat(F.lit(FILLED), v), F.lit(""))))
    options = {"maxStringLen": "2147483647", "columnNameOfCorruptRecord": max(names, key=len) + "_"}
    found = F.from_json(marked, StructType([StructField(n, StringType()) for n in names]), options)
    return found.cast(StructType([StructField(f"c{i}", StringType()) for i in range(len(names))]))


def with_cells(rows: DataFrame, columns: list[str], sources: dict, run: RunContext | None,
               null_token: str | None = None) -> tuple[DataFrame, list[str]]:
    """SQL for the value of each table column of loaded messages, and the rows to select it from.

    ``sources`` is what :func:`column_sources` gives. A cell is '' when the message lacks it; JSON null stays NULL or
    becomes ``null_token``. A row costs its keys plus the table's columns, however wide the table is.
    """
    run_id, load_ts = lineage(run)
    rows = rows.withColumns({"_run": run_id, "_loaded": load_ts, "_null": F.lit(null_token).cast("string")})
    fixed = {"entitylogicalname": "entitylogicalname", "eventtype": "eventtype", "message__id": "messageid",
             "process__id": "_run", "load_ts": "_loaded", "sha_key": "sha_key", "sha_key2": "sha_key2"}
    place: dict[tuple[str, str], str] = {}
    wanted = dict.fromkeys(source for c in columns if c not in fixed for source in sources.get(c, []))
    for kind, entries in (("key", M.payload_map()), ("extra", F.col("extra_fields"))):
        names = [name for k, name in wanted if k == kind]
        if names:
            rows = rows.withColumn(f"_{kind}_cells", _by_name(entries, names))
            place.update({(kind, name): f"_{kind}_cells.c{i}" for i, name in enumerate(names)})

    def cell(column: str) -> str:
        if column in fixed:
            return f"CAST({fixed[column]} AS STRING)"
        if not sources.get(column):
            return "''"
        found = f"coalesce({', '.join(place[source] for source in sources[column])})"
        return f"CASE WHEN {found} IS NULL THEN '' WHEN {found} = '' THEN _null ELSE substr({found}, {len(FILLED) + 1}) END"

    return rows, [cell(c) for c in columns]


def align_rows(rows: DataFrame, columns: list[str], sources: dict, run: RunContext | None,
               null_token: str | None = None) -> DataFrame:
    """Lay loaded messages out as table rows: every table column, '' for what the message lacks."""
    rows, cells = with_cells(rows, columns, sources, run, null_token)
    return rows.selectExpr(*[f"{cell} AS {quote(c)}" for c, cell in zip(columns, cells, strict=True)])


def bad_record_rows(rows: DataFrame, run: RunContext) -> DataFrame:
    """bad_records rows: the raw text of a malformed envelope, a snapshot otherwise."""
    text = F.when(F.col("disposition") == BAD_ENVELOPE, F.col("raw")).otherwise(
        M.snapshot(F.lit(run.run_id), F.lit(run.load_ts)))
    return rows.select(
        text.alias("entitystring"), F.lit(run.run_id).alias("process__id"), F.lit(run.load_ts).alias("load_ts"),
        F.col("disposition").alias("reason"),
    )


def duplicate_record_rows(rows: DataFrame, run: RunContext | None) -> DataFrame:
    """duplicate_records rows: snapshot, lineage, reason, message id, entity and fingerprint."""
    run_id, load_ts = lineage(run)
    return rows.select(
        M.snapshot(run_id, load_ts).alias("entitystring"), run_id.alias("process__id"), load_ts.alias("load_ts"),
        F.col("disposition").alias("reason"), F.col("messageid").alias("message__id"),
        "entitylogicalname", "sha_key", "sha_key2",
    )


SCHEMA_VERSION_PROPERTY = "feedloom.schema.version"


def _schema_root(store: TableStore) -> str:
    return f"{store.location}/_schemas"


def schema_versions(store: TableStore) -> DataFrame:
    """(table, version, value) of every schema document published in the store."""
    from pyspark.errors import AnalysisException

    try:
        return store.spark.read.text(_schema_root(store)).select("table", "version", "value")
    except AnalysisException:
        return small_frame(store.spark, [], "table string, version int, value string")


def publish_schemas(store: TableStore, tables: dict[str, list[str]], created: set[str] = frozenset()) -> dict[str, int]:
    """Publish one new record schema document version per table, all in one write, and point each table
    at its newest version.

    Documents live at ``<store>/_schemas/table=<t>/version=<n>``; earlier versions stay where they are
    and nothing is deleted first. A table created in this run starts at version 1.
    """
    if not tables:
        return {}
    spark = store.spark
    current: dict[str, int] = {}
    unknown = []
    with ThreadPoolExecutor(max_workers=8) as pool:
        props = dict(zip(tables, pool.map(lambda t: None if t in created else store.property(t, SCHEMA_VERSION_PROPERTY), tables)))
    for t, prop in props.items():
        if prop:
            current[t] = int(prop)
        elif t not in created:
            unknown.append(t)
    if unknown:
        found = schema_versions(store).where(F.col("table").isin(*unknown)).groupBy("table").agg(
            F.max("version").alias("v")).collect()
        current.update({r["table"]: r["v"] for r in found})
    versions = {t: current.get(t, 0) + 1 for t in tables}
    rows = [(S.avsc_document(cols), t, versions[t]) for t, cols in tables.items()]
    docs = small_frame(spark, rows, "value string, table string, version int")
    docs.coalesce(1).write.mode("append").partitionBy("table", "version").text(_schema_root(store))
    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(lambda t: store.set_property(t, SCHEMA_VERSION_PROPERTY, str(versions[t])), versions))
    return versions


def read_schema(store: TableStore, table: str) -> str | None:
    """The schema document the table points at, or None."""
    version = store.property(table, SCHEMA_VERSION_PROPERTY)
    if not version:
        return None
    return store.spark.read.text(f"{_schema_root(store)}/table={table}/version={version}").first()["value"]
