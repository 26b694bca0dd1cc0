"""Stored tables: a read-only folder of Parquet tables, and a writable database of entity tables.

:class:`ParquetFolder` reads ``<folder>/<name>.parquet``, the state earlier loads left behind.

:class:`TableStore` is the database a load run writes: one Parquet table per entity plus the side tables
and the ledger, registered in the session catalog at ``<location>/<name>``. Every column is a nullable
string declared ``DEFAULT ''``, so rows written before a column was added read empty text in it while
explicit NULLs stay NULL, and old files are never rewritten. Rows are inserted by column name, never by
position. Each table's column list is also published as a versioned record schema document (see
:mod:`feedloom.operators.schema`), so a new session can attach the tables again.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Codec of the files written here. Message texts take a third less room than with Spark's default, in no more time.
COMPRESSION = "zstd"

_MISSING = ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND")


def _is_missing(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    code = cond() if cond else None
    return code in _MISSING or (code is None and "not exist" in str(err).lower())


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class ParquetFolder:
    """Tables stored as ``<folder>/<name>.parquet``; read-only."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._cache: dict[str, DataFrame | None] = {}

    def read_or_none(self, name: str) -> DataFrame | None:
        if name not in self._cache:
            try:
                df = self.spark.read.parquet(f"{self.folder}/{name}.parquet")
                df.schema  # resolves the path: a missing table raises here
                self._cache[name] = df
            except AnalysisException as err:
                if not _is_missing(err):
                    raise
                self._cache[name] = None
        return self._cache[name]

    def exists(self, name: str) -> bool:
        return self.read_or_none(name) is not None

    def read(self, name: str) -> DataFrame:
        df = self.read_or_none(name)
        if df is None:
            raise FileNotFoundError(f"table {name} not found in {self.folder}")
        return df

    def columns(self, name: str) -> list[str]:
        return list(self.read(name).columns)

    def tables(self) -> list[str]:
        """Names of the ``<name>.parquet`` tables in the folder."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.folder)
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            return []
        names = []
        for status in fs.listStatus(path):
            leaf = status.getPath().getName()
            if leaf.endswith(".parquet"):
                names.append(leaf[: -len(".parquet")])
        return sorted(names)


def entity_tables(store) -> list[str]:
    """Stored tables that hold loaded messages: they carry fingerprints and are not side tables."""
    from feedloom.config import BAD_RECORDS, DUPLICATE_RECORDS, LEDGER

    from concurrent.futures import ThreadPoolExecutor

    names = [n for n in store.tables() if n not in (BAD_RECORDS, DUPLICATE_RECORDS, LEDGER)]
    wanted = {"sha_key", "sha_key2", "process__id", "entitylogicalname"}
    with ThreadPoolExecutor(max_workers=8) as pool:
        columns = list(pool.map(store.columns, names))
    return [n for n, cols in zip(names, columns) if wanted <= set(cols)]


def small_frame(spark: SparkSession, rows, schema: str) -> DataFrame:
    """A DataFrame of a few driver-side rows (names, counts), built from literals inside the JVM.

    ``schema`` is a DDL string such as ``"a string, n bigint"``. Unlike ``createDataFrame`` on a list,
    this starts no Python worker; use it only for small metadata, never for data.
    """
    fields = [f.strip().split(" ", 1) for f in schema.split(",")]
    rows = list(rows)
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(t).alias(n) for n, t in fields])
    structs = [F.struct(*[F.lit(v).cast(t).alias(n) for v, (n, t) in zip(row, fields)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


class TableStore:
    """A writable database of all-text tables in the session catalog, located under ``location``."""

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.database = database or "feedloom_" + uuid.uuid5(uuid.NAMESPACE_URL, self.location).hex[:12]
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote(self.database)} LOCATION '{self.location}/_database'"
        )

    def staging(self, name: str) -> str:
        """Qualified name of a run's staging table, kept apart from the stored tables."""
        db = self.database + "_staging"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(db)} LOCATION '{self.location}/_runs/_database'")
        return f"{quote(db)}.{quote(name)}"

    def in_session(self, spark: SparkSession) -> "TableStore":
        """The same store seen through another session, such as a streaming micro-batch's."""
        return TableStore(spark, self.location, self.database)

    def qualified(self, name: str) -> str:
        return f"{quote(self.database)}.{quote(name)}"

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(name, self.database)

    def read_or_none(self, name: str) -> DataFrame | None:
        return self.spark.table(self.qualified(name)) if self.exists(name) else None

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def columns(self, name: str) -> list[str]:
        return list(self.read(name).columns)

    def tables(self) -> list[str]:
        return sorted(t.name for t in self.spark.catalog.listTables(self.database) if not t.isTemporary)

    def create(self, name: str, columns: Sequence[str]) -> None:
        """Create the table at ``<location>/<name>`` if absent; every column a string defaulting to ''."""
        cols = ", ".join(f"{quote(c)} STRING DEFAULT ''" for c in columns)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({cols}) USING parquet OPTIONS (compression '{COMPRESSION}') "
            f"LOCATION '{self.path(name)}'"
        )

    def add_columns(self, name: str, columns: Sequence[str]) -> None:
        """Widen the table; old rows read '' in the new columns and no file is rewritten."""
        if not columns:
            return
        cols = ", ".join(f"{quote(c)} STRING DEFAULT ''" for c in columns)
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} ADD COLUMNS ({cols})")

    def append(self, name: str, rows: DataFrame) -> None:
        """Insert rows matched to the table's columns by name."""
        view = "feedloom_rows_" + uuid.uuid4().hex[:12]
        session = rows.sparkSession
        rows.createOrReplaceTempView(view)
        try:
            session.sql(f"INSERT INTO {self.qualified(name)} BY NAME SELECT * FROM {quote(view)}")
        finally:
            session.catalog.dropTempView(view)
        if session is not self.spark:
            self.spark.catalog.refreshTable(self.qualified(name))

    def replace(self, name: str, rows: DataFrame) -> None:
        """Give the table these rows, all its columns by name, in place of those it holds.

        The rows are written to a new folder and the catalog then points the table there, in one step: a stop before it
        leaves the table as it was, and the rows may be read from the table itself. The former files stay where they are,
        for readers still at work.
        """
        path = f"{self.location}/_versions/{name}/{uuid.uuid4().hex}"
        rows.select(*[quote(c) for c in self.columns(name)]).write.option("compression", COMPRESSION).parquet(path)
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{path}'")
        self.spark.catalog.refreshTable(self.qualified(name))

    def set_property(self, name: str, key: str, value: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET TBLPROPERTIES ('{key}' = '{value}')")

    def unset_property(self, name: str, key: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} UNSET TBLPROPERTIES IF EXISTS ('{key}')")

    def property(self, name: str, key: str) -> str | None:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()
        for r in rows:
            if r["key"] == key:
                return r["value"]
        return None

    def copy_from(self, source: ParquetFolder, names: Iterable[str], rows: bool = True, threads: int = 8) -> None:
        """Create tables with the columns of those in a Parquet folder, and copy their rows unless told not to."""
        from concurrent.futures import ThreadPoolExecutor

        def copy(name: str) -> None:
            df = source.read_or_none(name)
            if df is None or self.exists(name):
                return
            self.create(name, df.columns)
            if rows:
                self.append(name, df.select([F.col(c).cast("string").alias(c) for c in df.columns]))

        names = list(dict.fromkeys(names))
        with ThreadPoolExecutor(max_workers=max(1, min(threads, len(names) or 1))) as pool:
            for f in [pool.submit(copy, n) for n in names]:
                f.result()


def scratch_location(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one job's database under the shared checkpoint folder of the cluster.

    The checkpoint folder comes from the session (``spark.checkpoint.dir``); a session without one gets
    a local temporary folder, which only a local-mode session may use.
    """
    base = checkpoint_root(spark)
    safe = re.sub(r"[^A-Za-z0-9_-]", "_", purpose)
    return f"{base.rstrip('/')}/feedloom/{safe}-{uuid.uuid4().hex[:12]}"


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """The session with another value of one setting for the jobs that run inside the block."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def written_once(df: DataFrame, purpose: str) -> DataFrame:
    """The frame written as Parquet to a new folder under the checkpoint folder, and read back from there.

    What reads it then neither computes it again nor depends on the executors that did, and takes only the columns it needs.
    """
    path = scratch_location(df.sparkSession, purpose)
    df.write.option("compression", COMPRESSION).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a local temporary folder only in local mode."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    import tempfile

    folder = tempfile.mkdtemp(prefix="feedloom-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
