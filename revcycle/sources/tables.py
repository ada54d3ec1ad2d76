"""Where jobs write, and how tables are versioned on plain Parquet.

Without a table format, overwriting a Parquet path that a plan also reads
destroys the data. Every table is therefore a folder of numbered versions
``v=N``; a version counts once its ``_SUCCESS`` marker exists, and readers take
the newest counted one. A failed write leaves the previous version readable,
and a rerun rewrites the unfinished version.

* ``SnapshotTable``: each version is a full copy (full-refresh tables).
* ``HistoryTable``: each version holds the current rows after one load under
  ``_part=current`` and ``_part=opened``, and only the rows that load closed under
  ``_part=closed``. Reading takes all closed parts up to the newest version
  plus its current part, so closed history is written once and never again.

The lake lives under the shared folder the cluster names in
``spark.checkpoint.dir`` unless ``revcycle.lake.root`` points elsewhere.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LAKE_ROOT_CONF = "revcycle.lake.root"


def lake_root(spark: SparkSession) -> str:
    """The shared folder jobs write to, read from the session."""
    for key in (LAKE_ROOT_CONF, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    value = spark.sparkContext.getCheckpointDir()
    if value:
        return value.rstrip("/")
    raise ValueError("set spark.checkpoint.dir (or revcycle.lake.root) to a folder all executors share")


def written(rows: DataFrame, name: str) -> DataFrame:
    """The rows written to a new folder under the shared root and read back:
    later steps neither compute them again nor lose them with an executor."""
    path = f"{lake_root(rows.sparkSession)}/revcycle/{name}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


class Lake:
    """The bronze, silver and gold tables of one deployment, under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "run") -> "Lake":
        """A new, empty lake under the shared root (one per job run)."""
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        return cls(spark, f"{lake_root(spark)}/revcycle/{name}-{stamp}-{uuid.uuid4().hex[:8]}")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def snapshot(self, layer: str, name: str) -> "SnapshotTable":
        return SnapshotTable(self.spark, self.path(layer, name))

    def history(self, layer: str, name: str, current_col: str = "is_current") -> "HistoryTable":
        return HistoryTable(self.spark, self.path(layer, name), current_col)


class _Versioned:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _version_dir(self, n: int) -> str:
        return f"{self.path}/v={n}"

    def versions(self) -> list[int]:
        """Committed versions, oldest first."""
        out = []
        for d in list_dirs(self.spark, self.path):
            if d.startswith("v=") and d[2:].isdigit():
                n = int(d[2:])
                if path_exists(self.spark, f"{self._version_dir(n)}/_SUCCESS"):
                    out.append(n)
        return sorted(out)

    def latest(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def _next(self) -> int:
        return (self.latest() or 0) + 1

    def exists(self) -> bool:
        return self.latest() is not None


class SnapshotTable(_Versioned):
    """A table replaced as a whole on each write; old versions stay readable."""

    def write(self, df: DataFrame) -> int:
        n = self._next()
        df.write.mode("overwrite").parquet(self._version_dir(n))
        return n

    def write_version(self, df: DataFrame, n: int) -> int:
        """Write a given version number, replacing an unfinished or earlier
        attempt at it (for idempotent reruns of the same batch)."""
        df.write.mode("overwrite").parquet(self._version_dir(n))
        return n

    def latest_at_most(self, n: int) -> int | None:
        v = [x for x in self.versions() if x <= n]
        return v[-1] if v else None

    def read(self, version: int | None = None) -> DataFrame:
        n = version if version is not None else self.latest()
        if n is None:
            raise FileNotFoundError(f"no committed version of {self.path}")
        return self.spark.read.parquet(self._version_dir(n))

    def version_path(self) -> str:
        """Folder of the newest version."""
        n = self.latest()
        if n is None:
            raise FileNotFoundError(f"no committed version of {self.path}")
        return self._version_dir(n)

    def read_or_empty(self, schema: StructType) -> DataFrame:
        if self.exists():
            return self.read()
        return self.spark.createDataFrame([], schema)


def publish_table(spark: SparkSession, name: str, table: SnapshotTable) -> None:
    """Let the catalog table ``name`` hold the newest version of ``table``.

    The catalog table only points to the version's folder, so readers change
    from one version to the next at once and no data is copied or deleted."""
    path = table.version_path()
    if spark.catalog.tableExists(name) and not spark.catalog.getTable(name).isTemporary:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=path, source="parquet")


class HistoryTable(_Versioned):
    """Type 2 history: per load, a full copy of the current rows plus the rows
    that load closed. Closed rows are written once. The current rows that a load
    added lie apart from the older ones, so its changes can be read alone."""

    def __init__(self, spark: SparkSession, path: str, current_col: str = "is_current"):
        super().__init__(spark, path)
        self.current_col = current_col

    def commit(self, rows: DataFrame, opened_col: str | None = None) -> int:
        """Write the result of merging a batch into the current rows: current
        rows replace the previous current set, closed rows are appended.
        ``opened_col`` marks the rows that the batch added; it is not stored."""
        n = self._next()
        opened = F.col(opened_col) if opened_col else F.lit(False)
        part = F.when(~F.col(self.current_col), "closed").when(opened, "opened").otherwise("current")
        rows = rows.withColumn("_part", part).drop(opened_col or "")
        rows.write.mode("overwrite").partitionBy("_part").parquet(self._version_dir(n))
        return n

    def _parts(self, version: int, *names: str) -> list[str]:
        paths = [f"{self._version_dir(version)}/_part={name}" for name in names]
        return [p for p in paths if path_exists(self.spark, p)]

    def changes(self, after: int = 0) -> DataFrame:
        """What the loads after version ``after`` changed: rows they added with
        ``change`` 1, rows they closed with -1, each as it was while current. The
        sum of ``change`` over equal rows is the difference between the two
        versions. Reads no other rows."""
        later = [v for v in self.versions() if v > after]
        found = self.read().filter(F.lit(False)).withColumn("change", F.lit(0))
        for name, change in (("opened", 1), ("closed", -1)):
            paths = [p for v in later for p in self._parts(v, name)]
            if paths:
                found = found.unionByName(self.spark.read.parquet(*paths).withColumn("change", F.lit(change)))
        return found.withColumn(self.current_col, F.lit(True))

    def _read(self, version: int | None, parts: str) -> DataFrame | None:
        n = version if version is not None else self.latest()
        if n is None:
            return None
        paths = []
        if parts in ("all", "current"):
            paths += self._parts(n, "current", "opened")
        if parts in ("all", "closed"):
            paths += [p for v in self.versions() if v <= n for p in self._parts(v, "closed")]
        if not paths:
            return None
        return self.spark.read.parquet(*paths)

    def read(self, schema: StructType | None = None, version: int | None = None) -> DataFrame:
        """All history rows (closed and current) as of a version; without a
        ``schema`` the table must hold a version."""
        df = self._read(version, "all")
        if df is None and schema is None:
            raise FileNotFoundError(f"no committed version of {self.path}")
        if schema is None:
            return df
        return df.select(*schema.names) if df is not None else self.spark.createDataFrame([], schema)

    def current(self, schema: StructType, version: int | None = None) -> DataFrame:
        df = self._read(version, "current")
        return df.select(*schema.names) if df is not None else self.spark.createDataFrame([], schema)
