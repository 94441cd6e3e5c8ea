"""A layered Parquet warehouse with run-level publication.

Each run writes its tables under ``<root>/runs/<run_id>/<layer>/<table>``. Readers resolve
tables through the newest publication marker, a one-line file naming a run; markers are only
ever added, never rewritten. So a run that stops
partway or fails its checks never becomes visible, and the last good tables stay readable.
Delta Lake would give per-table atomic replace; with plain Parquet the run folder plus the
pointer gives the same guarantee for the set of tables a run publishes.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

POINTER = "_published"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file that must not exist yet: written to a temporary sibling,
    then renamed into place, so readers see either no file or the whole file."""
    fs, hpath = _hadoop_fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.tmp-{uuid.uuid4().hex[:8]}")
    stream = fs.create(tmp, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if fs.exists(hpath) or not fs.rename(tmp, hpath):
        fs.delete(tmp, False)
        raise FileExistsError(f"could not create {path}")


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def add_marker(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Record a new version in ``folder`` as its own file ``name``. Versions are never
    overwritten, so there is no moment without a readable latest version."""
    write_text_file(spark, f"{folder}/{name}", text)


def marker_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the markers in ``folder``, oldest first."""
    fs, hpath = _hadoop_fs(spark, folder)
    if not fs.exists(hpath):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(hpath)]
    return sorted(n for n in names if ".tmp-" not in n)


def latest_marker(spark: SparkSession, folder: str) -> str | None:
    """The text of the newest marker in ``folder`` (None when empty)."""
    names = marker_names(spark, folder)
    return read_text_file(spark, f"{folder}/{names[-1]}") if names else None


class Warehouse:
    """Tables by layer and name under one root folder on shared storage."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self._written: set[str] = set()

    def new_run_id(self) -> str:
        return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]

    def table_path(self, run_id: str, layer: str, name: str) -> str:
        return f"{self.root}/runs/{run_id}/{layer}/{name}"

    def write(self, df: DataFrame, run_id: str, layer: str, name: str,
              partition_by: tuple[str, ...] = ()) -> str:
        """Write one table of a run; overwrites only that run's copy. Keys are long random texts, which
        Zstandard stores in about half the space that Parquet's default needs."""
        path = self.table_path(run_id, layer, name)
        self._written.add(run_id)
        writer = df.write.mode("overwrite").format(self.fmt)
        if self.fmt == "parquet":
            writer = writer.option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        return path

    def is_complete(self, run_id: str, layer: str, name: str) -> bool:
        """True once the table's write committed (the committer's success marker exists)."""
        return path_exists(self.spark, f"{self.table_path(run_id, layer, name)}/_SUCCESS")

    def read_run(self, run_id: str, layer: str, name: str) -> DataFrame:
        return self.spark.read.format(self.fmt).load(self.table_path(run_id, layer, name))

    def publish(self, run_id: str) -> None:
        """Make ``run_id`` the run that readers see: a new marker, newest wins."""
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        add_marker(self.spark, f"{self.root}/{POINTER}", f"{stamp}-{uuid.uuid4().hex[:8]}",
                   run_id)

    def published_run(self) -> str | None:
        return latest_marker(self.spark, f"{self.root}/{POINTER}")

    def drop_superseded(self) -> list[str]:
        """Delete all runs but the published one that this object wrote itself.

        Returns the ids of other superseded runs, written by earlier jobs: those are left for whoever keeps
        the warehouse to delete.
        """
        current = self.published_run()
        fs, runs = _hadoop_fs(self.spark, f"{self.root}/runs")
        found = {status.getPath().getName(): status.getPath() for status in fs.listStatus(runs)}
        for run_id in self._written & set(found) - {current}:
            fs.delete(found.pop(run_id), True)
            self._written.discard(run_id)
        return sorted(set(found) - {current})

    def started(self, run_id: str) -> dt.datetime:
        """When a run first asked for its time, to the second and with its time zone; a resumed run
        gets the same time again."""
        path = f"{self.root}/started/{run_id}"
        if not path_exists(self.spark, path):
            write_text_file(self.spark, path,
                            dt.datetime.now(dt.timezone.utc).replace(microsecond=0).isoformat())
        return dt.datetime.fromisoformat(read_text_file(self.spark, path))

    def run_holding(self, layer: str, name: str) -> str:
        """The newest published run that wrote this table: a run that replaces some tables leaves the
        others as they were."""
        folder = f"{self.root}/{POINTER}"
        for marker in reversed(marker_names(self.spark, folder)):
            run_id = read_text_file(self.spark, f"{folder}/{marker}")
            if self.is_complete(run_id, layer, name):
                return run_id
        raise FileNotFoundError(f"no published {layer}.{name} under {self.root}")

    def read(self, layer: str, name: str, columns: list[str] | None = None,
             limit: int | None = None) -> DataFrame:
        """A published table; optional projection and preview limit."""
        df = self.read_run(self.run_holding(layer, name), layer, name)
        if columns:
            df = df.select(*columns)
        if limit is not None:
            df = df.limit(limit)
        return df
