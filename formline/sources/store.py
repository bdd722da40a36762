"""Versioned table snapshots in the cluster's shared checkpoint folder.

Jobs publish their outputs (match table, quarantine, feature table, models)
as immutable snapshots ``<root>/<table>/<version>/``.  Publishing a new
snapshot replaces the previous one for readers, who always read the newest
complete snapshot; nothing is overwritten in place or deleted, so a job that
stops half-way leaves the previous snapshot current, and a re-run simply
publishes again.

The root lives under ``spark.checkpoint.dir``, the folder the cluster shares
between the driver and all executors.  Nothing is written to machine-local
temporary folders.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``)."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    folder = folder or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return folder.rstrip("/")


def new_version_id() -> str:
    """Time-ordered, collision-free version name."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class _FileSystem:
    """Thin access to the Hadoop file system the session writes through."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs_path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    def child_dirs(self, path: str) -> list[str]:
        fs, p = self._fs_path(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


class TableStore:
    """Snapshots of named tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _FileSystem(spark)

    @classmethod
    def for_job(cls, spark: SparkSession, job: str, run: str | None = None) -> "TableStore":
        """Store of one job under the shared folder; a fresh run folder unless ``run`` is given."""
        run = run or new_version_id()
        return cls(spark, f"{shared_folder(spark)}/formline/{job}/{run}")

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[str]:
        """Complete snapshots of ``name``, oldest first."""
        base = self.table_dir(name)
        return [v for v in self._fs.child_dirs(base) if self._fs.exists(f"{base}/{v}/{SUCCESS_MARKER}")]

    def current_path(self, name: str) -> str | None:
        vs = self.versions(name)
        return f"{self.table_dir(name)}/{vs[-1]}" if vs else None

    def publish(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> str:
        """Write ``df`` as the newest snapshot of ``name`` and return its path."""
        path = f"{self.table_dir(name)}/{new_version_id()}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def partition_values(self, path: str) -> list[str]:
        """Values of the column by which the snapshot at ``path`` was partitioned, as its folders name them."""
        return [name.split("=", 1)[1] for name in self._fs.child_dirs(path) if "=" in name]

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"no snapshot of table {name!r} under {self.root}")
        return self.spark.read.parquet(path)

    def publish_and_read(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Publish, then return the stored copy: later steps start from storage, not lineage."""
        path = self.publish(df, name, partition_by)
        return self.spark.read.parquet(path)

    def new_path(self, name: str) -> str:
        """A fresh snapshot path for writers other than Parquet (models, CSV)."""
        return f"{self.table_dir(name)}/{new_version_id()}"
