"""Named tables in a shared folder, each replaced whole.

A write goes to a new folder under the table's name, and counts only once Spark has marked
it complete; readers take the newest complete one. A job that stops halfway therefore
leaves the table as it was, and a later session finds it under the same name.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

STORAGE_CONF = "tallyback.storage.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The folder for stored tables: ``tallyback.storage.dir``, else one in ``spark.checkpoint.dir``.

    Only a local session may leave both unset. It then gets a temporary folder, which it
    keeps for as long as it runs.
    """
    explicit = spark.conf.get(STORAGE_CONF, None)
    if explicit:
        return explicit
    checkpoint = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF)
    if checkpoint:
        return f"{checkpoint.rstrip('/')}/tallyback"
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError(f"set {STORAGE_CONF} or {CHECKPOINT_CONF} to a folder shared by the cluster")
    spark.conf.set(STORAGE_CONF, tempfile.mkdtemp(prefix="tallyback-"))
    return spark.conf.get(STORAGE_CONF)


class Store:
    """The stored tables that belong to one folder of inputs."""

    def __init__(self, spark: SparkSession, root: str):
        where = root.rstrip("/") if "://" in root else os.path.abspath(root)
        tag = hashlib.sha256(where.encode()).hexdigest()[:12]
        self.spark = spark
        self.base = f"{shared_dir(spark)}/{os.path.basename(where) or 'data'}-{tag}"

    def path(self, name: str) -> str:
        return f"{self.base}/{name}"

    def listed(self, path: str) -> list[str]:
        """Names in a folder of any file system that Spark can use; none if it doesn't exist."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        fs = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []

    def versions(self, name: str) -> list[str]:
        """Complete versions of a table, oldest first. All but the last are out of use."""
        found = [f"{self.path(name)}/{v}" for v in self.listed(self.path(name)) if v.startswith("version-")]
        return [v for v in found if "_SUCCESS" in self.listed(v)]

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Replace table ``name`` with ``df``, which may read it, and return the stored rows."""
        numbers = [int(v.split("-")[1]) for v in self.listed(self.path(name)) if v.startswith("version-")]
        folder = f"{self.path(name)}/version-{max(numbers, default=0) + 1:08d}-{uuid.uuid4().hex[:8]}"
        df.write.option("compression", "zstd").parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def load(self, name: str) -> DataFrame:
        """The table as last saved."""
        versions = self.versions(name)
        if not versions:
            raise LookupError(f"no table {name!r} is stored under {self.base}")
        return self.spark.read.parquet(versions[-1])

    def has(self, name: str) -> bool:
        return bool(self.versions(name))


def new_folder(spark: SparkSession) -> str:
    """A path in the shared folder that nothing else uses."""
    return f"{shared_dir(spark)}/scratch/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """The rows of ``df`` written once and read again, so that later work starts from them."""
    folder = new_folder(df.sparkSession)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
