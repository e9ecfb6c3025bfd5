"""Session helpers: the shared scratch folder and file-system calls through Hadoop's FileSystem.

Intermediate tables and ledgers built by report jobs live under the folder the cluster names in
`spark.checkpoint.dir`. Only a local session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; set to a new local folder only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="tradebook-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table under the shared checkpoint folder and read it back.

    Cuts the lineage, so that a lost executor costs a re-read and not a recomputation, and fixes
    row ids that depend on the partitioning. The result stays lazy, so the files are left for the
    cluster's own clean-up of that folder.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder, oldest first; none if it does not exist."""
    fs, p = _fs(spark, path)
    entries = fs.listStatus(p) if fs.exists(p) else []
    return [e.getPath().getName() for e in sorted(entries, key=lambda e: e.getModificationTime())]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
