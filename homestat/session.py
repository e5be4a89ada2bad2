"""Spark session and shared work-folder helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "homestat", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Get or create a session with the settings the jobs assume (AQE on, UTC)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Uses the checkpoint folder the cluster configured (``spark.checkpoint.dir``
    or ``SparkContext.setCheckpointDir``). Only a local-mode session without
    one gets a fresh folder of its own; on a cluster a missing setting is an
    error, since a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="homestat-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one job run, inside the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/homestat-{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the file system that the path names."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path is a single file, asked of the file system that it names."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(hadoop_path).isFile()


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Put the marker into ``folder`` that says that everything in it has been written."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    marker.getFileSystem(spark._jsc.hadoopConfiguration()).create(marker).close()


def subfolders(spark: SparkSession, folder: str, finished: bool = True) -> list[str]:
    """Names of the folders in ``folder``: those with the marker of finished ones, or all."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []
    return sorted(n for n in names if not finished or path_exists(spark, f"{folder}/{n}/_SUCCESS"))


_written: list[str] = []
_tables: list[str] = []


def materialize(df: DataFrame, name: str, dealt_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet to a new folder in the shared work area and read it back.

    Used where a plan would otherwise recompute an expensive subtree (scan,
    clean, de-duplicate) once per branch. The written table also cuts the
    lineage, so a lost executor does not replay the upstream shuffles, and
    later branches read only the columns they need.

    ``dealt_by`` names the columns by which ``df`` is already partitioned. The
    table is then stored in buckets by them, so joins and windows over these
    columns do not shuffle its rows again.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    writer = df.write.mode("error").option("compression", "zstd")
    _written.append(path)
    if not dealt_by:
        writer.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    table = path.rsplit("/", 1)[1].replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer.format("parquet").bucketBy(buckets, *dealt_by).option("path", path).saveAsTable(table)
    _tables.append(table)
    return spark.table(table)


def drop_written_tables(spark: SparkSession) -> None:
    """Remove the tables that this process has materialized, once no result reads them any more."""
    while _tables:
        spark.sql(f"DROP TABLE IF EXISTS {_tables.pop()}")
    while _written:
        path = spark._jvm.org.apache.hadoop.fs.Path(_written.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
