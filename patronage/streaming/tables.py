"""Replay-safe Parquet sinks for micro-batches.

Keyed tables are stored as a log of (key, values) with a folder for each batch; the current
table is the latest batch's row per key. A replayed batch replaces the folder it wrote
before, so the upsert is idempotent without a transactional table format. Every
``COMPACT_EVERY`` batches the current table is written as a snapshot, and readers start
from the newest one, so they never read the whole log. Whole-table results (refreshed
segments) are written as numbered versions, and readers take the newest complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.learning.artefacts import exists


#: Batches between two snapshots of a keyed table.
COMPACT_EVERY = 50


def append_batch(batch: DataFrame, path: str, batch_id: int, key: list[str]) -> None:
    """Log a batch that holds each changed ``key`` once. The snapshot due before it covers earlier batches only, so a replay is safe."""
    spark = batch.sparkSession
    if batch_id and batch_id % COMPACT_EVERY == 0:
        columns = [c for c in batch.columns if c not in key]
        write_version(current_rows(spark, path, key, columns, batch_id), f"{path}/snapshots", batch_id)
    batch.write.mode("overwrite").parquet(f"{path}/log/batch_id={batch_id}")


def _log_batches(spark: SparkSession, path: str) -> list[int]:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/log")
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in files.listStatus(folder)]
    return [int(n.split("=")[1]) for n in names if n.startswith("batch_id=")]


def current_rows(spark: SparkSession, path: str, key: list[str], columns: list[str], before: int | None = None) -> DataFrame:
    """The newest row per key, of all batches or of those ``before`` one (a partial aggregate, no window)."""
    start = max((v for v in _complete_versions(spark, f"{path}/snapshots") if before is None or v < before), default=0)
    batches = [i for i in _log_batches(spark, path) if i >= start and (before is None or i < before)]
    parts = []
    if batches:
        log = spark.read.option("basePath", f"{path}/log").parquet(*[f"{path}/log/batch_id={i}" for i in batches])
        parts.append(log.select(*key, *columns, F.col("batch_id").cast("long").alias("batch_id")))
    if start:
        snapshot = spark.read.parquet(_version_folder(f"{path}/snapshots", start))
        parts.append(snapshot.select(*key, *columns, F.lit(-1).cast("long").alias("batch_id")))
    latest = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col("batch_id")).alias("_row")
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return rows.groupBy(*key).agg(latest).select(*key, *[F.col(f"_row.{c}").alias(c) for c in columns])


def _version_folder(root: str, version: int) -> str:
    return f"{root}/version={version:012d}"


def _complete_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions under ``root`` that finished writing."""
    if not exists(spark, root):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    names = [s.getPath().getName() for s in found if s.getPath().getName().startswith("version=")]
    return [int(n.split("=")[1]) for n in names if exists(spark, f"{root}/{n}/_SUCCESS")]


def write_version(df: DataFrame, root: str, version: int) -> None:
    """Write a whole result as version ``version``; Spark's commit marks it complete with _SUCCESS."""
    df.write.mode("overwrite").parquet(_version_folder(root, version))


def read_latest_version(spark: SparkSession, root: str) -> DataFrame:
    """The newest version folder that finished writing."""
    versions = _complete_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no complete version under {root}")
    return spark.read.parquet(_version_folder(root, max(versions)))
