"""Result sinks: folders that are replaced whole, once the new content is complete."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def export_by_segment(df: DataFrame, target: str, segment: str = "segment") -> str:
    """Write header CSV (UTF-8) with one subfolder per segment value as the new ``target`` folder.

    The files are written beside it and take its place by a rename, so no reader meets a mix
    of two runs. A folder that stood there before is kept as ``<target>.replaced-<id>``,
    or put back if the new one cannot take its place.
    """
    spark, target, run = df.sparkSession, target.rstrip("/"), uuid.uuid4().hex[:8]
    new, old = f"{target}.new-{run}", f"{target}.replaced-{run}"
    df.write.option("header", True).option("encoding", "UTF-8").partitionBy(segment).csv(new)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(target).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(path(target)) and not files.rename(path(target), path(old)):
        raise OSError(f"{target} could not be moved aside")
    if not files.rename(path(new), path(target)):
        if files.exists(path(old)):
            files.rename(path(old), path(target))
        raise OSError(f"{new} could not take the place of {target}")
    return target


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Write a result table (Parquet by default, or CSV with a header); never over an existing path."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)
