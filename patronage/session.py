"""Session helpers: building a session for jobs and finding the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "patronage", master: str | None = None) -> SparkSession:
    """A session tuned for the library's plans; cluster settings still come from spark-submit."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Stream checkpoints, staged tables and lineage cuts live here so that any executor
    (and a restarted driver) can reach them. The setting is read from the session; a
    job never falls back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared work root for one run of ``job``."""
    path = f"{work_root(spark)}/patronage/{job}/{uuid.uuid4().hex}"
    _made.add(path)
    return path


_made: set[str] = set()


def drop_work_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``new_work_dir`` named in this process; any other path is an error."""
    _made.remove(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def staged(df: DataFrame) -> DataFrame:
    """``df`` computed once, written under the work root and read back.

    Unlike a cached table it is never matched to a later read of the same files, so a job
    always sees what its tables hold now; and a lost executor costs no recomputation.
    """
    path = new_work_dir(df.sparkSession, "staged")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
