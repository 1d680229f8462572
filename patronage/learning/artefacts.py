"""Saving small fitted state (cuts, vocabularies, names) beside MLlib models.

State is written through Spark as a one-line text dataset, so it lands on the same
shared file system as the model itself (HDFS, object store or a local path in tests).
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import SparkSession


def save_json(spark: SparkSession, obj, path: str) -> None:
    spark.createDataFrame([(json.dumps(obj),)], "value string").coalesce(1).write.mode("overwrite").text(path)


def load_json(spark: SparkSession, path: str):
    return json.loads(spark.read.text(path).first()["value"])


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (checked through Hadoop, not the local disk)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def new_version(folder: str) -> str:
    """Path for the next version of a model under ``folder``; later ones sort behind earlier ones."""
    return f"{folder}/version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, version: str) -> None:
    """Mark a version as complete, once all its parts are written; readers ignore it until then."""
    save_json(spark, {"complete": True}, f"{version}/complete")


def newest_version(spark: SparkSession, folder: str) -> str | None:
    """The latest complete version under ``folder``, or None."""
    if not exists(spark, folder):
        return None
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    names = sorted((s.getPath().getName() for s in found), reverse=True)
    return next((f"{folder}/{n}" for n in names if exists(spark, f"{folder}/{n}/complete/_SUCCESS")), None)
