"""A stored per-customer measure table refreshed by merging new lines, not by recomputing history.

Customers lie in buckets by a hash of their id. Each merge aggregates only the increment's
lines per customer and rewrites only the buckets that hold one of them: the stored rows are
joined (earliest first time, latest last time, counts and revenue added) and written to the
folder of a new version. The version's completion marker says which folder holds each bucket
and which increments the table contains. A version counts only once that marker is written,
and an increment id already in the current version is skipped, so rerunning a merge - or
retrying one that failed half-way - leaves the table unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.learning.artefacts import exists, load_json, save_json
from patronage.functions.dates import ntz_literal
from patronage.operators.lines import kept_lines
from patronage.plans.duckdb_sql import KEPT_LINES_CTE
from patronage.session import new_work_dir, staged
from patronage.sources import read_table

STORED = "customer_id long, first_invoice_ts timestamp_ntz, last_invoice_ts timestamp_ntz, frequency long, revenue double"


def increment_measures(lines: DataFrame) -> DataFrame:
    return kept_lines(lines).groupBy("customer_id").agg(
        F.min("invoice_ts").alias("first_invoice_ts"),
        F.max("invoice_ts").alias("last_invoice_ts"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("revenue").alias("revenue"),
    )


class MeasureStore:
    """The table under ``root``. ``buckets`` counts only for a new store; an existing one keeps its own number."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets

    def _versions(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(p):
            return []
        out = []
        for s in fs.listStatus(p):
            name = s.getPath().getName()
            if name.startswith("version=") and exists(self.spark, f"{self.root}/{name}/complete"):
                out.append(int(name.split("=")[1]))
        return sorted(out)

    def current(self) -> tuple[int, dict]:
        """Newest complete version and its marker: ``increments``, ``buckets``, and ``held``, the version that wrote each bucket."""
        versions = self._versions()
        if not versions:
            return 0, {"increments": [], "buckets": self.buckets, "held": {}}
        return versions[-1], load_json(self.spark, f"{self.root}/version={versions[-1]:08d}/complete")

    def _read(self, held: dict[str, int]) -> DataFrame:
        paths = [f"{self.root}/version={version:08d}/data/bucket={bucket}" for bucket, version in held.items()]
        return self.spark.read.schema(STORED).parquet(*paths) if paths else self.spark.createDataFrame([], STORED)

    def merge(self, lines: DataFrame, increment_id: str) -> bool:
        """Merge an increment of raw lines; False when this increment id was merged before."""
        version, state = self.current()
        if increment_id in state["increments"]:
            return False
        bucket = F.pmod(F.xxhash64("customer_id"), F.lit(state["buckets"])).cast("int")
        new = staged(increment_measures(lines).withColumn("bucket", bucket))
        touched = [str(r[0]) for r in new.select("bucket").distinct().collect()]  # as many as there are buckets at most
        old = self._read({b: v for b, v in state["held"].items() if b in touched})
        merged = old.unionByName(new.drop("bucket")).groupBy("customer_id").agg(
            F.min("first_invoice_ts").alias("first_invoice_ts"),
            F.max("last_invoice_ts").alias("last_invoice_ts"),
            F.sum("frequency").alias("frequency"),
            F.sum("revenue").alias("revenue"),
        )
        folder = f"{self.root}/version={version + 1:08d}"
        merged.withColumn("bucket", bucket).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{folder}/data")
        held = state["held"] | {b: version + 1 for b in touched}
        save_json(self.spark, {"increments": state["increments"] + [increment_id], "buckets": state["buckets"], "held": held}, f"{folder}/complete")
        return True

    def table(self) -> DataFrame:
        version, state = self.current()
        if not version:
            raise FileNotFoundError(f"no complete version under {self.root}")
        return self._read(state["held"])


def customer_measures_upsert(
    spark: SparkSession, source_dir: str, split_at=dt.datetime(2011, 9, 1), store_dir: str | None = None
) -> DataFrame:
    """Build the store from lines that arrived before ``split_at``, merge the later ones (twice, to
    show the rerun is a no-op) and return the stored table."""
    lines = read_table(spark, source_dir, "invoice_lines")
    at = ntz_literal(split_at)
    store = MeasureStore(spark, store_dir or new_work_dir(spark, "customer_measures"))
    store.merge(lines.where(F.col("ingest_ts") < at), f"ingest_ts<{split_at.isoformat()}")
    later = lines.where(F.col("ingest_ts") >= at)
    store.merge(later, f"ingest_ts>={split_at.isoformat()}")
    store.merge(later, f"ingest_ts>={split_at.isoformat()}")
    return store.table()


# DuckDB statement of the same measures computed over every kept line at once, used by the tests.
CUSTOMER_MEASURES_SQL = f"""WITH {KEPT_LINES_CTE}
SELECT customer_id, min(invoice_ts) AS first_invoice_ts, max(invoice_ts) AS last_invoice_ts,
       CAST(count(*) AS BIGINT) AS frequency, CAST(sum(revenue) AS DOUBLE) AS revenue
FROM kept GROUP BY customer_id"""
