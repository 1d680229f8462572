"""Streaming jobs over invoice lines landing as files in arrival order.

* ``land_invoice_lines``: typed, de-duplicated clean lines plus a quarantine.
* ``stream_customer_measures``: first/last purchase, line count and revenue per customer.
* ``stream_daily_country_revenue``: lines, invoices and revenue per invoice day and country.
* ``stream_rfm_segments``: the RFM segmentation, re-clustered on every refresh.

Late lines need no watermark: state is keyed by customer or by invoice, so a line
that arrives weeks late simply updates its own key. The dedup of landed lines uses
the clean table itself as its index, pruned to the ingest dates in the batch.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from patronage.learning.artefacts import exists
from patronage.operators.lines import typed_lines
from patronage.operators.measures import customer_measures
from patronage.plans.segmentation import RFM_COLUMNS, fit_rfm_clusters, score_rfm
from patronage.sources.tables import INVOICE_LINES_SCHEMA
from patronage.streaming.tables import append_batch, current_rows, read_latest_version, write_version

CLEAN_COLUMNS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
    "ingest_ts",
]
INVOICE_KEY = ["invoice_day", "country", "invoice_no"]
MEASURE_COLUMNS = ["first_invoice_ts", "last_invoice_ts", "frequency", "revenue"]


def invoice_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Invoice line files in a landing folder, read as a stream with the declared schema."""
    return (
        spark.readStream.schema(INVOICE_LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def _typed(stream: DataFrame) -> DataFrame:
    return typed_lines(stream)


def _kept(stream: DataFrame) -> DataFrame:
    return _typed(stream).where(F.col("customer_id").isNotNull() & F.col("invoice_ts").isNotNull())


def run_until_drained(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _new_rows(batch: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Distinct batch rows not yet in ``table`` (null-safe on every column).

    The table is partitioned by ingest date and a repeat shares its original's ingest
    time, so only the partitions of dates present in the batch are scanned.
    """
    fresh = batch.select(*columns).dropDuplicates()
    spark = batch.sparkSession
    if not exists(spark, table):
        return fresh
    # One date per day the micro-batch spans: a handful, used to prune the table's partitions.
    dates = [r[0] for r in fresh.select(F.to_date("ingest_ts")).distinct().collect()]
    # An explicit schema: a batch that wrote no rows leaves a folder without data files.
    schema = T.StructType(fresh.schema.fields + [T.StructField("ingest_date", T.DateType())])
    old = spark.read.schema(schema).parquet(table).where(F.col("ingest_date").isin(dates)).select(*columns)
    cond = [fresh[c].eqNullSafe(old[c]) for c in columns]
    return fresh.join(old, cond, "left_anti")


def land_invoice_lines(
    stream: DataFrame, clean_dir: str, quarantine_dir: str, checkpoint: str
) -> StreamingQuery:
    """Append new distinct usable lines to ``clean_dir``; lines lacking customer or time go to quarantine."""
    quarantine_cols = [c for c in INVOICE_LINES_SCHEMA.fieldNames()] + ["reason"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        typed = _typed(batch).persist(StorageLevel.MEMORY_AND_DISK)
        good = typed.where(F.col("customer_id").isNotNull() & F.col("invoice_ts").isNotNull())
        bad = typed.where(F.col("customer_id").isNull() | F.col("invoice_ts").isNull()).withColumn(
            "reason",
            F.when(F.col("invoice_ts").isNull(), F.lit("no_date")).otherwise(F.lit("no_customer")),
        )
        _new_rows(good, clean_dir, CLEAN_COLUMNS).withColumn("ingest_date", F.to_date("ingest_ts")).write.mode(
            "append"
        ).partitionBy("ingest_date").parquet(clean_dir)
        _new_rows(bad, quarantine_dir, quarantine_cols).withColumn(
            "ingest_date", F.to_date("ingest_ts")
        ).write.mode("append").partitionBy("ingest_date").parquet(quarantine_dir)
        typed.unpersist()

    return (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_clean_lines(spark: SparkSession, clean_dir: str) -> DataFrame:
    return spark.read.parquet(clean_dir).select(*CLEAN_COLUMNS)


def stream_customer_measures(stream: DataFrame, table_dir: str, checkpoint: str) -> StreamingQuery:
    """Stateful per-customer aggregate in update mode; each batch logs the customers it changed."""
    measures = _kept(stream).groupBy("customer_id").agg(
        F.min("invoice_ts").alias("first_invoice_ts"),
        F.max("invoice_ts").alias("last_invoice_ts"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("revenue").alias("revenue"),
    )
    return (
        measures.writeStream.outputMode("update")
        .foreachBatch(lambda b, i: append_batch(b, table_dir, i, ["customer_id"]))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_customer_measures(spark: SparkSession, table_dir: str) -> DataFrame:
    return current_rows(spark, table_dir, ["customer_id"], MEASURE_COLUMNS)


def stream_daily_country_revenue(stream: DataFrame, table_dir: str, checkpoint: str) -> StreamingQuery:
    """Per (invoice day, country, invoice) running lines and revenue, logged as they change.

    State is kept per invoice so distinct invoices stay exact; the day-country table is
    the sum over the current invoice rows.
    """
    typed = _typed(stream).where(F.col("invoice_ts").isNotNull())
    per_invoice = typed.groupBy(
        F.to_date("invoice_ts").alias("invoice_day"), "country", "invoice_no"
    ).agg(F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue"))
    return (
        per_invoice.writeStream.outputMode("update")
        .foreachBatch(lambda b, i: append_batch(b, table_dir, i, INVOICE_KEY))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_daily_country_revenue(spark: SparkSession, table_dir: str) -> DataFrame:
    inv = current_rows(spark, table_dir, INVOICE_KEY, ["lines", "revenue"])
    return inv.groupBy("invoice_day", "country").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.count(F.lit(1)).alias("invoices"),
        F.sum("revenue").alias("revenue"),
    )


def stream_rfm_segments(stream: DataFrame, measures_dir: str, segments_dir: str, checkpoint: str) -> StreamingQuery:
    """Stateful customer measures; after each batch, re-cluster all customers and write a new segment version."""
    measures = _kept(stream).groupBy("customer_id").agg(
        F.min("invoice_ts").alias("first_invoice_ts"),
        F.max("invoice_ts").alias("last_invoice_ts"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("revenue").alias("revenue"),
    )

    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        append_batch(batch, measures_dir, batch_id, ["customer_id"])
        current = read_customer_measures(spark, measures_dir)
        anchor = current.agg(F.max("last_invoice_ts").alias("_anchor"))
        table = current.crossJoin(F.broadcast(anchor)).withColumn(
            "recency", F.timestamp_diff("DAY", F.col("last_invoice_ts"), F.col("_anchor"))
        ).persist(StorageLevel.MEMORY_AND_DISK)
        segments = score_rfm(table, fit_rfm_clusters(table)).select(*RFM_COLUMNS)
        write_version(segments, segments_dir, batch_id)
        table.unpersist()

    return (
        measures.writeStream.outputMode("update")
        .foreachBatch(refresh)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_segments(spark: SparkSession, segments_dir: str) -> DataFrame:
    return read_latest_version(spark, segments_dir)


def batch_customer_measures(lines: DataFrame) -> DataFrame:
    """The same measures computed in one batch, for comparison with the streamed table."""
    from patronage.operators.lines import kept_lines

    return customer_measures(kept_lines(lines)).select("customer_id", *MEASURE_COLUMNS)
