"""Recency-frequency-revenue (RFM) segmentation and the reports built on it.

Plan: a pruned scan of invoice lines -> one aggregate per customer (partial + final)
-> three one-dimensional k-means fits in shared passes over a staged distinct-value
table -> one projection that adds cluster numbers, overall score and segment. Only
cluster summaries reach the driver; the customer table stays distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from patronage.functions import value_segment
from patronage.operators.clustering import ClusterModel, ValueClusterer
from patronage.operators.lines import kept_lines
from patronage.operators.measures import customer_measures
from patronage.session import new_work_dir, staged
from patronage.sources import read_table
from patronage.sources.sinks import export_by_segment

RFM_COLUMNS = [
    "customer_id",
    "recency",
    "frequency",
    "revenue",
    "recency_cluster",
    "frequency_cluster",
    "revenue_cluster",
    "overall_score",
    "segment",
]

RFM_MEASURES = ("recency", "frequency", "revenue")


def fit_rfm_clusters(measures: DataFrame, k: int = 4) -> ClusterModel:
    """Cluster recency, frequency and revenue; recency is numbered from its highest mean down."""
    return ValueClusterer(k, descending=("recency",)).fit(measures, list(RFM_MEASURES))


def score_rfm(measures: DataFrame, model: ClusterModel) -> DataFrame:
    """Add the three cluster numbers, their sum (overall_score) and the value segment."""
    scored = model.transform(measures, {m: f"{m}_cluster" for m in RFM_MEASURES})
    score = (F.col("recency_cluster") + F.col("frequency_cluster") + F.col("revenue_cluster")).cast("int")
    return scored.withColumn("overall_score", score).withColumn("segment", value_segment("overall_score"))


def rfm_segments(kept: DataFrame, k: int = 4) -> tuple[DataFrame, ClusterModel]:
    """Customer segment table from kept lines, and the fitted clusters.

    The per-customer measures are staged: the clustering passes and the final
    projection all read them, and recomputing them from lines would rescan the lines.
    """
    measures = customer_measures(kept).transform(staged)
    model = fit_rfm_clusters(measures, k)
    return score_rfm(measures, model), model


def rfm_segmentation(spark: SparkSession, source_dir: str, start=None, end=None, k: int = 4) -> DataFrame:
    """Segment every identified customer as Low-, Mid- or High-Value over ``[start, end)``."""
    lines = read_table(spark, source_dir, "invoice_lines")
    table, _ = rfm_segments(kept_lines(lines, start, end), k)
    return table.select(*RFM_COLUMNS)


def segment_counts(segments: DataFrame) -> DataFrame:
    """Customers per segment with rank 1.. by count descending, ties by name.

    The window runs over at most three rows (one per segment), so its single partition is bounded.
    """
    counts = segments.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
    w = Window.orderBy(F.desc("customers"), F.asc("segment"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def score_profile(segments: DataFrame) -> DataFrame:
    """Customers and mean recency, frequency and revenue per overall score."""
    return segments.groupBy("overall_score").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("recency").alias("mean_recency"),
        F.avg("frequency").alias("mean_frequency"),
        F.avg("revenue").alias("mean_revenue"),
    )


def cluster_profile(segments: DataFrame) -> DataFrame:
    """Size, range and mean of each recency, frequency and revenue cluster, in one pass."""
    stacked = segments.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("measure"),
                        F.col(f"{m}_cluster").alias("cluster"),
                        F.col(m).cast("double").alias("value"),
                    )
                    for m in RFM_MEASURES
                ]
            )
        ).alias("x")
    ).select("x.*")
    return stacked.groupBy("measure", "cluster").agg(
        F.count(F.lit(1)).alias("customers"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    )


def segment_points(segments: DataFrame) -> DataFrame:
    """Every customer's segment with exact recency, frequency and revenue, for scatter views."""
    return segments.select("customer_id", "segment", "recency", "frequency", "revenue")


def _segments(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = read_table(spark, source_dir, "invoice_lines")
    table, _ = rfm_segments(kept_lines(lines))
    return table


def rfm_segment_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per value segment over the whole line table, largest first."""
    return segment_counts(_segments(spark, source_dir)).select("segment", "customers", "rank")


def rfm_score_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean recency, frequency and revenue per overall RFM score over the whole line table."""
    return score_profile(_segments(spark, source_dir))


def rfm_cluster_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size, range and mean of each RFM cluster over the whole line table."""
    return cluster_profile(_segments(spark, source_dir))


def rfm_segment_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-customer scatter points (segment, recency, frequency, revenue), every customer."""
    return segment_points(_segments(spark, source_dir))


SEGMENT_FILE_SCHEMA = (
    "customer_id bigint, recency bigint, frequency bigint, revenue double, recency_cluster int, "
    "frequency_cluster int, revenue_cluster int, overall_score int"
)


def export_segment_files(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write the segment table as header CSV, one subfolder per segment, then read the result back.

    The folder switches to the new files only once they are complete (see ``export_by_segment``).
    """
    target = target or new_work_dir(spark, "segment_files")
    export_by_segment(rfm_segmentation(spark, source_dir), target)
    back = spark.read.option("header", True).schema(SEGMENT_FILE_SCHEMA + ", segment string").csv(
        target
    )
    return back.select(*RFM_COLUMNS)
