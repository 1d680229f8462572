"""Cross-job customer views: one row per customer joining segment, LTV tier and purchase window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.lines import kept_lines
from patronage.operators.splits import holdout_split
from patronage.plans.lifetime_value import lifetime_value_tiers_from_lines
from patronage.plans.next_purchase import next_purchase_features_from_lines
from patronage.plans.segmentation import rfm_segments
from patronage.sources import read_table


def customer_value_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segment and score of every customer, with LTV tier and window class where those jobs have a row.

    All three inputs are one row per customer; the joins are customer-keyed and the
    smaller two sides are left-joined onto the segment table.
    """
    kept = kept_lines(read_table(spark, source_dir, "invoice_lines"))
    segments, _ = rfm_segments(kept)
    ltv = lifetime_value_tiers_from_lines(kept).select("customer_id", "ltv_tier")
    window = next_purchase_features_from_lines(kept).select("customer_id", "window_class")
    return (
        segments.select("customer_id", "segment", "overall_score")
        .join(ltv, "customer_id", "left")
        .join(window, "customer_id", "left")
    )


def subscriber_holdout_split(spark: SparkSession, source_dir: str, test_share: float = 0.05, seed: int = 56) -> DataFrame:
    """Train or test side of every distinct subscriber id, a function of id and seed alone."""
    ids = read_table(spark, source_dir, "subscribers").select("customer_id").where(
        F.col("customer_id").isNotNull()
    ).distinct()
    return holdout_split(ids, "customer_id", test_share, seed)


HOLDOUT_SPLIT_SQL = """SELECT customer_id,
       CASE WHEN ('0x' || substr(md5('56:' || customer_id), 1, 8))::BIGINT / 4294967296.0 < 0.05
            THEN 'test' ELSE 'train' END AS split
FROM (SELECT DISTINCT customer_id FROM subscribers WHERE customer_id IS NOT NULL)"""
