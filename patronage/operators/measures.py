"""Per-customer purchase measures: first and last purchase, recency, frequency and revenue.

All four come from one ``groupBy(customer_id)`` so Spark plans a single partial +
final aggregate: the map-side combine collapses a hot customer's lines before the
shuffle, so an account holding a large share of all lines costs no more than others
downstream. The recency anchor is a one-row aggregate over the per-customer table,
attached with a broadcast of that single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions import elapsed_days


def customer_measures(kept: DataFrame, key: str = "customer_id") -> DataFrame:
    """One row per customer of kept lines.

    Columns: key, first_invoice_ts, last_invoice_ts, recency (whole 24-hour periods from
    the customer's last time to the latest time of any kept line), frequency (kept lines,
    repeats included) and revenue (sum of line revenue, 0 rather than NULL).
    """
    per = kept.groupBy(key).agg(
        F.min("invoice_ts").alias("first_invoice_ts"),
        F.max("invoice_ts").alias("last_invoice_ts"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).cast("double").alias("revenue"),
    )
    anchor = per.agg(F.max("last_invoice_ts").alias("_anchor"))
    return per.crossJoin(F.broadcast(anchor)).select(
        key,
        "first_invoice_ts",
        "last_invoice_ts",
        elapsed_days("last_invoice_ts", "_anchor").alias("recency"),
        "frequency",
        "revenue",
    )
