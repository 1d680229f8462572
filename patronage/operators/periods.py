"""Observation and outcome periods: features from one half-open range, labels from the next.

Both ranges come out of a single ``groupBy(customer_id)`` with conditional aggregates,
instead of two aggregates joined back together: one shuffle, map-side combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions import elapsed_days
from patronage.operators.lines import period


def period_measures(kept: DataFrame, start, cutoff, end) -> DataFrame:
    """Per customer with an observation line in ``[start, cutoff)``.

    Columns: customer_id, first_invoice_ts, last_invoice_ts, recency (days from the
    customer's last observed time to the latest observed time of any customer),
    frequency, revenue (all over observation lines), future_revenue (outcome lines in
    ``[cutoff, end)``, 0 when none) and first_outcome_ts (NULL when none). Customers
    seen only in the outcome range get no row.
    """
    obs = period(start, cutoff)
    out = period(cutoff, end)
    per = (
        kept.where(period(start, end))
        .groupBy("customer_id")
        .agg(
            F.min(F.when(obs, F.col("invoice_ts"))).alias("first_invoice_ts"),
            F.max(F.when(obs, F.col("invoice_ts"))).alias("last_invoice_ts"),
            F.count_if(obs).alias("frequency"),
            F.coalesce(F.sum(F.when(obs, F.col("revenue"))), F.lit(0.0)).alias("revenue"),
            F.coalesce(F.sum(F.when(out, F.col("revenue"))), F.lit(0.0)).alias("future_revenue"),
            F.min(F.when(out, F.col("invoice_ts"))).alias("first_outcome_ts"),
        )
        .where(F.col("frequency") > 0)
    )
    anchor = per.agg(F.max("last_invoice_ts").alias("_anchor"))
    return per.crossJoin(F.broadcast(anchor)).select(
        "customer_id",
        "first_invoice_ts",
        "last_invoice_ts",
        elapsed_days("last_invoice_ts", "_anchor").alias("recency"),
        F.col("frequency").cast("long").alias("frequency"),
        F.col("revenue").cast("double").alias("revenue"),
        F.col("future_revenue").cast("double").alias("future_revenue"),
        "first_outcome_ts",
    )


def days_to_next_purchase(measures: DataFrame, never: int = 999) -> DataFrame:
    """Adds days_to_next: whole days from the last observed to the first outcome time, ``never`` if none."""
    return measures.withColumn(
        "days_to_next",
        F.coalesce(elapsed_days("last_invoice_ts", "first_outcome_ts"), F.lit(never)).cast("long"),
    )
