"""Customers followed over time: cohorts by first purchase, moves between segments, and silent leavers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from patronage.operators.lines import kept_lines, period
from patronage.operators.measures import customer_measures
from patronage.operators.periods import period_measures
from patronage.plans.duckdb_sql import KEPT_LINES_CTE
from patronage.plans.next_purchase import NP_CUTOFF, NP_END, NP_START
from patronage.plans.segmentation import fit_rfm_clusters, score_rfm
from patronage.session import staged
from patronage.sources import read_table

HALVES = (dt.datetime(2010, 12, 1), dt.datetime(2011, 6, 1), dt.datetime(2011, 12, 1))


def retention_of(kept: DataFrame) -> DataFrame:
    """Per cohort (month of first purchase) and month since: customers active again, and their revenue.

    Lines are reduced to one row per customer and month first, so each customer's window is
    as long as their months. Every cohort has a row for each month up to the latest of the
    table; the grid is built from the few cohort rows, not from customers.
    """
    month = F.trunc("invoice_ts", "month").alias("month")
    active = kept.groupBy("customer_id", month).agg(F.sum("revenue").alias("revenue"))
    dated = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = F.round(F.months_between("month", "cohort_month")).cast("int")
    found = dated.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").cast("double").alias("revenue")
    ).transform(staged)
    last = found.agg(F.max(F.add_months("cohort_month", F.col("months_since"))).alias("last"))
    cohorts = found.where("months_since = 0").select("cohort_month", F.col("active_customers").alias("cohort_customers"))
    months = F.sequence(F.lit(0), F.round(F.months_between("last", "cohort_month")).cast("int"))
    grid = cohorts.crossJoin(F.broadcast(last)).select("cohort_month", "cohort_customers", F.explode(months).alias("months_since"))
    rows = grid.join(found, ["cohort_month", "months_since"], "left").fillna({"active_customers": 0, "revenue": 0.0})
    return rows.select(
        "cohort_month", "months_since", "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"), "revenue",
    )


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers of each first-purchase month buy again in every later month, and for how much."""
    return retention_of(kept_lines(read_table(spark, source_dir, "invoice_lines")))


def migration_between(kept: DataFrame, start, middle, end) -> DataFrame:
    """Customers and revenue by value segment in ``[start, middle)`` and in ``[middle, end)``.

    Segments of both periods use the clusters of the first, so a move means a change in the
    customer and not in the scale. A null segment stands for a period without purchases.
    """
    earlier, later = (customer_measures(kept.where(period(a, b))).transform(staged) for a, b in ((start, middle), (middle, end)))
    clusters = fit_rfm_clusters(later if earlier.isEmpty() else earlier)
    side = lambda df, name: score_rfm(df, clusters).select("customer_id", F.col("segment").alias(f"{name}_segment"), F.col("revenue").alias(name))
    both = side(earlier, "from").join(side(later, "to"), "customer_id", "full")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("double")
    return both.groupBy("from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("customers"), total("from").alias("earlier_revenue"), total("to").alias("later_revenue")
    )


def segment_migration(spark: SparkSession, source_dir: str, start=HALVES[0], middle=HALVES[1], end=HALVES[2]) -> DataFrame:
    """Customers and revenue that moved between value segments from one half-year to the next."""
    return migration_between(kept_lines(read_table(spark, source_dir, "invoice_lines"), start, end), start, middle, end)


def customer_churn_from_lines(spark: SparkSession, source_dir: str, start=NP_START, cutoff=NP_CUTOFF, end=NP_END) -> DataFrame:
    """Per value segment, the observed customers who bought nothing in the outcome months."""
    lines = kept_lines(read_table(spark, source_dir, "invoice_lines"))
    observed = period_measures(lines, start, cutoff, end).transform(staged)
    gone = F.count_if(F.col("first_outcome_ts").isNull())
    return score_rfm(observed, fit_rfm_clusters(observed)).groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), gone.alias("churned"), (gone / F.count(F.lit(1))).alias("churn_rate")
    )


COHORT_RETENTION_SQL = f"""WITH {KEPT_LINES_CTE},
active AS (
  SELECT customer_id, date_trunc('month', invoice_ts) AS month, sum(revenue) AS revenue FROM kept GROUP BY ALL
),
dated AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort FROM active),
sizes AS (SELECT cohort, count(DISTINCT customer_id) AS n FROM dated GROUP BY cohort),
grid AS (
  SELECT cohort, n, unnest(range(0, 1 + date_diff('month', cohort, (SELECT max(month) FROM active)))) AS since FROM sizes
)
SELECT CAST(g.cohort AS DATE) AS cohort_month, CAST(since AS INTEGER) AS months_since, n AS cohort_customers,
       count(d.customer_id) AS active_customers, count(d.customer_id) / n AS retention,
       CAST(coalesce(sum(d.revenue), 0) AS DOUBLE) AS revenue
FROM grid g LEFT JOIN dated d ON d.cohort = g.cohort AND date_diff('month', d.cohort, d.month) = since
GROUP BY g.cohort, since, n"""
