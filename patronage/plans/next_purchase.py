"""Next purchase: how soon will an observed customer buy again?

Plan: one conditional aggregate per customer over [start, end) gives observation RFM
measures and the first outcome time; RFM clusters are fitted on the whole cohort;
purchase days are reduced to distinct (customer, day) rows before any window, so the
lag window per customer is bounded by the number of calendar days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions import purchase_window_class
from patronage.operators.cadence import day_gaps, gap_summary, purchase_days, purchase_timeline
from patronage.operators.clustering import ClusterModel
from patronage.operators.correlation import correlation_pairs
from patronage.operators.lines import kept_lines, period
from patronage.operators.periods import days_to_next_purchase, period_measures
from patronage.plans.duckdb_sql import KEPT_LINES_CTE
from patronage.plans.segmentation import RFM_COLUMNS, fit_rfm_clusters, score_rfm
from patronage.sources import read_table
from patronage.session import staged

NP_START = dt.datetime(2011, 3, 1)
NP_CUTOFF = dt.datetime(2011, 9, 1)
NP_END = dt.datetime(2011, 12, 1)
WINDOW_CUTS = (20, 50)

FEATURE_COLUMNS = RFM_COLUMNS + [
    "gap_1",
    "gap_2",
    "gap_3",
    "gap_mean",
    "gap_std",
    "days_to_next",
    "window_class",
]

CORRELATED = [
    "recency",
    "frequency",
    "revenue",
    "gap_1",
    "gap_2",
    "gap_3",
    "gap_mean",
    "gap_std",
    "days_to_next",
    "window_class",
]


def _kept(spark: SparkSession, source_dir: str) -> DataFrame:
    return kept_lines(read_table(spark, source_dir, "invoice_lines"))


def purchase_labels(kept: DataFrame, start=NP_START, cutoff=NP_CUTOFF, end=NP_END, cuts=WINDOW_CUTS) -> DataFrame:
    """Per observed customer: cohort measures plus days_to_next and window_class."""
    m = days_to_next_purchase(period_measures(kept, start, cutoff, end))
    return m.withColumn("window_class", purchase_window_class("days_to_next", cuts))


def next_purchase_features_from_lines(
    kept: DataFrame, start=NP_START, cutoff=NP_CUTOFF, end=NP_END, cuts=WINDOW_CUTS
) -> DataFrame:
    """RFM, latest three day gaps, gap mean and std, days to next and class per customer.

    Customers with fewer than four observation purchase days get no row; RFM clusters are
    still fitted on every observed customer.
    """
    return features_and_clusters(kept, start, cutoff, end, cuts)[0]


def features_and_clusters(
    kept: DataFrame, start=NP_START, cutoff=NP_CUTOFF, end=NP_END, cuts=WINDOW_CUTS, clusters: ClusterModel | None = None
) -> tuple[DataFrame, ClusterModel]:
    """The feature table and its RFM clusters, or the table under ``clusters`` fitted on another period."""
    labels = purchase_labels(kept, start, cutoff, end, cuts).transform(staged)
    clusters = clusters or fit_rfm_clusters(labels)
    gaps = gap_summary(day_gaps(purchase_days(kept.where(period(start, cutoff)))))
    return score_rfm(labels, clusters).join(gaps, "customer_id").select(*FEATURE_COLUMNS), clusters


def next_purchase_features(
    spark: SparkSession, source_dir: str, start=NP_START, cutoff=NP_CUTOFF, end=NP_END, cuts=WINDOW_CUTS
) -> DataFrame:
    """Next-purchase feature table from six observed and three outcome months."""
    return next_purchase_features_from_lines(_kept(spark, source_dir), start, cutoff, end, cuts)


def next_purchase_labels(
    spark: SparkSession, source_dir: str, start=NP_START, cutoff=NP_CUTOFF, end=NP_END, cuts=WINDOW_CUTS
) -> DataFrame:
    """Last observed time, first outcome time, days between them and the window class."""
    return purchase_labels(_kept(spark, source_dir), start, cutoff, end, cuts).select(
        "customer_id",
        F.col("last_invoice_ts").alias("last_observed_ts"),
        "first_outcome_ts",
        "days_to_next",
        "window_class",
    )


def next_purchase_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairwise Pearson correlations of the next-purchase features and label."""
    return correlation_pairs(next_purchase_features(spark, source_dir), CORRELATED)


def customer_purchase_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every purchase day of every customer with its index and the days back to three earlier ones."""
    return day_gaps(purchase_days(_kept(spark, source_dir))).select(
        "customer_id", "purchase_day", "day_index", "gap_1", "gap_2", "gap_3"
    )


def customer_purchase_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's kept lines in time order with position and days since the previous line."""
    return purchase_timeline(_kept(spark, source_dir))


# DuckDB statements of what the exact jobs above return, used by the tests.

NEXT_PURCHASE_LABELS_SQL = f"""WITH {KEPT_LINES_CTE},
per AS (
  SELECT customer_id,
         max(invoice_ts) FILTER (WHERE invoice_ts >= TIMESTAMP '2011-03-01' AND invoice_ts < TIMESTAMP '2011-09-01')
           AS last_observed_ts,
         min(invoice_ts) FILTER (WHERE invoice_ts >= TIMESTAMP '2011-09-01' AND invoice_ts < TIMESTAMP '2011-12-01')
           AS first_outcome_ts
  FROM kept GROUP BY customer_id
),
d AS (
  SELECT *, CAST(coalesce(date_sub('day', last_observed_ts, first_outcome_ts), 999) AS BIGINT) AS days_to_next
  FROM per WHERE last_observed_ts IS NOT NULL
)
SELECT customer_id, last_observed_ts, first_outcome_ts, days_to_next,
       CAST(CASE WHEN days_to_next <= 20 THEN 2 WHEN days_to_next <= 50 THEN 1 ELSE 0 END AS INTEGER) AS window_class
FROM d"""

CUSTOMER_PURCHASE_GAPS_SQL = f"""WITH {KEPT_LINES_CTE},
days AS (SELECT DISTINCT customer_id, CAST(invoice_ts AS DATE) AS purchase_day FROM kept)
SELECT customer_id, purchase_day,
       CAST(row_number() OVER w AS INTEGER) AS day_index,
       CAST(date_diff('day', lag(purchase_day, 1) OVER w, purchase_day) AS INTEGER) AS gap_1,
       CAST(date_diff('day', lag(purchase_day, 2) OVER w, purchase_day) AS INTEGER) AS gap_2,
       CAST(date_diff('day', lag(purchase_day, 3) OVER w, purchase_day) AS INTEGER) AS gap_3
FROM days WINDOW w AS (PARTITION BY customer_id ORDER BY purchase_day)"""

CUSTOMER_PURCHASE_TIMELINE_SQL = f"""WITH {KEPT_LINES_CTE},
s AS (
  SELECT customer_id,
         CAST(row_number() OVER w AS BIGINT) AS seq, invoice_ts, invoice_no, stock_code, quantity, unit_price,
         CAST(date_diff('day', CAST(lag(invoice_ts) OVER w AS DATE), CAST(invoice_ts AS DATE)) AS INTEGER)
           AS days_since_previous
  FROM kept
  WINDOW w AS (PARTITION BY customer_id ORDER BY invoice_ts, invoice_no COLLATE "C", stock_code COLLATE "C",
               quantity, unit_price)
)
SELECT * FROM s"""
