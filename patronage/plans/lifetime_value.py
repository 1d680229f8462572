"""Lifetime value: which revenue tier will a customer reach in the months after observation?

Plan: one scan of lines in [start, end) -> one conditional aggregate per customer giving
observation RFM measures and outcome revenue together -> RFM clusters on the cohort ->
exact 0.99 trim of future revenue by bounded selection -> k = 3 clusters of the kept
future revenue. The cohort table is staged once and every later step reads it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.learning.histogram_boosting import TreeSettings, fit_boosted_trees
from patronage.operators.clustering import ClusterModel, ValueClusterer
from patronage.operators.correlation import target_correlations
from patronage.operators.lines import kept_lines
from patronage.operators.periods import period_measures
from patronage.operators.quantiles import approx_trim_above_quantile, exact_quantiles, trim_above_quantile
from patronage.operators.splits import holdout_split
from patronage.plans.duckdb_sql import KEPT_LINES_CTE
from patronage.plans.segmentation import RFM_COLUMNS, fit_rfm_clusters, score_rfm
from patronage.sources import read_table
from patronage.session import staged

LTV_START = dt.datetime(2011, 3, 1)
LTV_CUTOFF = dt.datetime(2011, 6, 1)
LTV_END = dt.datetime(2011, 12, 1)

LTV_COLUMNS = RFM_COLUMNS + ["future_revenue", "ltv_tier"]


TIERS = [0, 1, 2]


class EmptyCohortError(ValueError):
    """No customer has a line in the observation period (or none survives trimming)."""


def ltv_cohort(kept: DataFrame, start=LTV_START, cutoff=LTV_CUTOFF, end=LTV_END) -> DataFrame:
    """Observation RFM measures and future revenue per observed customer, staged."""
    return period_measures(kept, start, cutoff, end).transform(staged)


def fitted_cohort(kept: DataFrame, start=LTV_START, cutoff=LTV_CUTOFF, end=LTV_END, k: int = 4) -> tuple[DataFrame, ClusterModel]:
    """The cohort with RFM clusters, score and segment, and the clusters, fitted on all observed customers."""
    cohort = ltv_cohort(kept, start, cutoff, end)
    if cohort.isEmpty():
        raise EmptyCohortError(f"no customer has a line in [{start}, {cutoff})")
    clusters = fit_rfm_clusters(cohort, k)
    return score_rfm(cohort, clusters), clusters


def tiers_of(scored: DataFrame, q: float = 0.99, tiers: int = 3) -> DataFrame:
    """Customers below the q quantile of future revenue, with their LTV tier (0..tiers-1)."""
    kept_customers = trim_above_quantile(scored, "future_revenue", q).transform(staged)
    if kept_customers.isEmpty():
        raise EmptyCohortError("no customer is below the future-revenue trim threshold")
    model = ValueClusterer(tiers).fit(kept_customers, ["future_revenue"])
    return model.transform(kept_customers, {"future_revenue": "ltv_tier"}).select(*LTV_COLUMNS)


def lifetime_value_tiers_from_lines(
    kept: DataFrame, start=LTV_START, cutoff=LTV_CUTOFF, end=LTV_END, q: float = 0.99, tiers: int = 3
) -> DataFrame:
    """Future-revenue tier and observation RFM of every customer that the trim keeps."""
    return tiers_of(fitted_cohort(kept, start, cutoff, end)[0], q, tiers)


def _kept(spark: SparkSession, source_dir: str) -> DataFrame:
    return kept_lines(read_table(spark, source_dir, "invoice_lines"))


def lifetime_value_tiers(
    spark: SparkSession, source_dir: str, start=LTV_START, cutoff=LTV_CUTOFF, end=LTV_END
) -> DataFrame:
    """Future-revenue tier per customer after three observed months, with observation RFM."""
    return lifetime_value_tiers_from_lines(_kept(spark, source_dir), start, cutoff, end)


def ltv_future_revenue(spark: SparkSession, source_dir: str, start=LTV_START, cutoff=LTV_CUTOFF, end=LTV_END) -> DataFrame:
    """Observed and future revenue of every observed customer; no trimming."""
    return period_measures(_kept(spark, source_dir), start, cutoff, end).select(
        "customer_id", F.col("revenue").alias("observed_revenue"), "future_revenue"
    )


def ltv_score_points(
    spark: SparkSession, source_dir: str, start=LTV_START, cutoff=LTV_CUTOFF, end=LTV_END, below: float = 30000.0
) -> DataFrame:
    """Overall score against future revenue for untrimmed cohort customers with future revenue below ``below``."""
    scored, _ = fitted_cohort(_kept(spark, source_dir), start, cutoff, end)
    return scored.where(F.col("future_revenue") < below).select("customer_id", "overall_score", "future_revenue")


def approx_ltv_trim(
    spark: SparkSession, source_dir: str, start=LTV_START, cutoff=LTV_CUTOFF, end=LTV_END, q: float = 0.99
) -> DataFrame:
    """Cohort customers below an approximate q quantile of future revenue."""
    cohort = period_measures(_kept(spark, source_dir), start, cutoff, end)
    return approx_trim_above_quantile(cohort, "future_revenue", q).select("customer_id", "future_revenue")


def tier_statistics(tiers: DataFrame, value: str = "future_revenue", tier: str = "ltv_tier") -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of ``value`` per tier.

    Moments come from one aggregate; quartiles from bounded exact selection per tier,
    attached as a small broadcast table (tiers x 3 values).
    """
    moments = tiers.groupBy(tier).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )
    qs = exact_quantiles(tiers, value, [0.25, 0.5, 0.75], group=tier)
    groups = sorted({g for g, _ in qs})
    spark = tiers.sparkSession
    quart = spark.createDataFrame(
        [(int(g), qs[(g, 0.25)], qs[(g, 0.5)], qs[(g, 0.75)]) for g in groups],
        f"{tier} int, q25 double, median double, q75 double",
    )
    return moments.join(F.broadcast(quart), tier).select(
        tier, "customers", "mean", "std", "min", "q25", "median", "q75", "max"
    )


def ltv_tier_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Future-revenue statistics per LTV tier of the trimmed cohort."""
    tiers = lifetime_value_tiers(spark, source_dir).transform(staged)
    return tier_statistics(tiers)


def with_segment_indicators(
    df: DataFrame, column: str = "segment", prefix: str = "segment", max_levels: int = 64
) -> tuple[DataFrame, list[str]]:
    """One 0/1 column per distinct value of ``column`` (a handful of segment names).

    At most ``max_levels + 1`` distinct values are fetched; more is an error, not a truncation.
    """
    found = df.select(column).where(F.col(column).isNotNull()).distinct().limit(max_levels + 1).collect()
    if len(found) > max_levels:
        raise ValueError(f"{column} has more than {max_levels} values; not a segment column")
    levels = sorted(r[0] for r in found)
    names = [f"{prefix}_{lv}" for lv in levels]
    return df.withColumns({n: (F.col(column) == lv).cast("int") for n, lv in zip(names, levels)}), names


LTV_FEATURES = [
    "recency",
    "frequency",
    "revenue",
    "recency_cluster",
    "frequency_cluster",
    "revenue_cluster",
    "overall_score",
]


def ltv_target_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of every LTV feature (and future revenue) with the tier, strongest first."""
    tiers = lifetime_value_tiers(spark, source_dir)
    wide, seg_cols = with_segment_indicators(tiers)
    return target_correlations(wide, "ltv_tier", LTV_FEATURES + ["future_revenue"] + seg_cols)


LTV_FUTURE_REVENUE_SQL = f"""WITH {KEPT_LINES_CTE},
per AS (
  SELECT customer_id,
         count(*) FILTER (WHERE invoice_ts >= TIMESTAMP '2011-03-01' AND invoice_ts < TIMESTAMP '2011-06-01') AS n_obs,
         coalesce(sum(revenue) FILTER (WHERE invoice_ts >= TIMESTAMP '2011-03-01' AND invoice_ts < TIMESTAMP '2011-06-01'), 0)
           AS observed_revenue,
         coalesce(sum(revenue) FILTER (WHERE invoice_ts >= TIMESTAMP '2011-06-01' AND invoice_ts < TIMESTAMP '2011-12-01'), 0)
           AS future_revenue
  FROM kept GROUP BY customer_id
)
SELECT customer_id, CAST(observed_revenue AS DOUBLE) AS observed_revenue, CAST(future_revenue AS DOUBLE) AS future_revenue
FROM per WHERE n_obs > 0"""


def ltv_tier_classifier_of(
    tiers: DataFrame,
    test_share: float = 0.05,
    seed: int = 56,
    rounds: int = 100,
    depth: int = 5,
    rate: float = 0.1,
    model_path: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Boosted trees predicting the LTV tier from observation features.

    Returns per-customer predictions (customer_id, split, ltv_tier, predicted_tier) and
    the train and test accuracy table. Features never include customer_id or future revenue.
    """
    wide, seg = with_segment_indicators(tiers)
    x = F.array(*[F.col(c).cast("double") for c in LTV_FEATURES + seg])
    data = holdout_split(wide, "customer_id", test_share, seed).withColumn("x", x).transform(staged)
    train = data.where(F.col("split") == "train")
    model = fit_boosted_trees(train, [TreeSettings(depth, rate)], TIERS, rounds, label="ltv_tier")[0].trees
    if model_path:
        model.save(tiers.sparkSession, model_path)
    scored = model.transform(data).select("customer_id", "split", "ltv_tier", F.col("prediction").alias("predicted_tier"))
    return scored, tier_accuracy(scored)


def ltv_tier_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted LTV tier of every trimmed-cohort customer, with its train/test side."""
    scored, _ = ltv_tier_classifier_of(lifetime_value_tiers(spark, source_dir))
    return scored


def tier_accuracy(scored: DataFrame) -> DataFrame:
    """Per split: customers, share of right predictions, and the share of the commonest tier."""
    right = F.count_if(F.col("predicted_tier") == F.col("ltv_tier"))
    tiers = scored.groupBy("split", "ltv_tier").agg(F.count(F.lit(1)).alias("n"), right.alias("right"))
    total = F.sum("n")
    return tiers.groupBy("split").agg(
        total.alias("customers"), (F.sum("right") / total).alias("accuracy"), (F.max("n") / total).alias("majority_share")
    )


def ltv_tier_classifier_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often a tier classifier fitted on this run is right, beside always guessing the commonest tier."""
    return tier_accuracy(ltv_tier_classifier(spark, source_dir))
