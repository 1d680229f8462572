"""Forecasts for current customers from models trained on an earlier period.

A model carries everything that was fitted with it: the RFM clusters of its training
period, the values that stand for missing features, and the trees. Customers of any other
period get their features by the same rules and the same clusters, so a score means the
same in every month.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.labels import SEGMENT_NAMES
from patronage.learning.artefacts import load_json, save_json
from patronage.learning.histogram_boosting import BoostedTrees, TreeSettings, fit_boosted_trees
from patronage.operators.clustering import ClusterModel
from patronage.operators.lines import kept_lines
from patronage.operators.periods import period_measures
from patronage.operators.splits import stratified_folds
from patronage.plans.lifetime_value import LTV_FEATURES, TIERS, fitted_cohort, tiers_of
from patronage.plans.next_purchase import NP_CUTOFF, NP_END, NP_START, features_and_clusters
from patronage.plans.segmentation import score_rfm
from patronage.plans.window_classifiers import BASE_FEATURES, CLASSES, FOLDS, GRID, best_parameters, grid_parameters
from patronage.session import new_work_dir, staged
from patronage.sources import read_table

RECENT_START, RECENT_END = dt.datetime(2011, 6, 1), dt.datetime(2011, 12, 1)
LAST_QUARTER = dt.datetime(2011, 9, 1)
EARLIER = (dt.datetime(2010, 12, 1), dt.datetime(2011, 6, 1), dt.datetime(2011, 9, 1))


@dataclass
class PeriodModel:
    """Boosted trees over customer features, with the RFM clusters of the period they were trained on."""

    clusters: ClusterModel
    measures: list[str]
    trees: BoostedTrees | None = None

    def with_features(self, customers: DataFrame) -> DataFrame:
        """``customers`` with the feature array ``x``: the measures and one indicator per value segment."""
        segments = [F.col("segment") == name for name in SEGMENT_NAMES]
        return customers.withColumn("x", F.array(*[c.cast("double") for c in [*map(F.col, self.measures), *segments]]))

    def predict(self, customers: DataFrame) -> DataFrame:
        """Adds the class probabilities ``p0``, ``p1``, ... and ``prediction``."""
        return self.trees.transform(self.with_features(customers)).drop("x")

    def save(self, spark: SparkSession, path: str) -> None:
        save_json(spark, {"clusters": self.clusters.to_json(), "measures": self.measures}, f"{path}/preparation")
        self.trees.save(spark, f"{path}/trees")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PeriodModel:
        raw = load_json(spark, f"{path}/preparation")
        return cls(ClusterModel.from_json(raw["clusters"]), raw["measures"], BoostedTrees.load(spark, f"{path}/trees"))


def _kept(spark: SparkSession, source_dir: str) -> DataFrame:
    return kept_lines(read_table(spark, source_dir, "invoice_lines"))


def search_window_trees(features: DataFrame, rounds: int = 100) -> tuple[list[tuple], dict[str, int]]:
    """Two-fold accuracy of every grid entry on feature rows with ``x``, and the best parameters."""
    folded = stratified_folds(features, "customer_id", "window_class", len(FOLDS), 22)
    wanted = [TreeSettings(depth, 0.3, child, fold) for depth, child in GRID for fold in FOLDS]
    fitted = fit_boosted_trees(folded, wanted, CLASSES, rounds, label="window_class", fold="fold")
    rows = [("grid", "boosted", grid_parameters(s.depth, s.min_child), s.held_out, "validation", f.held_out_accuracy) for s, f in zip(wanted, fitted)]
    return rows, best_parameters(rows)


def next_purchase_forecast(
    spark: SparkSession, source_dir: str, start=RECENT_START, end=RECENT_END, rounds: int = 100, model_path: str | None = None
) -> DataFrame:
    """How soon each customer seen in ``[start, end)`` will buy again.

    The model is tuned and trained on the period whose outcome is known. It is saved under
    ``model_path`` (a fresh work folder by default), with the accuracy of every grid entry.
    """
    kept = _kept(spark, source_dir)
    features, clusters = features_and_clusters(kept, NP_START, NP_CUTOFF, NP_END)
    model = PeriodModel(clusters, BASE_FEATURES)
    train = model.with_features(features).transform(staged)
    scores, best = search_window_trees(train, rounds)
    chosen = TreeSettings(best["max_depth"], 0.3, best["min_child_weight"])
    model.trees = fit_boosted_trees(train, [chosen], CLASSES, rounds, label="window_class")[0].trees
    path = model_path or new_work_dir(spark, "purchase_forecast")
    model.save(spark, f"{path}/model")
    save_json(spark, best, f"{path}/best_parameters")
    spark.createDataFrame(scores, "stage string, model string, params string, fold int, split string, accuracy double").write.parquet(f"{path}/grid_scores")
    current, _ = features_and_clusters(kept, start, end, end, clusters=clusters)
    return model.predict(current).select("customer_id", "recency", "p0", "p1", "p2", F.col("prediction").alias("predicted_class"))


def next_purchase_backtest(spark: SparkSession, source_dir: str, trained=EARLIER, rounds: int = 100) -> DataFrame:
    """Customers by actual and predicted purchase window, for a model trained one season before the test period."""
    kept = _kept(spark, source_dir)
    features, clusters = features_and_clusters(kept, *trained)
    model = PeriodModel(clusters, BASE_FEATURES)
    model.trees = fit_boosted_trees(model.with_features(features), [TreeSettings(3, 0.3, 5)], CLASSES, rounds, label="window_class")[0].trees
    tested, _ = features_and_clusters(kept, NP_START, NP_CUTOFF, NP_END, clusters=clusters)
    found = model.predict(tested).groupBy("window_class", F.col("prediction").alias("predicted_class")).agg(F.count(F.lit(1)).alias("customers"))
    pairs = spark.createDataFrame([(a, b) for a in CLASSES for b in CLASSES], "window_class int, predicted_class int")
    return pairs.join(found, ["window_class", "predicted_class"], "left").fillna(0, ["customers"])


def ltv_tier_forecast(
    spark: SparkSession, source_dir: str, start=LAST_QUARTER, end=RECENT_END, rounds: int = 100, model_path: str | None = None
) -> DataFrame:
    """The six-month value tier that each customer seen in ``[start, end)`` will probably reach.

    Trained on the customers of lifetime_value_tiers, whose outcome is known, and saved with
    its clusters under ``model_path`` (a fresh work folder by default).
    """
    kept = _kept(spark, source_dir)
    cohort, clusters = fitted_cohort(kept)
    model = PeriodModel(clusters, LTV_FEATURES)
    train = model.with_features(tiers_of(cohort))
    model.trees = fit_boosted_trees(train, [TreeSettings(5, 0.1)], TIERS, rounds, label="ltv_tier")[0].trees
    model.save(spark, model_path or new_work_dir(spark, "tier_forecast"))
    current = score_rfm(period_measures(kept, start, end, end), clusters)
    return model.predict(current).select("customer_id", "revenue", "p0", "p1", "p2", F.col("prediction").alias("predicted_tier"))
