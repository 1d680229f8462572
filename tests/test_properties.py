"""Properties: clustering laws, exact selection against sorting, neighbours against brute force, splits."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from patronage.operators.clustering import ValueClusterer
from patronage.operators.quantiles import exact_quantiles
from patronage.operators.splits import holdout_split, stratified_folds
from patronage.plans.segmentation import rfm_segmentation
from tests.conftest import data_dir


def _check_partition(values, clusters, k):
    groups = {}
    for v, c in zip(values, clusters):
        groups.setdefault(c, []).append(v)
    means = {c: sum(vs) / len(vs) for c, vs in groups.items()}
    assert len(groups) == min(k, len(set(values)))
    order = sorted(groups, key=lambda c: means[c])
    for a, b in zip(order, order[1:]):
        assert max(groups[a]) <= min(groups[b])
    for v, c in zip(values, clusters):
        best = min(abs(v - m) for m in means.values())
        assert abs(v - means[c]) <= best + 1e-9


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_clusters_are_stable_partitions(spark, seed):
    rnd = random.Random(seed)
    values = [rnd.lognormvariate(3, 1.5) for _ in range(400)] + [1e6, 5.0, 5.0, 5.0]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(5)
    model = ValueClusterer(4).fit(df, ["v"])
    rows = df.select("v", model.rank("v").alias("c")).collect()
    _check_partition([r["v"] for r in rows], [r["c"] for r in rows], 4)


def test_rfm_segmentation_laws(spark):
    rows = rfm_segmentation(spark, data_dir()).collect()
    for m in ("recency", "frequency", "revenue"):
        _check_partition([float(r[m]) for r in rows], [r[f"{m}_cluster"] for r in rows], 4)
    for r in rows:
        assert r["overall_score"] == r["recency_cluster"] + r["frequency_cluster"] + r["revenue_cluster"]
        expect = "Low-Value" if r["overall_score"] <= 2 else "Mid-Value" if r["overall_score"] <= 4 else "High-Value"
        assert r["segment"] == expect
    by_cluster = {}
    for r in rows:
        by_cluster.setdefault(r["recency_cluster"], []).append(r["recency"])
    means = [sum(v) / len(v) for _, v in sorted(by_cluster.items())]
    assert means == sorted(means, reverse=True)


@pytest.mark.parametrize("max_collect", [5, 100000])
def test_exact_quantiles_match_numpy(spark, max_collect):
    rnd = np.random.default_rng(4)
    vals = np.concatenate([rnd.exponential(10, 3000), np.full(200, 3.0), [1e7]])
    groups = rnd.integers(0, 3, len(vals))
    df = spark.createDataFrame([(int(g), float(v)) for g, v in zip(groups, vals)], "g int, v double")
    got = exact_quantiles(df, "v", [0.25, 0.5, 0.99], group="g", max_collect=max_collect, buckets=16)
    for g in range(3):
        for q in (0.25, 0.5, 0.99):
            assert got[(g, q)] == pytest.approx(float(np.quantile(vals[groups == g], q)), rel=1e-12)


def test_splits_are_repeatable(spark):
    ids = spark.range(20000).select(F.col("id").cast("string").alias("k"))
    a = holdout_split(ids, "k", 0.05, 56)
    b = holdout_split(ids.repartition(7).orderBy(F.rand(3)), "k", 0.05, 56)
    share = a.where("split = 'test'").count() / 20000
    assert abs(share - 0.05) < 0.01
    assert a.exceptAll(b).count() == 0
    c = holdout_split(ids, "k", 0.05, 57)
    assert a.exceptAll(c).count() > 0


def test_stratified_folds_balance(spark):
    df = spark.range(3000).select(F.col("id").alias("k"), (F.col("id") % 3).cast("int").alias("y"))
    folds = stratified_folds(df, "k", "y", 2, 22)
    counts = {(r["y"], r["fold"]): r["count"] for r in folds.groupBy("y", "fold").count().collect()}
    for y in range(3):
        n = counts[(y, 0)] + counts[(y, 1)]
        assert abs(counts[(y, 0)] - counts[(y, 1)]) <= 0.01 * n + 1
