"""Generic operators: ad hoc summary, keyed folds, CSV reading with inference, table writing."""

from pyspark.sql import functions as F

from patronage.operators.splits import key_folds
from patronage.functions import recode
from patronage.operators.summary import adhoc_summary, rank_by


def test_adhoc_summary_top_n(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", 5.0), ("c", 0.5), (None, 9.0)], "k string, v double")
    out = adhoc_summary(
        df, {"total": F.sum("v"), "n": F.count(F.lit(1))}, by=["k"], where=F.col("k").isNotNull(),
        order=[F.desc("total"), F.asc("k")], limit=2,
    ).collect()
    assert [(r["rank"], r["k"], r["total"], r["n"]) for r in out] == [(1, "b", 5.0, 1), (2, "a", 3.0, 2)]


def test_key_folds_repeatable(spark):
    ids = spark.range(5000).select(F.col("id").cast("string").alias("k"))
    a = key_folds(ids, "k", 3, 22)
    b = key_folds(ids.repartition(4), "k", 3, 22)
    assert a.exceptAll(b).count() == 0
    counts = {r["fold"]: r["count"] for r in a.groupBy("fold").count().collect()}
    assert set(counts) == {0, 1, 2} and min(counts.values()) > 1500


def test_rank_by_and_recode(spark):
    df = spark.createDataFrame([("x", 3.0), ("y", None), ("z", 1.0)], "k string, m double")
    asc = {r["k"]: r["rank"] for r in rank_by(df, "m").collect()}
    desc = {r["k"]: r["rank"] for r in rank_by(df, "m", ascending=False, start=1).collect()}
    assert asc == {"z": 0, "x": 1, "y": 2} and desc == {"x": 1, "z": 2, "y": 3}
    codes = spark.createDataFrame([("No",), ("Yes",), ("7",), ("maybe",)], "t string")
    assert [r[0] for r in codes.select(recode("t", {"No": 0, "Yes": 1})).collect()] == [0, 1, 7, None]
    tiers = spark.createDataFrame([(0,), (2,), (5,)], "c int")
    assert [r[0] for r in tiers.select(recode("c", {0: "Low", 1: "Mid", 2: "High"}, "string")).collect()] == ["Low", "High", "5"]
