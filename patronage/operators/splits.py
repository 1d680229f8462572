"""Repeatable train/test splits and cross-validation folds.

A row's side is a function of its key and a seed only: the first 32 bits of
``md5(seed || ':' || key)`` scaled to [0, 1). Seeded ``randomSplit`` depends on the
partitioning; this does not, and repeated rows of one key always land together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_fraction(key: str | Column, seed: int) -> Column:
    """Uniform value in [0, 1) from the md5 of ``seed:key``."""
    k = (F.col(key) if isinstance(key, str) else key).cast("string")
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def holdout_split(df: DataFrame, key: str, test_share: float, seed: int, column: str = "split") -> DataFrame:
    """Adds ``column``: 'test' for about ``test_share`` of keys, else 'train'."""
    return df.withColumn(
        column, F.when(key_fraction(key, seed) < F.lit(test_share), F.lit("test")).otherwise(F.lit("train"))
    )


def key_folds(df: DataFrame, key: str, k: int = 2, seed: int = 22) -> DataFrame:
    """Adds ``fold`` in 0..k-1 from the key hash alone (shuffled, not balanced by class)."""
    return df.withColumn("fold", F.floor(key_fraction(key, seed) * F.lit(k)).cast("int"))


def stratified_folds(
    df: DataFrame, key: str, label: str, k: int = 2, seed: int = 22, accuracy: int = 100000
) -> DataFrame:
    """Adds ``fold`` in 0..k-1, balanced within each label value.

    Within a class the hash values are cut at their approximate j/k quantiles (rank error
    at most n / accuracy), so fold sizes per class differ by a bounded amount, and a
    row's fold depends only on its key, its class and the seed. The cut table has
    one row per class and is broadcast.
    """
    h = key_fraction(key, seed)
    probs = [j / k for j in range(1, k)]
    with_h = df.withColumn("_h", h)
    if not probs:
        return df.withColumn("fold", F.lit(0))
    cuts = with_h.groupBy(label).agg(F.percentile_approx("_h", F.lit(probs), accuracy).alias("_cuts"))
    fold = F.lit(0)
    for j in range(len(probs)):
        fold = fold + (F.col("_h") > F.col("_cuts")[j]).cast("int")
    return with_h.join(F.broadcast(cuts), label).withColumn("fold", fold.cast("int")).drop("_h", "_cuts")


# DuckDB form of key_fraction, for the SQL statements the tests compare with.
KEY_FRACTION_SQL = "(('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)"
