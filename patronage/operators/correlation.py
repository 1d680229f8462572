"""Pearson correlations computed as one aggregate over all requested pairs.

Each pair uses ``regr_sxx``, ``regr_syy`` and ``regr_sxy``, which skip rows where
either side is NULL (pairwise complete observations) and are combined map-side. A
constant column gives NULL rather than a division error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _pair_corr(a: str, b: str):
    x, y = F.col(a).cast("double"), F.col(b).cast("double")
    sxx, syy, sxy = F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_sxy(y, x)
    n = F.regr_count(y, x)
    denom = F.sqrt(sxx * syy)
    return F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / denom)


def _clamp(c):
    """Keep rounding from leaving [-1, 1]; NULL stays NULL (greatest/least would skip it)."""
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(-1.0)), F.lit(1.0)))


def correlation_pairs(df: DataFrame, columns: list[str], pairs: list[tuple[str, str]] | None = None) -> DataFrame:
    """Long table (feature_a, feature_b, correlation) for every ordered pair, diagonal included."""
    pairs = pairs or [(a, b) for a in columns for b in columns]
    unique = sorted({tuple(sorted(p)) for p in pairs})
    row = df.agg(*[_pair_corr(a, b).alias(f"c{i}") for i, (a, b) in enumerate(unique)])
    index = {p: i for i, p in enumerate(unique)}
    cells = [
        F.struct(
            F.lit(a).alias("feature_a"),
            F.lit(b).alias("feature_b"),
            _clamp(F.col(f"c{index[tuple(sorted((a, b)))]}")).alias("correlation"),
        )
        for a, b in pairs
    ]
    return row.select(F.explode(F.array(*cells)).alias("p")).select("p.*")


def target_correlations(df: DataFrame, target: str, features: list[str]) -> DataFrame:
    """Each feature's correlation with the target, rank 1.. by correlation descending, NULLs last."""
    pairs = correlation_pairs(df, features + [target], [(f, target) for f in features])
    w = Window.orderBy(F.desc_nulls_last("correlation"), F.asc("feature_a"))
    return pairs.select(
        F.col("feature_a").alias("feature"),
        "correlation",
        F.row_number().over(w).cast("int").alias("rank"),
    )
