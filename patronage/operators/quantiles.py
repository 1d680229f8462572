"""Exact and approximate quantiles that never hold a whole group in one task.

``percentile`` in Spark is exact but keeps every value of a group in memory in one
task. The exact path here is a selection by narrowing instead: each round counts
values per bucket inside the current bracket around the wanted rank (one aggregate,
``buckets`` rows per target back to the driver), and once a bracket holds at most
``max_collect`` values they are fetched and the order statistic is read off. The
driver only ever sees bounded summaries. Linear interpolation between the two order
statistics around ``q * (n - 1)`` follows the usual definition.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_GROUP = "_qgroup"


@dataclass
class _Target:
    tid: int
    group: object
    rank: int  # 0-based order statistic inside the group
    lo: float
    hi: float
    below: int  # values of the group strictly below ``lo``
    inside: int  # values of the group in [lo, hi]
    value: float | None = None


def exact_quantiles(
    df: DataFrame,
    column: str,
    probs: list[float],
    group: str | None = None,
    max_collect: int = 20000,
    buckets: int = 1024,
) -> dict[tuple[object, float], float | None]:
    """``{(group value, q): quantile}`` with linear interpolation; group value is None without ``group``."""
    data = df.select(
        (F.col(group) if group else F.lit(0)).alias(_GROUP), F.col(column).cast("double").alias("v")
    ).where(F.col("v").isNotNull() & ~F.isnan("v"))
    stats = data.groupBy(_GROUP).agg(
        F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")
    ).collect()
    targets: list[_Target] = []
    wanted: dict[tuple[object, float], tuple[int, int, float, object]] = {}
    for s in stats:
        for q in probs:
            pos = q * (s["n"] - 1)
            lo_r, hi_r = math.floor(pos), math.ceil(pos)
            ids = []
            for r in (lo_r, hi_r):
                targets.append(_Target(len(targets), s[_GROUP], r, s["lo"], s["hi"], 0, s["n"]))
                ids.append(len(targets) - 1)
            wanted[(s[_GROUP] if group else None, q)] = (ids[0], ids[1], pos - lo_r, s[_GROUP])
    spark = df.sparkSession
    open_targets = [t for t in targets]
    while open_targets:
        for t in open_targets:
            if t.lo == t.hi:
                t.value = t.lo
        open_targets = [t for t in open_targets if t.value is None]
        if not open_targets:
            break
        small = [t for t in open_targets if t.inside <= max_collect]
        big = [t for t in open_targets if t.inside > max_collect]
        if small:
            _collect_small(spark, data, small)
        if big:
            _narrow(spark, data, big, buckets)
        open_targets = [t for t in open_targets if t.value is None]
    out: dict[tuple[object, float], float | None] = {}
    for key, (a, b, frac, _) in wanted.items():
        va, vb = targets[a].value, targets[b].value
        out[key] = va + frac * (vb - va)
    if not stats:
        for q in probs:
            out[(None, q)] = None
    return out


def _target_frame(spark, targets: list[_Target]) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("tid", T.IntegerType()),
            T.StructField("tgroup", T.StringType()),
            T.StructField("tlo", T.DoubleType()),
            T.StructField("thi", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(
        [(t.tid, None if t.group is None else str(t.group), float(t.lo), float(t.hi)) for t in targets], schema
    )


def _join_targets(data: DataFrame, frame: DataFrame) -> DataFrame:
    # The targets table is tiny (a few rows per requested quantile), so it is broadcast.
    return data.join(
        F.broadcast(frame),
        (F.col(_GROUP).cast("string").eqNullSafe(F.col("tgroup")))
        & (F.col("v") >= F.col("tlo"))
        & (F.col("v") <= F.col("thi")),
    )


def _collect_small(spark, data: DataFrame, targets: list[_Target]) -> None:
    rows = _join_targets(data, _target_frame(spark, targets)).select("tid", "v").collect()
    per: dict[int, list[float]] = {}
    for r in rows:
        per.setdefault(r["tid"], []).append(r["v"])
    for t in targets:
        vals = sorted(per.get(t.tid, []))
        t.value = vals[t.rank - t.below]


def _narrow(spark, data: DataFrame, targets: list[_Target], buckets: int) -> None:
    joined = _join_targets(data, _target_frame(spark, targets))
    width = F.col("thi") - F.col("tlo")
    b = F.least(F.floor((F.col("v") - F.col("tlo")) / width * buckets), F.lit(buckets - 1)).cast("int")
    rows = (
        joined.groupBy("tid", b.alias("b"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
        .collect()
    )
    per: dict[int, list] = {}
    for r in rows:
        per.setdefault(r["tid"], []).append(r)
    for t in targets:
        below = t.below
        for r in sorted(per[t.tid], key=lambda r: r["b"]):
            if below + r["n"] > t.rank:
                t.lo, t.hi, t.below, t.inside = r["lo"], r["hi"], below, r["n"]
                break
            below += r["n"]


def trim_above_quantile(df: DataFrame, column: str, q: float = 0.99) -> DataFrame:
    """Rows whose value is strictly below the exact ``q`` quantile of the column."""
    threshold = exact_quantiles(df, column, [q])[(None, q)]
    if threshold is None:
        return df.limit(0)
    return df.where(F.col(column) < F.lit(threshold))


def approx_trim_above_quantile(df: DataFrame, column: str, q: float = 0.99, accuracy: int = 100000) -> DataFrame:
    """Rows below an approximate ``q`` quantile (Greenwald-Khanna, rank error <= n / accuracy).

    The threshold is a one-row aggregate attached with a broadcast cross join, so the
    whole plan stays lazy and distributed.
    """
    t = df.agg(F.percentile_approx(column, F.lit(q), accuracy).alias("_t"))
    return df.crossJoin(F.broadcast(t)).where(F.col(column) < F.col("_t")).drop("_t")
