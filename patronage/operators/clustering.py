"""Repeatable one-dimensional k-means, fitted with DataFrame aggregates.

Customer value tiers cluster one column at a time (recency, frequency, revenue,
future revenue, tenure, charges, purchase history). In one dimension a k-means
partition is a set of contiguous value ranges, so a fitted model is just k - 1 cut
points and scoring is a plain column expression inside generated code.

Fitting runs Lloyd's algorithm:

1. Each column is reduced to a staged ``(measure, value, weight)`` table of distinct
   non-null values; several columns are fitted together in the same passes.
2. Centres start at the ``(2i + 1) / 2k`` approximate quantiles of the distinct values,
   so they are spread over the range even when a few values dominate the counts. One
   more aggregate summarises each column into at most ``bins`` weighted bins (edges at
   approximate quantiles of the distinct values); Lloyd's algorithm runs on that bounded
   summary on the driver first. Then a windowed pass summarises values exactly between
   the cuts and in fine bins inside a narrow window around each cut; Lloyd on that lands
   within one fine bin of the exact fixed point, so the exact rounds below usually
   settle in one pass instead of dozens.
3. Each round assigns values by the midpoints between sorted centres and aggregates
   count, weighted sum, min and max per cluster: ``measures x k`` rows reach the driver.
4. The partition is stable when the new means keep every cluster's range on its own
   side of the new midpoints; an emptied cluster is re-seeded at the maximum of the
   widest cluster. A column with at most k distinct values gets one cluster per value.

The fixed point satisfies the k-means laws: contiguous ranges, every value nearest its
own cluster's mean, and ``min(k, distinct values)`` non-empty clusters, numbered by
ascending (or descending) mean. Nothing but those per-cluster summaries is collected.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.learning.sizing import right_sized


@dataclass
class ColumnClusters:
    """Fitted clusters of one column: sorted centres and the cuts between neighbours."""

    centers: list[float]
    cuts: list[float]
    descending: bool = False

    @property
    def k(self) -> int:
        return len(self.centers)

    def position(self, value: Column) -> Column:
        """0-based position of the value's cluster in ascending centre order."""
        pos = F.lit(0)
        for c in self.cuts:
            pos = pos + (value > F.lit(c)).cast("int")
        return F.when(value.isNull(), F.lit(None)).otherwise(pos).cast("int")

    def rank(self, value: Column) -> Column:
        """Cluster number: ascending mean order, or descending when fitted that way."""
        pos = self.position(value)
        return (F.lit(self.k - 1) - pos).cast("int") if self.descending else pos


@dataclass
class ClusterModel:
    """Fitted one-dimensional clusters for several columns."""

    columns: dict[str, ColumnClusters] = field(default_factory=dict)
    rounds: int = 0

    def rank(self, column: str, value: Column | None = None) -> Column:
        return self.columns[column].rank(F.col(column) if value is None else value)

    def transform(self, df: DataFrame, output: dict[str, str]) -> DataFrame:
        """Add one cluster-number column per entry of ``output`` (input column -> output name)."""
        return df.withColumns({out: self.rank(col) for col, out in output.items()})

    def to_json(self) -> str:
        return json.dumps(
            {
                name: {"centers": c.centers, "cuts": c.cuts, "descending": c.descending}
                for name, c in self.columns.items()
            }
        )

    @classmethod
    def from_json(cls, text: str) -> "ClusterModel":
        raw = json.loads(text)
        return cls({n: ColumnClusters(v["centers"], v["cuts"], v["descending"]) for n, v in raw.items()})


class ValueClusterer:
    """Estimator for :class:`ClusterModel`.

    ``k`` may be one number for all columns or a dict per column; ``descending`` names
    columns whose clusters are numbered from the highest mean down.
    """

    def __init__(
        self,
        k: int | dict[str, int],
        descending: tuple[str, ...] = (),
        max_rounds: int = 500,
        bins: int = 256,
        refinements: int = 4,
        fine: int = 2048,
        method: str = "lloyd",
        seed: int = 0,
    ):
        if method not in ("lloyd", "mllib"):
            raise ValueError("method is 'lloyd' or 'mllib'")
        self.method = method
        self.seed = seed
        self.k = k
        self.descending = set(descending)
        self.max_rounds = max_rounds
        self.bins = bins
        self.refinements = refinements
        self.fine = fine

    def _k(self, column: str) -> int:
        return self.k[column] if isinstance(self.k, dict) else self.k

    def fit(self, df: DataFrame, columns: list[str]) -> ClusterModel:
        if self.method == "mllib":
            return self._fit_mllib(df, columns)
        spark = df.sparkSession
        stacked = df.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
                        for c in columns
                    ]
                )
            ).alias("m")
        ).select("m.measure", "m.value")
        values = right_sized(
            stacked.where(F.col("value").isNotNull() & ~F.isnan("value"))
            .groupBy("measure", "value")
            .agg(F.count(F.lit(1)).cast("double").alias("weight"))
        )
        return self._fit_values(spark, values, columns)

    def _fit_values(self, spark: SparkSession, values: DataFrame, columns: list[str]) -> ClusterModel:
        probs = {c: [(2 * i + 1) / (2 * self._k(c)) for i in range(self._k(c))] for c in columns}
        edge_probs = [j / self.bins for j in range(1, self.bins)]
        summary = {
            r["measure"]: r
            for r in values.groupBy("measure")
            .agg(
                F.count(F.lit(1)).alias("distinct"),
                F.min("value").alias("lo"),
                F.max("value").alias("hi"),
                *[
                    F.percentile_approx(
                        F.when(F.col("measure") == c, F.col("value")), F.lit(probs[c]), 10000
                    ).alias(f"q_{i}")
                    for i, c in enumerate(columns)
                ],
                *[
                    F.percentile_approx(
                        F.when(F.col("measure") == c, F.col("value")), F.lit(edge_probs), 10000
                    ).alias(f"e_{i}")
                    for i, c in enumerate(columns)
                ],
            )
            .collect()
        }
        centers: dict[str, list[float]] = {}
        small: list[str] = []
        for i, c in enumerate(columns):
            row = summary.get(c)
            if row is None:
                centers[c] = []
                continue
            if row["distinct"] <= self._k(c):
                small.append(c)
                continue
            centers[c] = sorted(set(float(x) for x in row[f"q_{i}"]))
            if len(centers[c]) < self._k(c):
                centers[c] = _spread(centers[c], row["lo"], row["hi"], self._k(c))
        if small:
            for r in values.where(F.col("measure").isin(small)).select("measure", "value").collect():
                centers.setdefault(r["measure"], []).append(float(r["value"]))
            for c in small:
                centers[c] = sorted(centers[c])

        fitted: dict[str, ColumnClusters] = {}
        for c in small:
            fitted[c] = ColumnClusters(centers[c], _midpoints(centers[c]), c in self.descending)
        for c in columns:
            if not centers.get(c):
                fitted[c] = ColumnClusters([], [], c in self.descending)
        active = {c: centers[c] for c in columns if c not in fitted}
        if active:
            edges = {
                c: sorted(set(float(x) for x in summary[c][f"e_{i}"]))
                for i, c in enumerate(columns)
                if c in active
            }
            for c, bins in self._bin_summary(values, edges).items():
                active[c] = _lloyd_on_bins(active[c], bins)
            for _ in range(self.refinements):
                moved = self._refine(values, active)
                if not moved:
                    break
        rounds = 0
        while active and rounds < self.max_rounds:
            rounds += 1
            stats = self._round(values, active)
            for c in list(active):
                rows = sorted(stats.get(c, []), key=lambda r: r[0])
                by_pos = {r[0]: r for r in rows}
                if len(by_pos) < len(active[c]):
                    active[c] = _reseed(active[c], by_pos)
                    continue
                new = [by_pos[p][2] / by_pos[p][1] for p in range(len(active[c]))]
                lows = [by_pos[p][3] for p in range(len(new))]
                highs = [by_pos[p][4] for p in range(len(new))]
                new_cuts = _midpoints(new)
                if all(highs[j] <= new_cuts[j] <= lows[j + 1] for j in range(len(new_cuts))):
                    final_cuts = [
                        new_cuts[j] if new_cuts[j] < lows[j + 1] else highs[j] for j in range(len(new_cuts))
                    ]
                    fitted[c] = ColumnClusters(new, final_cuts, c in self.descending)
                    del active[c]
                else:
                    active[c] = new
        if active:
            raise RuntimeError(f"clustering of {sorted(active)} did not settle in {self.max_rounds} rounds")
        return ClusterModel(fitted, rounds)

    def _fit_mllib(self, df: DataFrame, columns: list[str]) -> ClusterModel:
        """MLlib KMeans (k-means|| start) per column; centres depend on the partitioning."""
        from pyspark.ml.clustering import KMeans
        from pyspark.ml.feature import VectorAssembler

        fitted: dict[str, ColumnClusters] = {}
        for c in columns:
            data = right_sized(
                VectorAssembler(inputCols=[c], outputCol="_v").transform(
                    df.select(F.col(c).cast("double").alias(c)).where(F.col(c).isNotNull() & ~F.isnan(c))
                )
            )
            model = KMeans(k=self._k(c), seed=self.seed, featuresCol="_v", maxIter=self.max_rounds).fit(data)
            centers = sorted(float(v[0]) for v in model.clusterCenters())
            fitted[c] = ColumnClusters(centers, _midpoints(centers), c in self.descending)
        return ClusterModel(fitted, 0)

    @staticmethod
    def _bin_summary(values: DataFrame, edges: dict[str, list[float]]) -> dict[str, list[tuple[float, float]]]:
        """Weight and mean of each bin between consecutive edges; ``measures x bins`` rows.

        Bins are assigned with MLlib's Bucketizer (a binary search per value on the JVM).
        """
        from functools import reduce

        from pyspark.ml.feature import Bucketizer

        parts = []
        for c, e in edges.items():
            splits = [-float("inf")] + list(e) + [float("inf")]
            b = Bucketizer(splits=splits, inputCol="value", outputCol="bin", handleInvalid="keep")
            parts.append(b.transform(values.where(F.col("measure") == c)))
        rows = (
            reduce(DataFrame.unionByName, parts)
            .groupBy("measure", "bin")
            .agg(F.sum("weight").alias("n"), F.sum(F.col("weight") * F.col("value")).alias("s"))
            .collect()
        )
        out: dict[str, list[tuple[float, float]]] = {}
        for r in rows:
            out.setdefault(r["measure"], []).append((r["s"] / r["n"], r["n"]))
        return out

    def _refine(self, values: DataFrame, active: dict[str, list[float]]) -> bool:
        """One summary pass around the current cuts, then Lloyd on it; True if a cut left its window.

        Each cut gets a window of a quarter of its centre gap on either side, split into
        ``fine`` equal bins; values between windows are totalled per gap. While the cuts
        stay inside their windows those totals are exact, so Lloyd on the summary lands
        within one fine bin of the exact fixed point. ``measures x (k + fine x (k - 1))``
        rows reach the driver.
        """
        v = F.col("value")
        key = None
        wins: dict[str, list[tuple[float, float]]] = {}
        for c, centers in active.items():
            if len(centers) < 2:
                continue
            cuts = _midpoints(centers)
            win = [
                (cut - (centers[j + 1] - centers[j]) / 4.0, cut + (centers[j + 1] - centers[j]) / 4.0)
                for j, cut in enumerate(cuts)
            ]
            wins[c] = win
            gap = F.lit(0)
            for lo, hi in win:
                gap = gap + (v > F.lit(hi)).cast("int")
            cell = F.struct(F.lit(-1).alias("w"), gap.alias("b"))
            for j in reversed(range(len(win))):
                lo, hi = win[j]
                fine_bin = F.least(F.floor((v - F.lit(lo)) / F.lit(hi - lo) * self.fine), F.lit(self.fine - 1))
                cell = F.when(
                    (v >= F.lit(lo)) & (v <= F.lit(hi)),
                    F.struct(F.lit(j).alias("w"), fine_bin.cast("int").alias("b")),
                ).otherwise(cell)
            key = F.when(F.col("measure") == c, cell) if key is None else key.when(F.col("measure") == c, cell)
        if key is None:
            return False
        rows = (
            values.where(F.col("measure").isin(list(wins)))
            .withColumn("cell", key)
            .groupBy("measure", "cell")
            .agg(F.sum("weight").alias("n"), F.sum(F.col("weight") * F.col("value")).alias("s"))
            .collect()
        )
        points: dict[str, list[tuple[float, float]]] = {}
        for r in rows:
            points.setdefault(r["measure"], []).append((r["s"] / r["n"], r["n"]))
        moved = False
        for c, pts in points.items():
            new = _lloyd_on_bins(active[c], pts)
            cuts = _midpoints(new)
            if len(new) != len(active[c]) or any(not (lo < cut < hi) for cut, (lo, hi) in zip(cuts, wins[c])):
                moved = True
            active[c] = new
        return moved

    @staticmethod
    def _round(values: DataFrame, active: dict[str, list[float]]) -> dict[str, list[tuple]]:
        pos = None
        for c, centers in active.items():
            expr = ColumnClusters(centers, _midpoints(centers)).position(F.col("value"))
            pos = F.when(F.col("measure") == c, expr) if pos is None else pos.when(F.col("measure") == c, expr)
        rows = (
            values.where(F.col("measure").isin(list(active)))
            .withColumn("pos", pos)
            .groupBy("measure", "pos")
            .agg(
                F.sum("weight").alias("n"),
                F.sum(F.col("weight") * F.col("value")).alias("s"),
                F.min("value").alias("lo"),
                F.max("value").alias("hi"),
            )
            .collect()
        )
        out: dict[str, list[tuple]] = {}
        for r in rows:
            out.setdefault(r["measure"], []).append((r["pos"], r["n"], r["s"], r["lo"], r["hi"]))
        return out


def _lloyd_on_bins(centers: list[float], bins: list[tuple[float, float]], max_iter: int = 1000) -> list[float]:
    """Weighted Lloyd iterations on bin means (NumPy); a start for the exact rounds, not the answer."""
    pts = np.array(sorted(bins), dtype=float)
    x, w = pts[:, 0], pts[:, 1]
    cur = np.array(centers, dtype=float)
    for _ in range(max_iter):
        cuts = (cur[:-1] + cur[1:]) / 2.0
        idx = np.searchsorted(cuts, x, side="left")
        wts = np.bincount(idx, weights=w, minlength=len(cur))
        if np.any(wts == 0):
            break
        new = np.bincount(idx, weights=w * x, minlength=len(cur)) / wts
        if np.array_equal(new, cur):
            break
        cur = new
    return [float(c) for c in cur]


def _midpoints(centers: list[float]) -> list[float]:
    return [(a + b) / 2.0 for a, b in zip(centers, centers[1:])]


def _spread(centers: list[float], lo: float, hi: float, k: int) -> list[float]:
    """Fill up to k distinct starting centres when quantiles collide."""
    pts = set(centers) | {float(lo), float(hi)}
    step = (hi - lo) / (k + 1)
    i = 1
    while len(pts) < k and i <= k:
        pts.add(lo + i * step)
        i += 1
    out = sorted(pts)
    while len(out) > k:
        gaps = [(out[j + 1] - out[j], j) for j in range(len(out) - 1)]
        _, j = min(gaps)
        out.pop(j + 1 if j + 1 < len(out) - 1 else j)
    return out


def _reseed(centers: list[float], by_pos: dict[int, tuple]) -> list[float]:
    """Replace empty clusters with a centre at the top of the widest non-empty cluster."""
    kept = [(by_pos[p][2] / by_pos[p][1], by_pos[p]) for p in sorted(by_pos)]
    new = [m for m, _ in kept]
    missing = len(centers) - len(new)
    widths = sorted(((r[4] - r[3], r[4]) for _, r in kept), reverse=True)
    for width, top in widths[:missing]:
        if width > 0:
            new.append(top)
    return sorted(set(new))
