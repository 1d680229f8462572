"""Running totals over sorted rows, and measures of how well scores rank rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from patronage.session import staged

BANDS = 1 << 14


def roc_auc(scored: DataFrame, score: str, label: str, by: str) -> DataFrame:
    """(``by``, roc_auc): the share of (1, 0) pairs of a group in which the row labelled 1 scores higher, ties counting half.

    Scores are probabilities. Rows are first counted per distinct score. Running totals go
    over at most ``BANDS`` score bands of a group and then over the scores inside each band,
    so no task sorts a whole group. The result is exact, and null where a label does not occur.
    """
    band = F.floor(F.col(score) * BANDS).alias("band")
    each = scored.where(F.col(score).isNotNull() & F.col(label).isNotNull()).groupBy(by, band, F.col(score).alias("s"))
    counts = each.agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    before = Window.partitionBy(by).orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = counts.groupBy(by, "band").agg(F.sum("neg").alias("n")).select(by, "band", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("lower"))
    inside = Window.partitionBy(by, "band").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("below", F.coalesce(F.sum("neg").over(inside), F.lit(0))).join(bands, [by, "band"])
    won = F.sum(F.col("pos") * (F.col("lower") + F.col("below") + F.col("neg") / 2))
    return ranked.groupBy(by).agg(F.try_divide(won, F.sum("pos") * F.sum("neg").cast("double")).alias("roc_auc"))


def running_totals(rows: DataFrame, by: str, order: list[str], totals: dict[str, str]) -> DataFrame:
    """``rows`` with the sums of columns over all rows of the same ``by`` up to and including each one, in ascending ``order``.

    ``totals`` maps each new column to the one it sums. Rows are sorted in ranges; totals go
    over the ranges and then over the rows of each range, so no task sorts a whole group.
    ``order`` must tell the rows of a group apart.
    """
    placed = staged(rows.repartitionByRange(by, *order).withColumn("_range", F.spark_partition_id()))
    before = Window.partitionBy(by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(by, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    ranges = placed.groupBy(by, "_range").agg(*[F.sum(c).alias(f"_{new}") for new, c in totals.items()])
    ranges = ranges.withColumns({f"_{new}": F.coalesce(F.sum(f"_{new}").over(before), F.lit(0)) for new in totals})
    summed = placed.join(ranges, [by, "_range"]).withColumns({new: F.sum(c).over(inside) + F.col(f"_{new}") for new, c in totals.items()})
    return summed.select(*rows.columns, *totals)
