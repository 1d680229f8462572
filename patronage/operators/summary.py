"""Ad hoc summaries: filter, group, aggregate, order and keep the top rows, all as Spark columns.

A question such as "the ten countries with the most revenue" is a filter, a grouping,
some aggregates and a top-n sort. Taking those as Column arguments keeps the work in
Catalyst (pushed filters, partial aggregates, a per-task top-n) with no query text to parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def adhoc_summary(
    df: DataFrame,
    metrics: dict[str, Column],
    by: list[str] | None = None,
    where: Column | None = None,
    order: list[Column] | None = None,
    limit: int | None = None,
    rank: str | None = "rank",
) -> DataFrame:
    """Aggregate ``metrics`` per ``by`` over rows matching ``where``; keep the first ``limit`` by ``order``.

    With ``rank`` set, the kept rows are numbered 1.. in ``order``; the numbering window
    runs over the already-limited rows only.
    """
    data = df.where(where) if where is not None else df
    out = data.groupBy(*(by or [])).agg(*[expr.alias(name) for name, expr in metrics.items()])
    if order:
        out = out.orderBy(*order)
        if limit is not None:
            out = out.limit(limit)
        if rank:
            out = out.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
    elif limit is not None:
        out = out.limit(limit)
    return out


def rank_by(df: DataFrame, metric: str, ascending: bool = True, start: int = 0, name: str = "rank",
            tie_break: list[str] | None = None) -> DataFrame:
    """Number the rows of a small summary by ``metric`` (missing values last), from ``start``.

    The window has no partition, so this is for summaries whose size is bounded (clusters,
    segments, countries, features), never for customer- or line-level tables.
    """
    order = F.asc_nulls_last(metric) if ascending else F.desc_nulls_last(metric)
    w = Window.orderBy(order, *[F.asc(c) for c in (tie_break or [])])
    return df.withColumn(name, (F.row_number().over(w) - 1 + start).cast("int"))
