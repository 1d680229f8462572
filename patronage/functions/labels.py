"""Labelling rules that turn scores and day counts into named classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Segment names for overall RFM score bands, lowest band first.
SEGMENT_NAMES = ("Low-Value", "Mid-Value", "High-Value")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def value_segment(score: str | Column, cuts: tuple[int, int] = (2, 4)) -> Column:
    """Scores up to cuts[0] are Low-Value, up to cuts[1] Mid-Value, above that High-Value."""
    s = _col(score)
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s > cuts[1], F.lit(SEGMENT_NAMES[2]))
        .when(s > cuts[0], F.lit(SEGMENT_NAMES[1]))
        .otherwise(F.lit(SEGMENT_NAMES[0]))
    )


def purchase_window_class(days: str | Column, cuts: tuple[int, int] = (20, 50)) -> Column:
    """2 when the next purchase comes within cuts[0] days, 1 within cuts[1], else 0 (never is 0)."""
    d = _col(days)
    return (
        F.when(d.isNull(), F.lit(0))
        .when(d <= cuts[0], F.lit(2))
        .when(d <= cuts[1], F.lit(1))
        .otherwise(F.lit(0))
        .cast("int")
    )


def yes_no_flag(text: str | Column) -> Column:
    """'Yes' to 1, 'No' to 0, anything else NULL."""
    t = _col(text)
    return F.when(t == "Yes", F.lit(1)).when(t == "No", F.lit(0)).cast("int")


def recode(column: str | Column, mapping: dict, output_type: str = "int") -> Column:
    """Map listed values to new ones; unlisted values pass through, cast to ``output_type`` (NULL if they
    do not fit), e.g. 'No'/'Yes' to 0/1 or cluster 0/1/2 to 'Low'/'Mid'/'High'."""
    c = _col(column)
    out = c.try_cast(output_type)
    for src, dst in reversed(list(mapping.items())):
        out = F.when(c == F.lit(src), F.lit(dst).cast(output_type)).otherwise(out)
    return out
