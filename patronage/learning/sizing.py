"""Partition counts sized to the data for iterative fits.

Model fitting and Lloyd rounds make many passes over the same input; each pass pays a
per-task cost. Sizing the input to about ``rows_per_partition`` rows per partition keeps
large inputs spread over the cluster while a small cohort runs as a few tasks instead of
one per shuffle partition.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from patronage.session import staged


def right_sized(df: DataFrame, rows_per_partition: int = 200_000) -> DataFrame:
    """``df`` computed once, staged in the work folder, and partitioned to its size."""
    table = staged(df)
    want = max(1, math.ceil(table.count() / rows_per_partition))
    have = table.rdd.getNumPartitions()
    if want < have:
        return table.coalesce(want)
    return staged(table.repartition(want)) if want > have else table
