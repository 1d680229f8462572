"""Column profiling: roles of columns and rates of a 0/1 target per value.

Both run as one aggregate over the table: the role pass counts distinct values and
parse failures for every column at once; the rate pass unpivots (attribute, value)
pairs with ``explode`` and groups once, instead of one pass per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.functions.numbers import PLAIN_NUMBER


def column_roles(df: DataFrame, target: str, max_levels: int = 5) -> DataFrame:
    """Per column but the target: distinct_values, parses and role.

    role is 'numeric' when every non-null value reads as a plain number and there are
    more than ``max_levels`` distinct values, 'categorical' with at most ``max_levels``,
    else 'skipped'.
    """
    cols = [c for c in df.columns if c != target]
    aggs = []
    for c in cols:
        dtype = df.schema[c].dataType
        if isinstance(dtype, T.NumericType):
            fails = F.lit(0)
        else:
            fails = F.count_if(F.col(c).isNotNull() & ~F.col(c).cast("string").rlike(PLAIN_NUMBER))
        aggs += [F.count_distinct(F.col(c)).alias(f"d_{c}"), fails.alias(f"f_{c}")]
    row = df.agg(*aggs)
    cells = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"d_{c}").cast("long").alias("distinct_values"),
            (F.col(f"f_{c}") == 0).alias("parses"),
        )
        for c in cols
    ]
    out = row.select(F.explode(F.array(*cells)).alias("r")).select("r.*")
    role = (
        F.when(F.col("parses") & (F.col("distinct_values") > max_levels), F.lit("numeric"))
        .when(F.col("distinct_values") <= max_levels, F.lit("categorical"))
        .otherwise(F.lit("skipped"))
    )
    return out.withColumn("role", role)


def rate_by(df: DataFrame, dims: list[str], target: str, roles: dict[str, str] | None = None) -> DataFrame:
    """Rows and mean target per (attribute, value) of each dimension, value as text, NULL its own group."""
    cells = [
        F.struct(
            F.lit(d).alias("attribute"),
            F.col(d).cast("string").alias("value"),
        )
        for d in dims
    ]
    long = df.select(F.col(target).alias("_t"), F.explode(F.array(*cells)).alias("p")).select("p.*", "_t")
    out = long.groupBy("attribute", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("_t").alias("rate")
    )
    if roles is not None:
        mapping = F.create_map(*[x for k, v in roles.items() for x in (F.lit(k), F.lit(v))])
        out = out.withColumn("role", mapping[F.col("attribute")])
    return out
