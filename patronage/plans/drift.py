"""How far new subscribers differ from those that the churn model learnt from, attribute by attribute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.numbers import to_number
from patronage.operators.ranking import running_totals
from patronage.sources import read_table

NUMERIC = ["tenure", "monthly_charges", "total_charges"]


def _value_counts(known: DataFrame, new: DataFrame, attributes: list[str], numeric: list[str]) -> DataFrame:
    """(attribute, number, text, known, new): in how many rows of each table an attribute has a value."""

    def values(df: DataFrame, is_new: int) -> DataFrame:
        each = [
            F.struct(
                F.lit(c).alias("attribute"),
                (to_number(c) if c in numeric else F.lit(None).cast("double")).alias("number"),
                (F.lit(None) if c in numeric else F.col(c)).cast("string").alias("text"),
            )
            for c in attributes
        ]
        return df.dropDuplicates().select(F.explode(F.array(*each)).alias("v"), F.lit(is_new).alias("is_new")).select("v.*", "is_new")

    counts = values(known, 0).unionByName(values(new, 1)).groupBy("attribute", "number", "text")
    return counts.agg(F.sum(1 - F.col("is_new")).alias("known"), F.sum("is_new").alias("new"))


def drift_between(known: DataFrame, new: DataFrame, key: str = "customer_id", numeric: list[str] = NUMERIC) -> DataFrame:
    """One row per column of ``new`` but ``key``: how differently its values are spread in the two tables, from 0 to 1.

    Categories are compared by total variation, a null being a category too. Numbers are
    compared by the largest gap between the two distribution functions (Kolmogorov-Smirnov),
    which is null if a table has none. Exact copies of a row count once. Text that is no plain
    number is null in a numeric column.
    """
    attributes = [c for c in new.columns if c != key]
    counts = _value_counts(known, new, attributes, numeric)
    is_number = F.col("attribute").isin(numeric)
    missing = F.col("number").isNull() & F.col("text").isNull()
    when = lambda condition, c: F.sum(F.when(condition, F.col(c)).otherwise(0))
    totals = counts.groupBy("attribute").agg(
        F.sum("known").alias("all_known"),
        F.sum("new").alias("all_new"),
        when(missing, "known").alias("null_known"),
        when(missing, "new").alias("null_new"),
        when(~missing & (F.col("known") == 0), "new").alias("unseen"),
    )
    share = lambda c, known: F.try_divide(F.col(c), F.col(f"all_{known}").cast("double"))
    apart = counts.where(~is_number).join(F.broadcast(totals), "attribute").groupBy("attribute")
    categories = apart.agg((F.sum(F.abs(share("known", "known") - share("new", "new"))) / 2).alias("distance"))
    below = running_totals(counts.where(is_number & F.col("number").isNotNull()), "attribute", ["number"], {"known_below": "known", "new_below": "new"})
    numbers = F.broadcast(totals.withColumns({f"all_{t}": F.col(f"all_{t}") - F.col(f"null_{t}") for t in ("known", "new")}))
    gaps = below.join(numbers, "attribute").groupBy("attribute")
    distributions = gaps.agg(F.max(F.abs(share("known_below", "known") - share("new_below", "new"))).alias("distance"))
    return totals.join(categories.unionByName(distributions), "attribute", "left").select(
        "attribute",
        F.when(is_number, "numeric").otherwise("category").alias("kind"),
        "distance",
        share("null_known", "known").alias("null_share_known"),
        share("null_new", "new").alias("null_share_new"),
        F.when(~is_number, F.col("unseen")).alias("unseen_rows"),
    )


def new_subscriber_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drift of every attribute of the new subscribers from the labelled ones."""
    return drift_between(read_table(spark, source_dir, "subscribers"), read_table(spark, source_dir, "new_subscribers"))


NEW_SUBSCRIBER_DRIFT_SQL = r"""WITH texts AS (
  SELECT attribute, text, 0 AS is_new FROM (SELECT COLUMNS(* EXCLUDE (customer_id, churn))::VARCHAR FROM (SELECT DISTINCT * FROM subscribers))
  UNPIVOT INCLUDE NULLS (text FOR attribute IN (*))
  UNION ALL
  SELECT attribute, text, 1 FROM (SELECT COLUMNS(* EXCLUDE (customer_id))::VARCHAR FROM (SELECT DISTINCT * FROM new_subscribers))
  UNPIVOT INCLUDE NULLS (text FOR attribute IN (*))
),
typed AS (
  SELECT attribute, is_new, attribute IN ('tenure', 'monthly_charges', 'total_charges') AS numeric,
         CASE WHEN numeric THEN TRY_CAST(nullif(trim(text), '') AS DOUBLE)::VARCHAR ELSE text END AS value
  FROM texts
),
counts AS (
  SELECT attribute, numeric, value, count(*) FILTER (is_new = 0) AS k, count(*) FILTER (is_new = 1) AS n FROM typed GROUP BY ALL
),
shares AS (
  SELECT *, k / sum(k) OVER a AS k_share, n / sum(n) OVER a AS n_share,
         CASE WHEN numeric AND value IS NOT NULL THEN abs(
           sum(k) OVER v / nullif(sum(k) FILTER (value IS NOT NULL) OVER a, 0) - sum(n) OVER v / nullif(sum(n) FILTER (value IS NOT NULL) OVER a, 0)
         ) END AS gap
  FROM counts
  WINDOW a AS (PARTITION BY attribute), v AS (PARTITION BY attribute ORDER BY CASE WHEN numeric THEN value::DOUBLE END NULLS LAST)
)
SELECT attribute, CASE WHEN numeric THEN 'numeric' ELSE 'category' END AS kind,
       CASE WHEN numeric THEN max(gap) ELSE sum(abs(k_share - n_share)) / 2 END AS distance,
       coalesce(sum(k_share) FILTER (value IS NULL), 0) AS null_share_known,
       coalesce(sum(n_share) FILTER (value IS NULL), 0) AS null_share_new,
       CASE WHEN NOT numeric THEN CAST(coalesce(sum(n) FILTER (value IS NOT NULL AND k = 0), 0) AS BIGINT) END AS unseen_rows
FROM shares GROUP BY attribute, numeric"""
