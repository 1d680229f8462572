"""Purchase cadence: purchase days, the gaps between them and line order per customer.

Windows here never partition raw lines by customer alone. Lines are first reduced
to distinct (customer, day) rows, whose count per customer is bounded by the calendar,
so a wholesale account holding a large share of all lines still yields a small window
partition. Line-level numbering is done in three bounded levels (day, time, line).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def purchase_days(kept: DataFrame) -> DataFrame:
    """Distinct (customer_id, purchase_day) of kept lines; a partial aggregate, not a sort."""
    return kept.select("customer_id", F.to_date("invoice_ts").alias("purchase_day")).distinct()


def day_gaps(days: DataFrame, n: int = 3) -> DataFrame:
    """Adds day_index (1..) and gap_1..gap_n: calendar days back to the 1st..nth earlier purchase day."""
    w = Window.partitionBy("customer_id").orderBy("purchase_day")
    cols = {"day_index": F.row_number().over(w).cast("int")}
    for i in range(1, n + 1):
        cols[f"gap_{i}"] = F.datediff(F.col("purchase_day"), F.lag("purchase_day", i).over(w)).cast("int")
    return days.withColumns(cols)


def gap_summary(gaps: DataFrame, n: int = 3) -> DataFrame:
    """Per customer with at least n + 1 purchase days: the latest day's gaps, and mean and
    sample std of gap_1 over every day that has n earlier ones.

    Days lacking an n-th earlier day are dropped first, so the first n gaps of a customer
    never enter the statistics, and the latest gaps come from ``max_by`` in the same aggregate.
    """
    full = gaps.where(F.col(f"gap_{n}").isNotNull())
    latest = F.max_by(F.struct(*[F.col(f"gap_{i}") for i in range(1, n + 1)]), F.col("purchase_day"))
    return full.groupBy("customer_id").agg(
        latest.alias("_latest"),
        F.avg("gap_1").alias("gap_mean"),
        F.stddev_samp("gap_1").alias("gap_std"),
    ).select(
        "customer_id",
        *[F.col(f"_latest.gap_{i}").alias(f"gap_{i}") for i in range(1, n + 1)],
        "gap_mean",
        "gap_std",
    )


TIMELINE_ORDER = ("invoice_ts", "invoice_no", "stock_code", "quantity", "unit_price")


def purchase_timeline(kept: DataFrame) -> DataFrame:
    """Each kept line with its position ``seq`` (1..) per customer and days since the previous line.

    Positions are built in three levels so every window partition has a natural bound:
    lines sharing one invoice time are numbered among themselves; invoice times are
    numbered within their (customer, day); days are numbered over the customer's days.
    ``seq`` is the sum of the three offsets. The time and day levels are derived from
    the line-level window, so the lines are scanned and shuffled once and the three
    branches share that exchange.
    """
    lines = kept.withColumn("purchase_day", F.to_date("invoice_ts"))
    by_time = Window.partitionBy("customer_id", "invoice_ts")
    numbered = lines.withColumns(
        {
            "_line_no": F.row_number().over(by_time.orderBy(*TIMELINE_ORDER[1:])),
            "_n_ts": F.count(F.lit(1)).over(by_time),
        }
    )
    per_ts = numbered.where(F.col("_line_no") == 1).select("customer_id", "purchase_day", "invoice_ts", "_n_ts")
    wt = Window.partitionBy("customer_id", "purchase_day").orderBy("invoice_ts")
    ts_offsets = per_ts.select(
        "customer_id", "invoice_ts", (F.sum("_n_ts").over(wt) - F.col("_n_ts")).alias("_ts_offset")
    )
    per_day = per_ts.groupBy("customer_id", "purchase_day").agg(F.sum("_n_ts").alias("_n_day"))
    wd = Window.partitionBy("customer_id").orderBy("purchase_day")
    day_offsets = per_day.select(
        "customer_id",
        "purchase_day",
        (F.sum("_n_day").over(wd) - F.col("_n_day")).alias("_day_offset"),
        F.datediff(F.col("purchase_day"), F.lag("purchase_day", 1).over(wd)).cast("int").alias("_day_gap"),
    )
    out = numbered.join(ts_offsets, ["customer_id", "invoice_ts"]).join(day_offsets, ["customer_id", "purchase_day"])
    first_of_day = (F.col("_ts_offset") == 0) & (F.col("_line_no") == 1)
    return out.select(
        "customer_id",
        (F.col("_day_offset") + F.col("_ts_offset") + F.col("_line_no")).cast("long").alias("seq"),
        "invoice_ts",
        "invoice_no",
        "stock_code",
        "quantity",
        "unit_price",
        F.when(first_of_day, F.col("_day_gap")).otherwise(F.lit(0)).cast("int").alias("days_since_previous"),
    )
