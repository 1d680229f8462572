"""Offer uplift over a no-offer control group.

Per group (optionally within segments): conversion rate of each offer, its difference
``d`` from the control group's rate, and the extra orders and revenue that difference
implies. The control row is found in the same grouped aggregate and attached with a
window over the (few) offers of a segment, so the plan is one shuffle of the
recipients plus a tiny window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from patronage.functions import round_half_even, truncate_toward_zero


def offer_uplift(
    df: DataFrame,
    by: list[str] | None = None,
    offer: str = "offer",
    target: str = "conversion",
    control: str = "No Offer",
    order_value: float = 25.0,
) -> DataFrame:
    """Rows, conversion rate and uplift columns per (by..., offer) for non-control offers.

    order_uplift = d x the offer's own row count; revenue_uplift = order_uplift x order_value;
    conversion_uplift_pct = 100 x d. Uplift columns are rounded to 2 places (ties to even)
    and NULL when the group has no control rows.
    """
    by = by or []
    per = df.where(F.col(offer).isNotNull()).groupBy(*by, offer).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(target).alias("conversion_rate")
    )
    w = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    ctrl = F.max(F.when(F.col(offer) == control, F.col("conversion_rate"))).over(w)
    d = F.col("conversion_rate") - F.col("_ctrl")
    return (
        per.withColumn("_ctrl", ctrl)
        .where(F.col(offer) != control)
        .select(
            *by,
            offer,
            "rows",
            "conversion_rate",
            round_half_even(d * 100.0).alias("conversion_uplift_pct"),
            round_half_even(d * F.col("rows")).alias("order_uplift"),
            round_half_even(d * F.col("rows") * F.lit(order_value)).alias("revenue_uplift"),
        )
    )


def uptick(
    scored: DataFrame,
    offer: str = "offer",
    target: str = "conversion",
    prediction: str = "conversion_probability",
    control: str = "No Offer",
    order_value: int = 25,
) -> DataFrame:
    """Real and predicted extra orders and revenue per offer over a scored holdout.

    Orders = truncate(H x (offer mean - control mean)) where H is the whole holdout's
    row count, for the label and for the predicted probability. NULL without control rows.
    """
    per = scored.groupBy(offer).agg(
        F.count(F.lit(1)).alias("_n"), F.avg(target).alias("_real"), F.avg(prediction).alias("_pred")
    )
    w = Window.partitionBy(F.lit(0))
    per = per.withColumns(
        {
            "holdout_rows": F.sum("_n").over(w).cast("long"),
            "_creal": F.max(F.when(F.col(offer) == control, F.col("_real"))).over(w),
            "_cpred": F.max(F.when(F.col(offer) == control, F.col("_pred"))).over(w),
        }
    )
    real = truncate_toward_zero(F.col("holdout_rows") * (F.col("_real") - F.col("_creal")))
    pred = truncate_toward_zero(F.col("holdout_rows") * (F.col("_pred") - F.col("_cpred")))
    return (
        per.where(F.col(offer).isNotNull() & (F.col(offer) != control))
        .withColumns({"real_orders": real, "predicted_orders": pred})
        .select(
            offer,
            "holdout_rows",
            "real_orders",
            "predicted_orders",
            (F.col("real_orders") * order_value).cast("long").alias("real_revenue"),
            (F.col("predicted_orders") * order_value).cast("long").alias("predicted_revenue"),
        )
    )
