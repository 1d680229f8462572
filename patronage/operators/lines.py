"""Typing and filtering of raw invoice lines.

Every customer job starts here: the invoice date text is parsed, line revenue is
computed, and lines without a customer or a parseable time are left out. Repeated
lines stay (each one counts), and so do cancellations and negative prices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions import invoice_ts, line_revenue
from patronage.functions.dates import ntz_literal


def typed_lines(lines: DataFrame) -> DataFrame:
    """Raw lines plus ``invoice_ts`` (parsed invoice date) and ``revenue``.

    The parsed time comes out of a one-element generator. Filters on ``invoice_ts``
    (kept lines, periods) then read the parsed value: Catalyst cannot push a predicate
    on a generator's output below it, whereas through a plain projection it would
    inline the whole regex parse into every predicate and run it once per predicate.
    """
    return lines.withColumn("revenue", line_revenue()).select(
        "*", F.explode(F.array(invoice_ts("invoice_date"))).alias("invoice_ts")
    )


def kept_lines(lines: DataFrame, start=None, end=None) -> DataFrame:
    """Lines with a customer and a parseable invoice time, optionally within ``[start, end)``.

    ``customer_id IS NOT NULL`` and ``invoice_date IS NOT NULL`` are stated on the stored
    columns so they reach the Parquet scan as pushed filters.
    """
    out = typed_lines(
        lines.where(F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull())
    ).where(F.col("invoice_ts").isNotNull())
    return out.where(period(start, end)) if (start is not None or end is not None) else out


def period(start=None, end=None, ts: str = "invoice_ts") -> Column:
    """Half-open ``[start, end)`` predicate on a timestamp column; either bound may be open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(ts) >= ntz_literal(start))
    if end is not None:
        cond = cond & (F.col(ts) < ntz_literal(end))
    return cond


def validate_lines(lines: DataFrame) -> DataFrame:
    """Every raw line, typed, with ``is_cancellation`` and the reason it is unusable (or NULL).

    Reasons, first match wins: 'no_date' (date missing), 'bad_date' (date text fails to
    parse), 'no_customer' (guest line).
    """
    t = typed_lines(lines)
    reason = (
        F.when(F.col("invoice_date").isNull(), F.lit("no_date"))
        .when(F.col("invoice_ts").isNull(), F.lit("bad_date"))
        .when(F.col("customer_id").isNull(), F.lit("no_customer"))
    )
    return t.select(
        "invoice_no",
        "stock_code",
        "description",
        "quantity",
        "invoice_ts",
        "unit_price",
        "customer_id",
        "country",
        "ingest_ts",
        "revenue",
        F.coalesce(F.col("invoice_no").startswith("C"), F.lit(False)).alias("is_cancellation"),
        reason.alias("reject_reason"),
    )
