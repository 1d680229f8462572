"""Column-level building blocks: parsing, arithmetic and labelling rules as Spark expressions."""

from patronage.functions.dates import (
    elapsed_days,
    invoice_date_format,
    invoice_ts,
    month_start,
)
from patronage.functions.labels import (
    purchase_window_class,
    recode,
    value_segment,
    yes_no_flag,
)
from patronage.functions.numbers import (
    line_revenue,
    round_half_even,
    to_number,
    truncate_toward_zero,
)

__all__ = [
    "elapsed_days",
    "invoice_date_format",
    "invoice_ts",
    "line_revenue",
    "month_start",
    "purchase_window_class",
    "recode",
    "round_half_even",
    "to_number",
    "truncate_toward_zero",
    "value_segment",
    "yes_no_flag",
]
