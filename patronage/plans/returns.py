"""Finding the sale that each returned product came from, so that it can be charged to the period of that sale."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.lines import kept_lines
from patronage.sources import read_table

PRODUCT = ["customer_id", "stock_code"]
MATCHES = (
    "customer_id long, stock_code string, return_no string, return_ts timestamp_ntz, "
    "sale_no string, sale_ts timestamp_ntz, units long, days_kept long"
)


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sales and returns sorted by product and time in, matches out. Only the open sales of one product are held."""
    product, open_sales = None, []
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            key = row["customer_id"], row["stock_code"]
            if key != product:
                product, open_sales = key, []
            if not row["is_return"]:
                open_sales.append([row["invoice_no"], row["invoice_ts"], row["units"]])
                continue
            left, returned = -row["units"], (*key, row["invoice_no"], row["invoice_ts"])
            while left and open_sales:
                sale = open_sales[-1]
                units = min(left, sale[2])
                out.append((*returned, sale[0], sale[1], units, (row["invoice_ts"] - sale[1]).days))
                left -= units
                sale[2] -= units
                if not sale[2]:
                    open_sales.pop()
            if left:
                out.append((*returned, None, None, left, None))
        if out:
            types = [pa.int64(), pa.string(), pa.string(), pa.timestamp("us"), pa.string(), pa.timestamp("us"), pa.int64(), pa.int64()]
            names = [c.split()[0] for c in MATCHES.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)


def matched_returns(lines: DataFrame) -> DataFrame:
    """One row per return and sale that it took units from; units without a sale form a row of their own.

    Lines of one invoice, product and time are summed; a negative sum on an invoice that begins
    with 'C' is a return, a positive one on any other is a sale. A return takes from the latest
    sale not after it that has units left, then from the one before. Only products that a
    customer returned are sorted, and they stream through the tasks.
    """
    sums = lines.groupBy(*PRODUCT, "invoice_no", "invoice_ts").agg(F.sum("quantity").alias("units"))
    cancelled = F.coalesce(F.col("invoice_no").startswith("C"), F.lit(False))
    events = sums.withColumn("is_return", cancelled).where(((F.col("units") < 0) & cancelled) | ((F.col("units") > 0) & ~cancelled))
    returned = events.where("is_return").select(*PRODUCT).distinct()
    wanted = events.join(returned, PRODUCT, "left_semi")
    ordered = wanted.repartition(*PRODUCT).sortWithinPartitions(*PRODUCT, "invoice_ts", "is_return", "invoice_no")
    return ordered.mapInArrow(_match, MATCHES)


def returns_matched_to_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales that all returns of identified customers came from."""
    return matched_returns(kept_lines(read_table(spark, source_dir, "invoice_lines")))
