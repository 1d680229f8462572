"""Streaming jobs over files the test writes: results equal one batch, across a stop and restart."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from patronage.functions import invoice_ts
from patronage.operators.lines import kept_lines
from patronage.plans.segmentation import rfm_segments
from patronage.sources import INVOICE_LINES_SCHEMA
from patronage.streaming import invoices as inv
from tests.conftest import assert_same_rows


def _rows():
    # Invoice lines made up for the test, with a guest line, an unparseable date, an exact
    # repeat that arrives in a later file, and a line that arrives weeks after its invoice.
    base = dt.datetime(2011, 5, 1, 9, 0)
    rows = []
    for i in range(60):
        cust = 100 + (i % 7)
        ts = base + dt.timedelta(days=i * 3, hours=i % 5)
        rows.append((f"7{i:04d}", f"S{i % 9}", "ITEM", 1 + i % 4, ts.strftime("%-m/%-d/%Y %-H:%M"),
                     1.5 + (i % 3), cust, "France" if i % 4 == 0 else "Spain", ts + dt.timedelta(minutes=5)))
    rows.append(("79998", "S1", "ITEM", 2, "5/2/2011 10:00", 3.0, None, "Spain", base + dt.timedelta(hours=2)))
    rows.append(("79999", "S1", "ITEM", 2, "2011-13-40 10:00:00", 3.0, 101, "Spain", base + dt.timedelta(hours=3)))
    late = ("C80000", "S2", "ITEM", -1, "5/3/2011 11:00", 2.0, 102, "Spain", base + dt.timedelta(days=60))
    return rows, late


@pytest.fixture(scope="module")
def arrivals(spark, tmp_path_factory):
    rows, late = _rows()
    root = tmp_path_factory.mktemp("arrivals")
    chunks = [rows[:20], rows[20:40] + [rows[5]], rows[40:] + [late, rows[5]]]
    files = []
    for i, chunk in enumerate(chunks):
        out = str(root / f"chunk{i}")
        spark.createDataFrame(chunk, INVOICE_LINES_SCHEMA).coalesce(1).write.parquet(out)
        files.append([os.path.join(out, f) for f in os.listdir(out) if f.endswith(".parquet")][0])
    all_rows = spark.createDataFrame(rows + [rows[5], late, rows[5]], INVOICE_LINES_SCHEMA)
    return files, all_rows


def _feed(files, landing, upto):
    os.makedirs(landing, exist_ok=True)
    for i, f in enumerate(files[:upto]):
        target = os.path.join(landing, f"{i:03d}.parquet")
        if not os.path.exists(target):
            with open(f, "rb") as src, open(target, "wb") as dst:
                dst.write(src.read())


def _two_phases(spark, files, tmp, start):
    landing = str(tmp / "landing")
    _feed(files, landing, 1)
    inv.run_until_drained(start(landing))
    _feed(files, landing, 3)
    inv.run_until_drained(start(landing))
    inv.run_until_drained(start(landing))


def test_customer_measures_stream(spark, arrivals, tmp_path):
    files, all_rows = arrivals
    table, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    _two_phases(spark, files, tmp_path, lambda land: inv.stream_customer_measures(inv.invoice_stream(spark, land), table, ck))
    got = inv.read_customer_measures(spark, table)
    assert_same_rows(got.collect(), inv.batch_customer_measures(all_rows).collect())


def test_landing_dedups_exact_repeats(spark, arrivals, tmp_path):
    files, all_rows = arrivals
    clean, quarantine, ck = (str(tmp_path / n) for n in ("clean", "quarantine", "ck"))
    _two_phases(spark, files, tmp_path, lambda land: inv.land_invoice_lines(inv.invoice_stream(spark, land), clean, quarantine, ck))
    got = inv.read_clean_lines(spark, clean)
    expect = kept_lines(all_rows).select(*inv.CLEAN_COLUMNS).distinct()
    assert_same_rows(got.collect(), expect.collect())
    assert spark.read.parquet(quarantine).count() == 2


def test_daily_country_revenue_stream(spark, arrivals, tmp_path):
    files, all_rows = arrivals
    table, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    _two_phases(spark, files, tmp_path, lambda land: inv.stream_daily_country_revenue(inv.invoice_stream(spark, land), table, ck))
    got = inv.read_daily_country_revenue(spark, table)
    typed = all_rows.withColumn("ts", invoice_ts("invoice_date")).where(F.col("ts").isNotNull())
    expect = typed.groupBy(F.to_date("ts").alias("invoice_day"), "country").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("invoice_no").alias("invoices"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"),
    )
    assert_same_rows(got.collect(), expect.collect())


def test_rfm_segments_stream(spark, arrivals, tmp_path):
    files, all_rows = arrivals
    m, s, ck = (str(tmp_path / n) for n in ("m", "s", "ck"))
    _two_phases(spark, files, tmp_path, lambda land: inv.stream_rfm_segments(inv.invoice_stream(spark, land), m, s, ck))
    got = inv.read_segments(spark, s).select("customer_id", "recency", "frequency", "revenue")
    table, _ = rfm_segments(kept_lines(all_rows))
    assert_same_rows(got.collect(), table.select("customer_id", "recency", "frequency", "revenue").collect())
