"""Hand-worked cases on small tables built by the tests, odd rows included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from patronage.functions import (
    invoice_date_format,
    invoice_ts,
)
from patronage.operators.cadence import day_gaps, gap_summary, purchase_days
from patronage.operators.clustering import ValueClusterer
from patronage.operators.correlation import correlation_pairs
from patronage.operators.lines import kept_lines
from patronage.operators.measures import customer_measures
from patronage.operators.periods import period_measures
from patronage.operators.profile import column_roles
from patronage.operators.quantiles import trim_above_quantile
from patronage.operators.uplift import offer_uplift, uptick
from patronage.plans.next_purchase import purchase_labels
from patronage.sources import INVOICE_LINES_SCHEMA

# Invoice lines made up for the test: three customers and one guest line.
LINES = [
    (1, "2011-03-01 00:00:00", 2, 5.00),
    (1, "2011-03-01 15:00:00", 1, 4.00),
    (1, "2011-03-11 10:00:00", 1, 10.00),
    (1, "2011-03-31 10:00:00", -1, 4.00),
    (1, "2011-04-30 10:00:00", 1, 10.00),
    (1, "2011-08-28 23:00:00", 1, 10.00),
    (1, "2011-09-18 09:00:00", 1, 7.00),
    (2, "2011-07-01 00:00:00", 1, 1.00),
    (2, "2011-07-03 00:00:00", 1, 1.00),
    (2, "2011-07-07 00:00:00", 1, 1.00),
    (2, "2011-07-13 00:00:00", 1, 1.00),
    (2, "2011-09-01 00:00:00", 1, 1.00),
    (3, "2011-08-30 01:00:00", 3, 0.00),
    (3, "2011-12-01 00:00:00", 1, 2.00),
    (None, "2011-08-31 12:00:00", 1, 9.00),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        (f"5{i:05d}", "A1", "THING", q, d, p, c, "United Kingdom", dt.datetime(2012, 1, 1))
        for i, (c, d, q, p) in enumerate(LINES)
    ]
    return spark.createDataFrame(rows, INVOICE_LINES_SCHEMA)


def test_recency_frequency_revenue(lines):
    kept = kept_lines(lines, dt.datetime(2011, 3, 1), dt.datetime(2011, 9, 1))
    got = {r["customer_id"]: r for r in customer_measures(kept).collect()}
    assert set(got) == {1, 2, 3}
    assert (got[1]["recency"], got[1]["frequency"], got[1]["revenue"]) == (1, 6, 40.0)
    assert (got[2]["recency"], got[2]["frequency"], got[2]["revenue"]) == (48, 4, 4.0)
    assert (got[3]["recency"], got[3]["frequency"], got[3]["revenue"]) == (0, 1, 0.0)


def test_next_purchase_labels_and_gaps(lines):
    kept = kept_lines(lines)
    labels = {
        r["customer_id"]: (r["days_to_next"], r["window_class"])
        for r in purchase_labels(kept, dt.datetime(2011, 3, 1), dt.datetime(2011, 9, 1), dt.datetime(2011, 12, 1)).collect()
    }
    assert labels == {1: (20, 2), 2: (50, 1), 3: (999, 0)}
    obs = kept.where(F.col("invoice_ts") < F.lit(dt.datetime(2011, 9, 1)))
    gaps = {r["customer_id"]: r for r in gap_summary(day_gaps(purchase_days(obs))).collect()}
    assert set(gaps) == {1, 2}
    assert (gaps[1]["gap_1"], gaps[1]["gap_2"], gaps[1]["gap_3"]) == (120, 150, 170)
    assert gaps[1]["gap_mean"] == 75.0 and gaps[1]["gap_std"] == pytest.approx(63.6396, abs=1e-4)
    assert (gaps[2]["gap_1"], gaps[2]["gap_2"], gaps[2]["gap_3"], gaps[2]["gap_mean"]) == (6, 10, 12, 6.0)
    assert gaps[2]["gap_std"] is None


def test_future_revenue_cohort(lines):
    m = period_measures(kept_lines(lines), dt.datetime(2011, 3, 1), dt.datetime(2011, 6, 1), dt.datetime(2011, 12, 1))
    assert [(r["customer_id"], r["future_revenue"]) for r in m.collect()] == [(1, 17.0)]


def test_campaign_uplift(spark):
    # Fourteen recipients made up for the test.
    rows = [("No Offer", 1)] + [("No Offer", 0)] * 3 + [("Discount", 1)] * 3 + [("Discount", 0)] * 2
    rows += [("Buy One Get One", 1)] + [("Buy One Get One", 0)] * 4
    df = spark.createDataFrame([(i, o, c) for i, (o, c) in enumerate(rows)], "customer_id long, offer string, conversion int")
    got = {r["offer"]: r for r in offer_uplift(df).collect()}
    assert (got["Discount"]["conversion_uplift_pct"], got["Discount"]["order_uplift"], got["Discount"]["revenue_uplift"]) == (35.0, 1.75, 43.75)
    assert (got["Buy One Get One"]["conversion_uplift_pct"], got["Buy One Get One"]["order_uplift"]) == (-5.0, -0.25)
    assert got["Buy One Get One"]["revenue_uplift"] == -6.25
    up = {r["offer"]: r for r in uptick(df.withColumn("conversion_probability", F.col("conversion").cast("double"))).collect()}
    assert (up["Discount"]["real_orders"], up["Discount"]["real_revenue"]) == (4, 100)
    assert (up["Buy One Get One"]["real_orders"], up["Buy One Get One"]["real_revenue"]) == (0, 0)


def test_uplift_without_control_is_null(spark):
    df = spark.createDataFrame([(1, "Discount", 1)], "customer_id long, offer string, conversion int")
    r = offer_uplift(df).first()
    assert r["conversion_uplift_pct"] is None and r["order_uplift"] is None


def test_exact_trim(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (10.0,)], "v double")
    assert sorted(r[0] for r in trim_above_quantile(df, "v").collect()) == [1.0, 2.0]
    same = spark.createDataFrame([(5.0,), (5.0,), (5.0,)], "v double")
    assert trim_above_quantile(same, "v").count() == 0


def test_invoice_date_parsing(spark):
    texts = ["8/1/2011 9:07", "12/31/2010 23:59", "2010-12-13 12:21:00", " 8/1/2011 9:07", "13/1/2011 9:07", "2011-02-30 10:00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(invoice_ts("t").alias("ts"), invoice_date_format("t").alias("f")).collect()
    assert got[0]["ts"] == dt.datetime(2011, 8, 1, 9, 7) and got[0]["f"] == "us"
    assert got[1]["ts"] == dt.datetime(2010, 12, 31, 23, 59)
    assert got[2]["ts"] == dt.datetime(2010, 12, 13, 12, 21) and got[2]["f"] == "iso"
    assert all(r["ts"] is None and r["f"] is None for r in got[3:])


def test_one_dimensional_clusters(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 50, 51, 100, 101)], "v double")
    asc = ValueClusterer(3).fit(df, ["v"])
    desc = ValueClusterer(3, descending=("v",)).fit(df, ["v"])
    assert [r[0] for r in df.select(asc.rank("v")).collect()] == [0, 0, 1, 1, 2, 2]
    assert [r[0] for r in df.select(desc.rank("v")).collect()] == [2, 2, 1, 1, 0, 0]
    mllib = ValueClusterer(3, method="mllib", seed=1).fit(df, ["v"])
    assert [r[0] for r in df.select(mllib.rank("v")).collect()] == [0, 0, 1, 1, 2, 2]
    few = spark.createDataFrame([(1.0,), (1.0,), (7.0,)], "v double")
    m = ValueClusterer(4).fit(few, ["v"])
    assert m.columns["v"].k == 2


def test_roles_and_constant_correlation(spark):
    df = spark.createDataFrame(
        [(f"c{i}", i % 5, f"{i % 6}", "x" if i == 0 else str(i % 6), 1.0, "Yes") for i in range(12)],
        "id string, five int, six string, six_x string, const double, churn string",
    )
    roles = {r["column_name"]: r["role"] for r in column_roles(df, "churn").collect()}
    assert roles == {"id": "skipped", "five": "categorical", "six": "numeric", "six_x": "skipped", "const": "categorical"}
    corr = {(r[0], r[1]): r[2] for r in correlation_pairs(df.withColumn("f", F.col("five").cast("double")), ["f", "const"]).collect()}
    assert corr[("f", "const")] is None and corr[("f", "f")] == pytest.approx(1.0)
