"""Forecasts, cohort reports, churn accuracy and offer recommendations: exact statements, hand-worked cases and laws."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from patronage.operators.lines import kept_lines
from patronage.operators.ranking import roc_auc
from patronage.plans import cohorts, forecasts, lifetime_value, market_response, next_purchase
from patronage.sources import read_table
from tests.conftest import compare_with_sql, data_dir


def lines(spark, rows):
    """Kept lines from (customer, 'yyyy-mm-dd', revenue)."""
    raw = [("1", "A", None, 1, f"{day} 10:00:00", float(amount), c, "France", None) for c, day, amount in rows]
    schema = "invoice_no string, stock_code string, description string, quantity int, invoice_date string, unit_price double, customer_id long, country string, ingest_ts timestamp"
    return kept_lines(spark.createDataFrame(raw, schema))


def test_cohort_retention_matches_sql(spark, duck):
    rows = compare_with_sql(cohorts.cohort_retention(spark, data_dir()), duck, cohorts.COHORT_RETENTION_SQL)
    assert all(r[4] == 1 for r in rows if r[1] == 0)


def test_cohort_retention_shows_empty_months(spark):
    found = cohorts.retention_of(lines(spark, [(1, "2011-01-31", 5), (1, "2011-04-01", 7), (2, "2011-01-01", 1), (3, "2011-03-31", -2)]))
    rows = sorted((str(r[0]), *tuple(r)[1:]) for r in found.collect())
    assert rows == [
        ("2011-01-01", 0, 2, 2, 1.0, 6.0), ("2011-01-01", 1, 2, 0, 0.0, 0.0), ("2011-01-01", 2, 2, 0, 0.0, 0.0), ("2011-01-01", 3, 2, 1, 0.5, 7.0),
        ("2011-03-01", 0, 1, 1, 1.0, -2.0), ("2011-03-01", 1, 1, 0, 0.0, 0.0),
    ]
    assert cohorts.retention_of(lines(spark, [(1, "2011-01-31", 5)]).limit(0)).count() == 0


def test_segment_migration_counts_every_customer_once(spark):
    start, middle, end = cohorts.HALVES
    rows = [(1, "2011-01-05", 10), (1, "2011-07-05", 900), (2, "2011-01-06", 500), (3, "2011-08-01", 40), (4, "2012-01-01", 1), (2, "2011-05-31", -20)]
    found = cohorts.migration_between(lines(spark, rows).where(F.year("invoice_ts") == 2011), start, middle, end).collect()
    assert sum(r["customers"] for r in found) == 3
    assert sum(r["customers"] for r in found if r["from_segment"] is None) == 1 == sum(r["customers"] for r in found if r["to_segment"] is None)
    assert (sum(r["earlier_revenue"] for r in found), sum(r["later_revenue"] for r in found)) == (490, 940)


def test_customers_without_outcome_lines_have_churned(spark, duck):
    found = cohorts.customer_churn_from_lines(spark, data_dir()).collect()
    seen = duck.execute(f"SELECT count(*), count(*) FILTER (WHERE first_outcome_ts IS NULL) FROM ({next_purchase.NEXT_PURCHASE_LABELS_SQL})").fetchone()
    assert (sum(r["customers"] for r in found), sum(r["churned"] for r in found)) == seen


def test_roc_auc_is_the_share_of_ordered_pairs(spark):
    rng = random.Random(4)
    rows = [(g, rng.choice([0.0, 0.25, 0.5, 0.50001, 0.50002, 1.0, rng.random()]), rng.randrange(2)) for g in "ab" for _ in range(80)]
    rows += [("c", 0.5, 1), ("c", 0.7, 1)]
    found = dict(map(tuple, roc_auc(spark.createDataFrame(rows, "g string, s double, y int"), "s", "y", "g").collect()))
    for g in "ab":
        own = [r for r in rows if r[0] == g]
        pairs = [(p[1] > n[1]) + (p[1] == n[1]) / 2 for p, n in itertools.product(own, own) if p[2] == 1 and n[2] == 0]
        assert found[g] == pytest.approx(sum(pairs) / len(pairs))
    assert found["c"] is None


def test_recommended_offers_ignore_the_offer_received(spark):
    sent = read_table(spark, data_dir(), "campaign_recipients").dropDuplicates()
    split = sent.withColumn("split", F.lit("train"))
    model = market_response.ResponseModel.fit(split, rounds=10)
    found = {r["customer_id"]: r for r in market_response.recommended_offers(sent, model).collect()}
    assert len(found) == sent.count()
    for r in found.values():
        assert 0 <= r["control_probability"] <= r["recommended_probability"] <= 1
        assert r["expected_revenue_gain"] == pytest.approx(25 * (r["recommended_probability"] - r["control_probability"]))
    offers = [r[0] for r in sent.select("offer").distinct().collect()]
    turned = sent.withColumn("offer", F.element_at(F.lit(offers), (1 + F.col("customer_id") % len(offers)).cast("int")))
    assert {r["customer_id"]: r for r in market_response.recommended_offers(turned, model).collect()} == found
    own = model.score(sent.where("offer = 'No Offer'")).select("customer_id", "conversion_probability").collect()
    assert all(p == pytest.approx(found[c]["control_probability"]) for c, p in own)
    without = market_response.recommended_offers(sent.where("offer != 'No Offer'"), model).first()
    assert without["control_probability"] is None and without["expected_revenue_gain"] is None and without["recommended_offer"]


def test_purchase_forecast_uses_recent_lines_and_saves_its_model(spark, tmp_path):
    path = str(tmp_path / "forecast")
    found = forecasts.next_purchase_forecast(spark, data_dir(), rounds=5, model_path=path).collect()
    assert found and all(r["p0"] + r["p1"] + r["p2"] == pytest.approx(1) for r in found)
    assert all(r[f"p{r['predicted_class']}"] == max(r["p0"], r["p1"], r["p2"]) for r in found)
    assert spark.read.parquet(f"{path}/grid_scores").count() == 24
    again = forecasts.PeriodModel.load(spark, f"{path}/model")
    kept = kept_lines(read_table(spark, data_dir(), "invoice_lines"))
    current, _ = next_purchase.features_and_clusters(kept, forecasts.RECENT_START, forecasts.RECENT_END, forecasts.RECENT_END, clusters=again.clusters)
    assert {r["customer_id"]: r["p2"] for r in again.predict(current).collect()} == pytest.approx({r["customer_id"]: r["p2"] for r in found})


def test_backtest_covers_every_tested_customer(spark):
    found = forecasts.next_purchase_backtest(spark, data_dir(), rounds=5).collect()
    actual = {c: 0 for c in range(3)} | {r[0]: r[1] for r in next_purchase.next_purchase_features(spark, data_dir()).groupBy("window_class").count().collect()}
    assert len(found) == 9
    assert {c: sum(r["customers"] for r in found if r["window_class"] == c) for c in range(3)} == actual


def test_tier_forecast_scores_all_recent_customers(spark, duck):
    found = forecasts.ltv_tier_forecast(spark, data_dir(), rounds=5).collect()
    revenue = duck.execute(f"WITH {cohorts.KEPT_LINES_CTE} SELECT count(DISTINCT customer_id), sum(revenue) FROM kept WHERE invoice_ts >= '2011-09-01' AND invoice_ts < '2011-12-01'").fetchone()
    assert (len(found), sum(r["revenue"] for r in found)) == (revenue[0], pytest.approx(revenue[1]))
    assert {r["predicted_tier"] for r in found} <= {0, 1, 2}


def test_tier_accuracy_by_hand(spark):
    rows = [("train", 0, 0), ("train", 0, 1), ("train", 2, 2), ("test", 1, 0)]
    found = lifetime_value.tier_accuracy(spark.createDataFrame(rows, "split string, ltv_tier int, predicted_tier int")).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == {"train": (3, 2 / 3, 2 / 3), "test": (1, 0.0, 1.0)}
