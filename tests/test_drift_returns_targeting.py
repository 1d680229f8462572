"""Drift of new subscribers, returns matched to sales, and the targeting curve: statements, brute force and laws."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from patronage.operators.ranking import running_totals
from patronage.plans import drift, market_response, returns
from patronage.sources import read_table
from tests.conftest import compare_with_sql, data_dir


def test_running_totals_do_not_depend_on_the_ranges(spark):
    rng = random.Random(1)
    rows = [(g, i, rng.randrange(9)) for g in "ab" for i in range(200)]
    rng.shuffle(rows)
    found = running_totals(spark.createDataFrame(rows, "g string, i int, v int").repartition(5), "g", ["i"], {"total": "v"}).collect()
    assert len(found) == 400
    assert all(r["total"] == sum(v for g, i, v in rows if g == r["g"] and i <= r["i"]) for r in found)


def test_drift_matches_sql(spark, duck):
    rows = compare_with_sql(drift.new_subscriber_drift(spark, data_dir()), duck, drift.NEW_SUBSCRIBER_DRIFT_SQL)
    assert all(0 <= r[2] <= 1 for r in rows)


def test_drift_of_equal_disjoint_and_missing_values(spark):
    schema = "customer_id string, plan string, tenure int, total_charges string"
    known = spark.createDataFrame([("1", "a", 1, "5"), ("2", "a", 2, " "), ("3", None, 3, "7.5"), ("3", None, 3, "7.5")], schema)
    new = spark.createDataFrame([("8", "b", 10, " "), ("9", None, 2, "")], schema)
    found = {r["attribute"]: tuple(r)[2:] for r in drift.drift_between(known, new).collect()}
    assert found["plan"] == (pytest.approx((2 / 3 + 1 / 2 + 1 / 6) / 2), pytest.approx(1 / 3), 0.5, 1)
    assert found["tenure"] == (0.5, 0, 0, None)
    assert found["total_charges"] == (None, pytest.approx(1 / 3), 1, None)
    assert all(r["distance"] == 0 for r in drift.drift_between(known, known).collect())
    assert drift.drift_between(known.limit(0), new.limit(0)).count() == 0


def _brute_force(events):
    """Each return looks through all sales of its product for the latest one with units left."""
    sums = {}
    for customer, stock, invoice, ts, quantity in events:
        sums[customer, stock, invoice, ts] = sums.get((customer, stock, invoice, ts), 0) + quantity
    left = {k: q for k, q in sums.items() if q > 0 and not k[2].startswith("C")}
    out = []
    for key in sorted((k for k, q in sums.items() if q < 0 and k[2].startswith("C")), key=lambda k: (k[3], k[2])):
        need = -sums[key]
        for sale in sorted((k for k in left if k[:2] == key[:2] and k[3] <= key[3]), key=lambda k: (k[3], k[2]), reverse=True):
            units = min(need, left[sale])
            if units:
                out.append((*key, sale[2], sale[3], units, (key[3] - sale[3]).days))
                left[sale] -= units
                need -= units
        if need:
            out.append((*key, None, None, need, None))
    return out


def test_returns_match_a_search_through_all_sales(spark):
    rng = random.Random(6)
    events = []
    for i in range(600):
        invoice = rng.choice(["", "", "C"]) + str(rng.randrange(40))
        quantity = rng.randrange(1, 9) * (-1 if invoice[0] == "C" or rng.random() < 0.05 else 1)
        events.append((rng.randrange(3), rng.choice("ab"), invoice, dt.datetime(2011, 1, 1 + rng.randrange(25), rng.choice([8, 17])), quantity))
    lines = spark.createDataFrame(events, "customer_id long, stock_code string, invoice_no string, invoice_ts timestamp_ntz, quantity int")
    order = lambda r: tuple((v is None, v) for v in r)
    want = sorted(_brute_force(events), key=order)
    assert sorted(map(tuple, returns.matched_returns(lines).collect()), key=order) == want and len(want) > 50
    assert returns.matched_returns(lines.limit(0)).count() == 0


def test_all_returned_units_are_accounted_for(spark, duck):
    found = returns.returns_matched_to_sales(spark, data_dir()).agg(F.sum("units"), F.count("sale_no"), F.min("days_kept")).first()
    assert found[0] > 0 and found[1] > 0 and found[2] >= 0


def test_targeting_curve_covers_the_holdout(spark):
    split = market_response.holdout_split(read_table(spark, data_dir(), "campaign_recipients"), "customer_id", 0.2, 56)
    model = market_response.ResponseModel.fit(split, rounds=5)
    holdout = split.where("split = 'test'")
    rows = market_response.targeting_curve(holdout, model).orderBy("offer", "tenth").collect()
    people = {r["offer"]: (r["n"], r["won"]) for r in holdout.dropDuplicates().groupBy("offer").agg(F.count("*").alias("n"), F.sum("conversion").alias("won")).collect()}
    n_control, won_control = people["No Offer"]
    assert {r["offer"] for r in rows} == {o for o in people if o not in (None, "No Offer")}
    for offer in {r["offer"] for r in rows}:
        own = [r for r in rows if r["offer"] == offer]
        sizes = [r["treated"] + r["control"] for r in own]
        gains = [r["mean_predicted_gain"] for r in own]
        assert [r["tenth"] for r in own] == list(range(1, 11)) and sizes == sorted(sizes, reverse=True) and sizes[0] - sizes[-1] <= 1
        assert all(a >= b - 1e-12 for a, b in zip(gains, gains[1:]))
        n, won = people[offer]
        assert (sum(r["treated"] for r in own), sum(r["control"] for r in own)) == (n, n_control)
        assert own[-1]["gain_so_far"] == pytest.approx(won / n - won_control / n_control)
