"""Approximate jobs against exact answers computed in DuckDB, within each job's error bound."""

import math

from patronage.plans import lifetime_value, reports
from patronage.plans.duckdb_sql import KEPT_LINES_CTE
from tests.conftest import data_dir

PER_CUSTOMER = f"""WITH {KEPT_LINES_CTE},
per AS (
  SELECT customer_id, sum(revenue) AS revenue,
         arg_min(country, (-epoch_us(invoice_ts), country)) AS country
  FROM kept GROUP BY customer_id
)
SELECT country, revenue FROM per"""


def _within(value, sorted_vals, q, slack):
    n = len(sorted_vals)
    target = q * (n - 1)
    ranks = [i for i, v in enumerate(sorted_vals) if v == value]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= slack


def test_revenue_quantiles_rank_error(spark, duck):
    exact = {}
    for country, revenue in duck.execute(PER_CUSTOMER).fetchall():
        exact.setdefault(country, []).append(revenue)
    got = reports.approx_customer_revenue_quantiles(spark, data_dir()).collect()
    assert {r["country"] for r in got} == set(exact)
    for r in got:
        vals = sorted(exact[r["country"]])
        assert r["customers"] == len(vals)
        slack = max(1, 0.01 * len(vals))
        for name, q in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75), ("q99", 0.99)):
            assert any(math.isclose(r[name], v, rel_tol=1e-9, abs_tol=1e-6) and _within(v, vals, q, slack) for v in vals)


def test_monthly_distinct_error(spark, duck):
    sql = f"""WITH {KEPT_LINES_CTE}
    SELECT CAST(date_trunc('month', invoice_ts) AS DATE) AS month, country, count(DISTINCT customer_id) AS n
    FROM kept GROUP BY ALL"""
    exact = {(m, c): n for m, c, n in duck.execute(sql).fetchall()}
    got = {(r["month"], r["country"]): r["customers"] for r in reports.approx_monthly_distinct_customers(spark, data_dir()).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (1 if n < 20 else 0.05 * n)


def test_approx_trim_threshold(spark, duck):
    future = sorted(r[2] for r in duck.execute(lifetime_value.LTV_FUTURE_REVENUE_SQL).fetchall())
    kept = lifetime_value.approx_ltv_trim(spark, data_dir()).collect()
    n = len(future)
    # The threshold t is the smallest future revenue not kept; it must sit near the 0.99 rank.
    kept_vals = sorted(r["future_revenue"] for r in kept)
    t = min(v for v in future if v > kept_vals[-1]) if len(kept_vals) < n else math.inf
    assert len(kept_vals) == sum(1 for v in future if v < t)
    assert _within(t, future, 0.99, 0.005 * n + 1)
