"""More exact jobs against their DuckDB statements on the sf0.01 tables."""

import pytest

from patronage.plans import lifetime_value, next_purchase
from tests.conftest import compare_with_sql, data_dir


@pytest.mark.parametrize(
    "job,sql",
    [
        (lifetime_value.ltv_future_revenue, lifetime_value.LTV_FUTURE_REVENUE_SQL),
        (next_purchase.next_purchase_labels, next_purchase.NEXT_PURCHASE_LABELS_SQL),
    ],
    ids=["ltv_future_revenue", "next_purchase_labels"],
)
def test_periods_ignore_session_time_zone(spark, duck, job, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        compare_with_sql(job(spark, data_dir()), duck, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
