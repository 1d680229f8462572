"""Exact reporting jobs against their DuckDB statements on the sf0.01 tables."""

import pytest

from patronage.plans import accounts, reports
from tests.conftest import compare_with_sql, data_dir

CASES = [
    (reports.customer_rfm_measures, reports.CUSTOMER_RFM_MEASURES_SQL),
    (reports.country_rfm_summary, reports.COUNTRY_RFM_SUMMARY_SQL),
    (reports.monthly_customer_activity, reports.MONTHLY_CUSTOMER_ACTIVITY_SQL),
    (reports.country_revenue_top, reports.COUNTRY_REVENUE_TOP_SQL),
    (reports.invoice_preview, reports.INVOICE_PREVIEW_SQL),
    (reports.parse_invoice_dates, reports.PARSE_INVOICE_DATES_SQL),
    (reports.validate_invoice_lines, reports.VALIDATE_INVOICE_LINES_SQL),
    (accounts.active_projects, accounts.ACTIVE_PROJECTS_SQL),
    (accounts.account_project_revenue, accounts.ACCOUNT_PROJECT_REVENUE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, duck, job, sql):
    compare_with_sql(job(spark, data_dir()), duck, sql)
