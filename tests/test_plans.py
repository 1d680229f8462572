"""Plan checks: hot paths stay in the JVM, read pruned columns and never window over one partition."""

import re

import pytest

from patronage.plans import next_purchase, reports, segmentation
from tests.conftest import data_dir

JOBS = [
    segmentation.rfm_segmentation,
    reports.customer_rfm_measures,
    reports.country_rfm_summary,
    next_purchase.customer_purchase_timeline,
    next_purchase.customer_purchase_gaps,
    next_purchase.next_purchase_labels,
]


def _executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_discipline(spark, job):
    plan = _executed_plan(job(spark, data_dir()))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # Every window is partitioned (WindowExec prints: functions, partition spec, order spec).
    for line in plan.splitlines():
        m = re.search(r"Window \[.*?\], \[(.*?)\], \[", line)
        if m:
            assert m.group(1).strip(), line


def test_scan_is_pruned_and_filtered(spark):
    df = reports.customer_rfm_measures(spark, data_dir())
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(customer_id), IsNotNull(invoice_date)]" in plan
    assert "ReadSchema: struct<quantity:int,invoice_date:string,unit_price:double,customer_id:bigint>" in plan


def test_invoice_time_parsed_once_under_period_filters(spark):
    import datetime as dt

    from patronage.operators.lines import kept_lines
    from patronage.sources import read_table

    lines = read_table(spark, data_dir(), "invoice_lines")
    df = kept_lines(lines, dt.datetime(2011, 3, 1), dt.datetime(2011, 9, 1)).select("customer_id", "invoice_ts")
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    # One US and one ISO branch of the parse, not one copy per predicate.
    assert plan.count("try_make_timestamp_ntz") == 2
