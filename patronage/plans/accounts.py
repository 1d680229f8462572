"""Sales projects of wholesale accounts, and their invoice revenue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.lines import kept_lines
from patronage.plans.duckdb_sql import KEPT_LINES_CTE
from patronage.sources import read_table


def active_on(as_of, start: str = "start_date", end: str = "end_date") -> Column:
    """``start <= as_of <= end``; a NULL bound never matches."""
    d = F.lit(as_of).cast("date")
    return F.coalesce((F.col(start) <= d) & (d <= F.col(end)), F.lit(False))


def active_projects(spark: SparkSession, source_dir: str, as_of=dt.date(2011, 6, 30)) -> DataFrame:
    """Projects started on or before ``as_of`` and ending on or after it; a plain pushed filter."""
    projects = read_table(spark, source_dir, "projects")
    return projects.where(active_on(as_of)).select(
        "opportunity_id", "account_id", "opportunity_name", "stage", "amount", "start_date", "end_date"
    )


def account_project_revenue(spark: SparkSession, source_dir: str, as_of=dt.date(2011, 6, 30)) -> DataFrame:
    """Per project account: projects, active projects and their amount, and invoice revenue.

    Both sides are aggregated to one row per account before the join, so the join is
    between two account-sized tables and the hot wholesale account is already a single
    row on each side.
    """
    projects = read_table(spark, source_dir, "projects")
    act = active_on(as_of)
    per_account = projects.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("projects"),
        F.count_if(act).alias("active_projects"),
        F.coalesce(F.sum(F.when(act, F.col("amount"))), F.lit(0.0)).alias("active_amount"),
    )
    revenue = (
        kept_lines(read_table(spark, source_dir, "invoice_lines"))
        .groupBy(F.col("customer_id").alias("account_id"))
        .agg(F.sum("revenue").alias("revenue"))
    )
    return per_account.join(revenue, "account_id", "left").select(
        "account_id",
        "projects",
        F.col("active_projects").cast("long").alias("active_projects"),
        "active_amount",
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )


# DuckDB statements of what the two jobs above return (as_of 2011-06-30), used by the tests.

ACTIVE_PROJECTS_SQL = """SELECT opportunity_id, account_id, opportunity_name, stage, amount, start_date, end_date
FROM projects WHERE start_date <= DATE '2011-06-30' AND DATE '2011-06-30' <= end_date"""

ACCOUNT_PROJECT_REVENUE_SQL = f"""WITH {KEPT_LINES_CTE},
p AS (
  SELECT account_id, count(*) AS projects,
         count(*) FILTER (WHERE start_date <= DATE '2011-06-30' AND DATE '2011-06-30' <= end_date) AS active_projects,
         coalesce(sum(amount) FILTER (WHERE start_date <= DATE '2011-06-30' AND DATE '2011-06-30' <= end_date), 0)
           AS active_amount
  FROM projects GROUP BY account_id
),
r AS (SELECT customer_id AS account_id, sum(revenue) AS revenue FROM kept GROUP BY customer_id)
SELECT account_id, CAST(projects AS BIGINT) AS projects, CAST(active_projects AS BIGINT) AS active_projects,
       CAST(active_amount AS DOUBLE) AS active_amount, CAST(coalesce(revenue, 0) AS DOUBLE) AS revenue
FROM p LEFT JOIN r USING (account_id)"""
