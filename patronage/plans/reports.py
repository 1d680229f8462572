"""Reporting jobs over invoice lines: per-country, per-month and ad hoc summaries.

Each is a single scan with pushed filters, partial aggregates and at most one small
window over an already-aggregated table. Approximate variants use Spark's mergeable
sketches (HyperLogLog++ and Greenwald-Khanna) so the same plan scales to any cohort.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from patronage.functions import invoice_date_format, invoice_ts, month_start
from patronage.operators.lines import kept_lines, validate_lines
from patronage.operators.measures import customer_measures
from patronage.plans.duckdb_sql import INVOICE_TS_SQL, KEPT_LINES_CTE
from patronage.sources import read_table



def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "invoice_lines")


def ts_micros(ts: str | Column) -> Column:
    """Microseconds since 1970 of a zone-less timestamp, as a sortable long."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, F.col(ts) if isinstance(ts, str) else ts)


def customer_measures_by_country(kept: DataFrame) -> DataFrame:
    """Customer measures plus the country of the customer's latest kept line (ties: smallest name).

    The country comes from ``min(struct(-time, country))`` in the same aggregate as the
    measures, so it is combined map-side like a sum and needs no per-customer window.
    """
    per = kept.groupBy("customer_id").agg(
        F.min("invoice_ts").alias("first_invoice_ts"),
        F.max("invoice_ts").alias("last_invoice_ts"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).cast("double").alias("revenue"),
        F.min(F.struct((-ts_micros("invoice_ts")).alias("t"), F.col("country").alias("c")))["c"].alias("country"),
    )
    anchor = per.agg(F.max("last_invoice_ts").alias("_anchor"))
    return per.crossJoin(F.broadcast(anchor)).select(
        "customer_id",
        "country",
        "first_invoice_ts",
        "last_invoice_ts",
        F.timestamp_diff("DAY", F.col("last_invoice_ts"), F.col("_anchor")).alias("recency"),
        "frequency",
        "revenue",
    )


def customer_rfm_measures(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Exact first and last purchase time, recency, frequency and revenue per customer."""
    return customer_measures(kept_lines(_lines(spark, source_dir), start, end)).select(
        "customer_id", "first_invoice_ts", "last_invoice_ts", "recency", "frequency", "revenue"
    )


def country_rfm_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, mean recency and frequency, and total revenue per customer country."""
    per = customer_measures_by_country(kept_lines(_lines(spark, source_dir)))
    return per.groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("recency").alias("mean_recency"),
        F.avg("frequency").alias("mean_frequency"),
        F.sum("revenue").alias("revenue"),
    )


def approx_customer_revenue_quantiles(
    spark: SparkSession, source_dir: str, probs=(0.25, 0.5, 0.75, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of customer net revenue per country (rank error <= n / accuracy)."""
    per = customer_measures_by_country(kept_lines(_lines(spark, source_dir)))
    q = F.percentile_approx("revenue", F.lit(list(probs)), accuracy)
    names = [f"q{int(round(p * 100))}" for p in probs]
    return (
        per.groupBy("country")
        .agg(F.count(F.lit(1)).alias("customers"), q.alias("_q"))
        .select("country", "customers", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    )


def monthly_customer_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per calendar month: active customers, first-time customers, lines and net revenue.

    Lines are first reduced to (customer, month) - a partial aggregate - and both the
    active and the first-time counts come from that much smaller table.
    """
    kept = kept_lines(_lines(spark, source_dir)).withColumn("month", month_start("invoice_ts"))
    cm = kept.groupBy("customer_id", "month").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue")
    )
    first = cm.groupBy("customer_id").agg(F.min("month").alias("month"))
    new = first.groupBy("month").agg(F.count(F.lit(1)).alias("new_customers"))
    active = cm.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("lines").alias("lines"),
        F.sum("revenue").alias("revenue"),
    )
    return active.join(new, "month", "left").select(
        "month",
        "active_customers",
        F.coalesce("new_customers", F.lit(0)).cast("long").alias("new_customers"),
        F.col("lines").cast("long").alias("lines"),
        "revenue",
    )


def approx_monthly_distinct_customers(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per (month, country)."""
    kept = kept_lines(_lines(spark, source_dir))
    return kept.groupBy(month_start("invoice_ts").alias("month"), "country").agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers")
    )


def country_revenue_top(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The n countries with the most net revenue from identified customers.

    Distinct customers and invoices are counted from a (country, customer) and a
    (country, invoice) reduction, so no single task holds a country's lines; the top-n
    window then runs over one row per country.
    """
    kept = kept_lines(_lines(spark, source_dir))
    by_customer = kept.groupBy("country", "customer_id").agg(F.sum("revenue").alias("revenue"))
    by_invoice = kept.groupBy("country", "invoice_no").agg(F.count(F.lit(1)).alias("_n"))
    per_country = by_customer.groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("revenue").alias("revenue")
    )
    invoices = by_invoice.groupBy("country").agg(F.count(F.lit(1)).alias("invoices"))
    joined = per_country.join(invoices, "country")
    w = Window.orderBy(F.desc("revenue"), F.asc("country"))
    return (
        joined.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("rank", "country", "customers", "invoices", "revenue")
    )


def preview_order() -> list[Column]:
    """Repeatable raw-line order: arrival time, then the line's own fields."""
    return [
        F.asc("ingest_ts"),
        F.asc("invoice_no"),
        F.asc("stock_code"),
        F.asc("quantity"),
        F.asc("unit_price"),
        F.asc_nulls_first("description"),
        F.asc_nulls_first("invoice_date"),
        F.asc_nulls_first("customer_id"),
        F.asc("country"),
    ]


def invoice_preview(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The first n raw lines in a repeatable order; a top-n sort, so each task keeps n rows."""
    lines = _lines(spark, source_dir)
    top = lines.orderBy(*preview_order()).limit(n)
    w = Window.orderBy(*preview_order())
    return top.select(
        F.row_number().over(w).cast("int").alias("row_number"),
        "invoice_no",
        "stock_code",
        "description",
        "quantity",
        "invoice_date",
        "unit_price",
        "customer_id",
        "country",
        "ingest_ts",
    )


def parse_invoice_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct non-null invoice date text with its timestamp and the matching format."""
    texts = _lines(spark, source_dir).where(F.col("invoice_date").isNotNull()).select("invoice_date").distinct()
    return texts.select(
        "invoice_date",
        invoice_ts("invoice_date").alias("invoice_ts"),
        invoice_date_format("invoice_date").alias("format"),
    )


def validate_invoice_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw line typed, with cancellation flag, revenue and reject reason."""
    return validate_lines(_lines(spark, source_dir))


def write_validated_lines(validated: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Usable lines to the clean table, rejected ones (with their reason) to the quarantine.

    The validated frame is persisted so the raw lines are read and parsed once for both writes.
    """
    v = validated.persist(StorageLevel.MEMORY_AND_DISK)
    v.where(F.col("reject_reason").isNull()).drop("reject_reason").write.mode("errorifexists").parquet(clean_path)
    v.where(F.col("reject_reason").isNotNull()).write.mode("errorifexists").parquet(quarantine_path)
    v.unpersist()


# DuckDB statements of what the exact jobs above return, used by the tests.

CUSTOMER_RFM_MEASURES_SQL = f"""WITH {KEPT_LINES_CTE},
per AS (
  SELECT customer_id, min(invoice_ts) AS first_invoice_ts, max(invoice_ts) AS last_invoice_ts,
         count(*) AS frequency, coalesce(sum(revenue), 0) AS revenue
  FROM kept GROUP BY customer_id
)
SELECT customer_id, first_invoice_ts, last_invoice_ts,
       CAST(date_sub('day', last_invoice_ts, (SELECT max(last_invoice_ts) FROM per)) AS BIGINT) AS recency,
       CAST(frequency AS BIGINT) AS frequency, CAST(revenue AS DOUBLE) AS revenue
FROM per"""

COUNTRY_RFM_SUMMARY_SQL = f"""WITH {KEPT_LINES_CTE},
per AS (
  SELECT customer_id, max(invoice_ts) AS last_ts, count(*) AS frequency, sum(revenue) AS revenue,
         arg_min(country, (-epoch_us(invoice_ts), country)) AS country
  FROM kept GROUP BY customer_id
),
anchored AS (
  SELECT *, date_sub('day', last_ts, (SELECT max(last_ts) FROM per)) AS recency FROM per
)
SELECT country, CAST(count(*) AS BIGINT) AS customers, avg(recency) AS mean_recency,
       avg(frequency) AS mean_frequency, CAST(sum(revenue) AS DOUBLE) AS revenue
FROM anchored GROUP BY country"""

MONTHLY_CUSTOMER_ACTIVITY_SQL = f"""WITH {KEPT_LINES_CTE},
m AS (SELECT *, CAST(date_trunc('month', invoice_ts) AS DATE) AS month FROM kept),
first AS (SELECT customer_id, min(month) AS month FROM m GROUP BY customer_id),
new AS (SELECT month, count(*) AS new_customers FROM first GROUP BY month)
SELECT m.month, CAST(count(DISTINCT customer_id) AS BIGINT) AS active_customers,
       CAST(coalesce(any_value(new.new_customers), 0) AS BIGINT) AS new_customers,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(revenue) AS DOUBLE) AS revenue
FROM m LEFT JOIN new USING (month) GROUP BY m.month"""

COUNTRY_REVENUE_TOP_SQL = f"""WITH {KEPT_LINES_CTE},
c AS (
  SELECT country, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
         CAST(count(DISTINCT invoice_no) AS BIGINT) AS invoices, CAST(sum(revenue) AS DOUBLE) AS revenue
  FROM kept GROUP BY country
),
r AS (SELECT CAST(row_number() OVER (ORDER BY revenue DESC, country ASC) AS INTEGER) AS rank, * FROM c)
SELECT rank, country, customers, invoices, revenue FROM r WHERE rank <= 10"""

INVOICE_PREVIEW_SQL = """SELECT CAST(row_number() OVER w AS INTEGER) AS row_number,
       invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country, ingest_ts
FROM invoice_lines
WINDOW w AS (ORDER BY ingest_ts, invoice_no COLLATE "C", stock_code COLLATE "C", quantity, unit_price,
             description COLLATE "C" NULLS FIRST, invoice_date COLLATE "C" NULLS FIRST,
             customer_id NULLS FIRST, country COLLATE "C")
QUALIFY row_number() OVER w <= 5"""

PARSE_INVOICE_DATES_SQL = f"""SELECT invoice_date, ts AS invoice_ts,
       CASE WHEN ts IS NULL THEN NULL
            WHEN regexp_full_match(invoice_date, '\\d{{4}}-.*') THEN 'iso' ELSE 'us' END AS format
FROM (SELECT DISTINCT invoice_date, {INVOICE_TS_SQL} AS ts FROM invoice_lines WHERE invoice_date IS NOT NULL)"""

VALIDATE_INVOICE_LINES_SQL = f"""SELECT invoice_no, stock_code, description, quantity, ts AS invoice_ts, unit_price,
       customer_id, country, ingest_ts, CAST(quantity AS DOUBLE) * unit_price AS revenue,
       coalesce(starts_with(invoice_no, 'C'), false) AS is_cancellation,
       CASE WHEN invoice_date IS NULL THEN 'no_date' WHEN ts IS NULL THEN 'bad_date'
            WHEN customer_id IS NULL THEN 'no_customer' END AS reject_reason
FROM (SELECT *, {INVOICE_TS_SQL} AS ts FROM invoice_lines)"""

DAILY_COUNTRY_REVENUE_SQL = f"""SELECT CAST(ts AS DATE) AS invoice_day, country, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS invoices, CAST(sum(CAST(quantity AS DOUBLE) * unit_price) AS DOUBLE) AS revenue
FROM (SELECT *, {INVOICE_TS_SQL} AS ts FROM invoice_lines) WHERE ts IS NOT NULL
GROUP BY ALL"""

CLEAN_LINES_SQL = f"""WITH {KEPT_LINES_CTE}
SELECT DISTINCT invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country, ingest_ts
FROM kept"""

INVOICE_CSV_SQL = f"""SELECT invoice_no, stock_code, description, quantity, {INVOICE_TS_SQL} AS invoice_ts, unit_price,
       customer_id, country
FROM invoice_lines"""
