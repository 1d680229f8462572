"""Declared schemas of the landed tables and a reader for a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INVOICE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("ingest_ts", T.TimestampNTZType()),
    ]
)

_SUBSCRIBER_TEXT = [
    "gender",
    "partner",
    "dependents",
    "phone_service",
    "multiple_lines",
    "internet_service",
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
    "contract",
    "paperless_billing",
    "payment_method",
]

SUBSCRIBER_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("senior_citizen", T.IntegerType()),
        T.StructField("partner", T.StringType()),
        T.StructField("dependents", T.StringType()),
        T.StructField("tenure", T.IntegerType()),
    ]
    + [T.StructField(c, T.StringType()) for c in _SUBSCRIBER_TEXT[3:]]
    + [
        T.StructField("monthly_charges", T.DoubleType()),
        T.StructField("total_charges", T.StringType()),
        T.StructField("churn", T.StringType()),
    ]
)

CAMPAIGN_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("recency", T.IntegerType()),
        T.StructField("history", T.DoubleType()),
        T.StructField("used_discount", T.IntegerType()),
        T.StructField("used_bogo", T.IntegerType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("is_referral", T.IntegerType()),
        T.StructField("channel", T.StringType()),
        T.StructField("offer", T.StringType()),
        T.StructField("conversion", T.IntegerType()),
    ]
)

PROJECTS_SCHEMA = T.StructType(
    [
        T.StructField("opportunity_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("opportunity_name", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
    ]
)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of landed tables."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
