"""Streaming churn scoring of arriving subscriber rows with a saved, frozen model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patronage.learning.artefacts import exists
from patronage.plans.churn import ChurnModel, score_new_subscribers
from patronage.sources.tables import SUBSCRIBER_SCHEMA


def subscriber_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    schema = SUBSCRIBER_SCHEMA
    new_schema = type(schema)([f for f in schema.fields if f.name != "churn"])
    return spark.readStream.schema(new_schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)


def stream_churn_scores(stream: DataFrame, model: ChurnModel, table_dir: str, checkpoint: str) -> StreamingQuery:
    """Append the scores of subscribers not yet in the score table; a replayed batch adds nothing."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        scored = score_new_subscribers(model, batch)
        if exists(spark, table_dir):
            done = spark.read.parquet(table_dir).select("customer_id")
            scored = scored.join(done, "customer_id", "left_anti")
        scored.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(table_dir)

    return (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir).select("customer_id", "churn_probability", "churn_label")
