"""A corpus made ready for training: clean, without near duplicates or benchmark text, mixed and tokenized.

Each stage takes what the one before it kept, written as Parquet and read again, so a lost
executor or a restarted run never repeats a finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.llm import queries
from patronage.llm.batches import saved
from patronage.sources.tables import read_table

STAGES = [
    ("toxicity", queries.clean_of_toxicity),
    ("near duplicates", queries.first_of_near_duplicates),
    ("benchmark decontamination", queries.clean_of_benchmarks),
    ("source mixing", queries.mixed_for_training),
    ("token records", queries.written_as_records),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; returns one row per token record written."""
    docs = read_table(spark, tables_dir, "documents")
    for name, apply in STAGES:
        docs = saved(apply(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
