"""Mixing sources to target weights along a curriculum.

Every source has a weight that changes over the training run, as a line through given
points. The area under it is the source's share of the run; a source that would have to
repeat too often is capped and its excess is shared out again by weight.

Within a source, documents stand in a random but repeatable order. The words before a
document say when the source's cumulative demand reaches it: inverting the area under the
weight gives its position in the run, from 0 to 1. Sorting by position gives the training
order. Running sums are built per block of the random order, so a source of any size is
spread over many tasks.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.batches import saved, unused_name

#: Sources are configured one by one, so their number is bounded.
MAX_SOURCES = 100_000
BLOCKS = 1024
WORD = r"[^\x20\x09-\x0D]+"


@dataclass
class Schedule:
    """A source's weight at some times of the run (0 to 1, ascending, both ends given); straight lines between them."""

    times: list[float]
    weights: list[float]

    def areas(self) -> list[float]:
        """Area under the line up to each time."""
        t, w = np.array(self.times), np.array(self.weights)
        return [0.0, *np.cumsum(np.diff(t) * (w[1:] + w[:-1]) / 2).tolist()]


def targets(sizes: list[int], shares: list[float], total: float, most: float) -> list[float]:
    """``total`` split by ``shares``, none above ``most`` times its size; what is over goes to the others by share."""
    size, share = np.array(sizes, float), np.array(shares, float)
    out, open_ = np.zeros(len(size)), share > 0
    left = min(total, most * size[open_].sum())
    while open_.any():
        want = left * share / share[open_].sum()
        full = open_ & (want >= most * size)
        if not full.any():
            out[open_] = want[open_]
            break
        out[full] = most * size[full]
        left -= out[full].sum()
        open_ &= ~full
    return out.tolist()


def _position(done: Column) -> Column:
    """Time at which a source has given the share ``done`` (0 to 1) of its target."""
    area = done * F.element_at("areas", -1)
    i = F.greatest(F.lit(1), F.least(F.size("areas") - 1, F.size(F.filter("areas", lambda a: a <= area))))
    at = lambda name, k: F.element_at(name, k)
    start, end = at("weights", i), at("weights", i + 1)
    span = at("times", i + 1) - at("times", i)
    rest = area - at("areas", i)
    root = F.sqrt(F.greatest(F.lit(0.0), start * start + 2 * (end - start) / span * rest))
    return F.least(at("times", i + 1), at("times", i) + F.when(rest <= 0, 0.0).otherwise(2 * rest / (start + root)))


def training_mix(
    docs: DataFrame,
    schedule_of: Callable[[int], Schedule],
    epochs: float = 1.5,
    most: float = 2.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The words that a run takes from every row of ``docs``, and when.

    ``schedule_of`` gives the schedule of the source at a place of their order by code point,
    null last. The run is ``epochs`` times as long as all texts together. Returns id, text_hash,
    source, size, source_size, target, taken and ``passes``: for each time that the document is
    read, its position in the run and the words read. The last document of a source's target is
    cut where the target ends, so that taken words match it. Null texts have no words.
    """
    spark = docs.sparkSession
    words = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    sized = saved(
        docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(source_col).cast("string").alias("source"), words.alias("size")),
        "sized-documents",
    )
    found = sized.groupBy("source").agg(F.sum("size").alias("source_size")).limit(MAX_SOURCES + 1).collect()
    if len(found) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    if not found:
        found = [(None, 0)]
    found.sort(key=lambda r: (r[0] is None, r[0] or ""))
    plans = [schedule_of(i) for i in range(len(found))]
    sizes = [r[1] for r in found]
    shares = [p.areas()[-1] for p in plans]
    goal = targets(sizes, shares, epochs * sum(sizes), most)
    rows = [
        (i, r[0], int(r[1]), t, [float(x) for x in p.times], [float(x) for x in p.weights], p.areas())
        for i, (r, t, p) in enumerate(zip(found, goal, plans))
    ]
    kinds = "number int, name string, source_size long, target double, times array<double>, weights array<double>, areas array<double>"
    known = F.broadcast(spark.createDataFrame(rows, kinds))
    mixed = F.xxhash64(F.lit("training order"), "id", "text_hash")
    placed = sized.join(known.select("number", "name"), F.col("source").eqNullSafe(F.col("name")))
    placed = placed.withColumn("mixed", mixed).withColumn("block", F.pmod(mixed, F.lit(BLOCKS)).cast("int"))
    blocks = placed.groupBy("number", "block").agg(F.sum("size").alias("block_size"))
    earlier = Window.partitionBy("number").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("number", "block", F.coalesce(F.sum("block_size").over(earlier), F.lit(0)).alias("block_start"))
    before = Window.partitionBy("number", "block").orderBy("mixed", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    running = placed.withColumn("inside", F.coalesce(F.sum("size").over(before), F.lit(0))).join(starts, ["number", "block"])
    start = F.col("block_start") + F.col("inside")
    goal_words = F.round("target").cast("long")

    def one_pass(n: Column) -> Column:
        begin = start + n * F.col("source_size")
        taken = F.greatest(F.lit(0), F.least(F.col("size"), goal_words - begin)).cast("long")
        return F.struct(_position(begin / F.greatest(goal_words, F.lit(1))).alias("position"), taken.alias("words"))

    passes = F.transform(F.sequence(F.lit(0), F.lit(int(np.ceil(most)) - 1)), one_pass)
    return (
        running.join(known.drop("name"), "number")
        .withColumn("passes", F.filter(passes, lambda p: p["words"] > 0))
        .withColumn("taken", F.aggregate("passes", F.lit(0).cast("long"), lambda n, p: n + p["words"]))
        .select("id", "text_hash", "source", "size", "source_size", "target", "taken", "passes")
    )


def first_words(text: pd.Series, words: pd.Series) -> pd.Series:
    """Each text up to the end of its nth word; null stays null."""

    def cut(value: str | None, n: int) -> str | None:
        if value is None:
            return None
        end = 0
        for i, match in enumerate(re.finditer(WORD, value), 1):
            end = match.end()
            if i == n:
                break
        return value[:end]

    return pd.Series([cut(t, n) for t, n in zip(text, words)], dtype=object)


def mixed_documents(
    docs: DataFrame, schedule_of: Callable[[int], Schedule], epochs: float = 1.5, most: float = 2.0,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """``docs`` as the run reads them: in order of position, repeated where a source is, the last one of a source cut.

    Rows that repeat an id and a text share one place in the plan and are all read there.
    Documents that the mix does not reach, and those without a word, are not in the result.
    A cut changes only the text column.
    """
    plan = training_mix(docs, schedule_of, epochs, most, id_col, text_col, source_col).dropDuplicates(["id", "text_hash"])
    read = unused_name(docs, "_read")
    reads = plan.select("id", "text_hash", "size", F.explode("passes").alias("pass")).select(F.struct("*").alias(read))
    known = lambda field: F.col(f"{read}.{field}")
    joined = docs.join(reads, F.col(id_col).cast("long").eqNullSafe(known("id")) & (F.xxhash64(text_col) == known("text_hash")))
    whole = known("pass.words") == known("size")
    cut = F.pandas_udf(first_words, "string")(F.when(~whole, F.col(text_col)), known("pass.words"))
    shown = [F.when(whole, F.col(c)).otherwise(cut).alias(c) if c == text_col else F.col(c) for c in docs.columns]
    both = joined.select(*shown, known("pass.position").alias(read))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return both.repartitionByRange(partitions, read).sortWithinPartitions(read).drop(read)
