"""Finding benchmark passages that occur verbatim in training documents.

Each batch of documents is a shard with its own suffix array over words; every suffix of
every benchmark item is binary-searched in it, all suffixes at once, one word deeper at a
time. The range of the array that is left after a window's length gives all places where
that window occurs, and the depth at which the range empties is the longest match.

Only runs of words that occur in the benchmark are put into the array, since no match can
reach beyond them; that keeps the arrays small for clean text without losing a match.
The benchmark itself is sent to every task, in blocks of bounded size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.batches import map_texts, utf8

WINDOW = 10
#: Benchmark text sent to the tasks at once; a larger benchmark is searched block by block.
BLOCK_BYTES = 32 << 20

#: Lower-cases A-Z and turns every other ASCII character but 0-9 and a-z into a space.
WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b) in "0123456789abcdefghijklmnopqrstuvwxyz" else b + 32 if 65 <= b <= 90 else 32
    for b in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


@dataclass
class BenchmarkBlock:
    """Benchmark items as one run of word numbers, each item followed by a 0."""

    vocabulary: dict[bytes, int]
    words: np.ndarray
    item_of: np.ndarray
    left: np.ndarray  # words from each position to its item's end
    window: np.ndarray  # window length of the position's item
    names: list[str]

    @classmethod
    def build(cls, items: list[tuple[str, bytes]], window: int) -> BenchmarkBlock:
        vocabulary: dict[bytes, int] = {}
        words, item_of, left, windows, names = [], [], [], [], []
        for name, text in items:
            own = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of(text)]
            if own:
                words += [*own, 0]
                item_of += [len(names)] * (len(own) + 1)
                left += range(len(own), -1, -1)
                windows += [min(window, len(own))] * (len(own) + 1)
                names.append(name)
        as_array = lambda x: np.array(x, np.int32)
        return cls(vocabulary, as_array(words), as_array(item_of), as_array(left), as_array(windows), names)


def suffix_array(words: np.ndarray, longest: int) -> np.ndarray:
    """Start positions in order of the word runs that begin there, compared over ``longest`` words at least."""
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    reach = 1
    while reach < longest and rank.max(initial=0) < len(words) - 1:
        later = np.zeros(len(words), np.int64)
        later[: max(0, len(words) - reach)] = rank[reach:] + 1
        rank = np.unique(rank * (len(words) + 1) + later, return_inverse=True)[1]
        reach *= 2
    return np.argsort(rank, kind="stable")


def _narrowed(column: np.ndarray, order: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray, wanted: np.ndarray, right: bool) -> np.ndarray:
    """First place in each range [low, high) of ``order`` whose word at ``depth`` is not below (``right``: above) the wanted one."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        at = column[np.minimum(order[np.minimum(middle, len(order) - 1)] + depth, len(column) - 1)]
        below = (at <= wanted if right else at < wanted) & open_
        low = np.where(below, middle + 1, low)
        high = np.where(open_ & ~below, middle, high)
    return low


def search(block: BenchmarkBlock, shard: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All occurrences of benchmark windows in ``shard`` (word numbers, 0 between runs).

    Returns parallel arrays: start in the shard, start in the benchmark, window length, and
    the longest match that any place of the shard has from that benchmark position.
    """
    runs = np.diff(np.flatnonzero(np.concatenate(([0], shard, [0])) == 0)) - 1
    order = suffix_array(shard, int(min(runs.max(initial=0), block.left.max(initial=0))) + 1)
    query = np.flatnonzero(block.left >= block.window)
    query = query[block.words[query] > 0]
    low, high = np.zeros(len(query), np.int64), np.full(len(query), len(order), np.int64)
    longest = np.zeros(len(block.words), np.int64)
    found = []
    depth = 0
    while len(query):
        wanted = block.words[query + depth]
        low = _narrowed(shard, order, depth, low, high, wanted, right=False)
        high = _narrowed(shard, order, depth, low, high, wanted, right=True)
        depth += 1
        some = low < high
        query, low, high = query[some], low[some], high[some]
        longest[query] = depth
        whole = block.window[query] == depth
        counts = (high - low)[whole]
        first = np.repeat(low[whole] - np.concatenate(([0], np.cumsum(counts)[:-1])) if len(counts) else low[:0], counts)
        found.append((order[first + np.arange(len(first))], np.repeat(query[whole], counts)))
        more = block.left[query] > depth
        query, low, high = query[more], low[more], high[more]
    starts, queries = (np.concatenate([f[i] for f in found] or [np.zeros(0, np.int64)]) for i in (0, 1))
    return starts, queries, block.window[queries], longest[queries]


def _search_documents(block: BenchmarkBlock, texts: list[bytes]) -> tuple[list[int], list[list[dict]], list[list[dict]]]:
    """Word count, hit spans and matched items of each text."""
    shortest = int(block.window.min(initial=WINDOW))
    counts, pieces, piece_doc, piece_at, size = [], [], [], [], 0
    for i, text in enumerate(texts):
        words = words_of(text)
        counts.append(len(words))
        numbers = np.fromiter(map(block.vocabulary.get, words, repeat(0)), np.int32, len(words))
        gaps = np.flatnonzero(numbers == 0)
        edges = np.concatenate(([-1], gaps, [len(numbers)]))
        for k in np.flatnonzero(np.diff(edges) > shortest):
            start, stop = edges[k] + 1, edges[k + 1]
            pieces += [numbers[start:stop], np.zeros(1, np.int32)]
            piece_doc.append(i)
            piece_at.append((size, start))
            size += stop - start + 1
    spans: list[list[dict]] = [[] for _ in texts]
    items: list[list[dict]] = [[] for _ in texts]
    if pieces and len(block.words):
        starts, queries, lengths, longest = search(block, np.concatenate(pieces))
        begins = np.array([p[0] for p in piece_at])
        piece = np.searchsorted(begins, starts, side="right") - 1
        docs = np.array(piece_doc)[piece]
        places = starts - begins[piece] + np.array([p[1] for p in piece_at])[piece]
        order = np.lexsort((places, docs))
        last = -1
        for d, s, e in zip(docs[order].tolist(), places[order].tolist(), (places + lengths)[order].tolist()):
            if d == last and s <= spans[d][-1]["until"]:
                spans[d][-1]["until"] = max(e, spans[d][-1]["until"])
            else:
                spans[d].append({"start": s, "until": e})
            last = d
        item = block.item_of[queries]
        order = np.lexsort((places, -longest, item, docs))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(docs[order]) != 0) | (np.diff(item[order]) != 0)
        for k in order[new].tolist():
            items[docs[k]].append({"item": block.names[item[k]], "word": int(places[k])})
    return counts, spans, items


MATCHES = "n_words long, spans array<struct<start: long, until: long>>, items array<struct<item: string, word: long>>"


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """One row per row of ``docs``: its word count, the word spans hit, and the items found with a place of each.

    Words are runs of letters and digits with A-Z lower-cased. A window is ``window``
    consecutive words of an item; a shorter item is one window. ``spans`` are merged,
    start inclusive and end exclusive. Null texts have no words and match nothing; null
    item ids are named ``null``. A benchmark of more than ``block_bytes`` is searched for in
    blocks, whose results are put together for each text.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col("text").alias("body"))
    size = items.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    chosen = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    parts = []
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "body"), F.lit(blocks)) == b).collect()
        named = [("null" if r["item"] is None else r["item"], (r["body"] or "").encode()) for r in rows]
        sent = spark.sparkContext.broadcast(BenchmarkBlock.build(named, window))

        def make(sent=sent):
            def work(batch: pa.RecordBatch) -> dict:
                counts, spans, found = _search_documents(sent.value, utf8(batch.column(1)))
                types = [pa.list_(pa.struct([("start", pa.int64()), ("until", pa.int64())])), pa.list_(pa.struct([("item", pa.string()), ("word", pa.int64())]))]
                keys = [xxhash.xxh3_128_digest(t) for t in utf8(batch.column(1))] if blocks > 1 else [b""] * batch.num_rows
                return {"id": batch.column(0), "key": pa.array(keys, pa.binary()), "n_words": pa.array(counts, pa.int64()), "spans": pa.array(spans, types[0]), "items": pa.array(found, types[1])}

            return work

        parts.append(map_texts(chosen, make, f"id long, key binary, {MATCHES}"))
    if blocks == 1:
        return parts[0].drop("key")
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part)
    # Rows with equal ids and texts have equal results: found once, then given to each of them.
    merged = together.groupBy("id", "key").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_set("spans"))).alias("spans"),
        F.flatten(F.collect_set("items")).alias("items"),
        F.count("*").alias("copies"),
    )
    each = merged.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), (F.col("copies") / blocks).cast("long"))))
    return each.select("id", "n_words", _merged_spans("spans").alias("spans"), "items")


def _merged_spans(spans: str) -> F.Column:
    """Sorted spans with those that touch joined."""
    kind = "array<struct<start: long, until: long>>"

    def add(done, span):
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["until"], span["until"]).alias("until"))
        touches = (F.size(done) > 0) & (span["start"] <= F.get(done, F.size(done) - 1)["until"])
        return F.when(touches, F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))).otherwise(
            F.concat(done, F.array(span))
        )

    return F.aggregate(F.col(spans), F.expr(f"CAST(array() AS {kind})"), add)


def hit_words(spans: str = "spans") -> F.Column:
    """Number of document words inside any match."""
    return F.aggregate(F.col(spans), F.lit(0).cast("long"), lambda n, s: n + s["until"] - s["start"])


def without_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` less every row with an id whose text holds a benchmark window. Rows with a null id all stay."""
    found = benchmark_matches(docs, benchmark, id_col, text_col, window=window)
    bad = found.where(F.size("spans") > 0).select(F.col("id").alias("_bad")).distinct()
    return docs.join(bad, F.col(id_col).cast("long") == F.col("_bad"), "left_anti")
