"""Removing lines that repeat an earlier line of the corpus almost word for word.

Two lines match when the Jaccard similarity of their sets of words is 0.8 or more; of
matching lines all but the first go. It is an exact set-similarity join:

1. Every line gets a hash of its word set; equal sets are one from here on.
2. Words are ordered by how rare they are. Two sets can only match if they share a word
   among their first few in that order, so only those words are joined on.
3. Set sizes, the places of the shared word and a 64-bit outline of each set rule out most
   pairs; the words of the rest are fetched and compared.

The rarest words of all lines are shuffled once, and every line is first compared with a few
candidates a word. Only lines that match none of these and have more candidates are joined
with all earlier lines, so a large group of near copies makes few pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.batches import SUMS, added_sums, map_texts, saved, sum_slices, utf8
from patronage.llm.words import BatchWords

SIMILARITY = 0.8
#: Words that two matching sets share at least, and words that only one of them has at most, for each word of both.
SHARED, APART = SIMILARITY / (1 + SIMILARITY), (1 - SIMILARITY) / (1 + SIMILARITY)
#: Words are counted in this many hash buckets: any order of words gives right results, a good one few pairs.
WORD_BUCKETS = 1 << 22
FILTER_WORDS = 1 << 20
#: Candidates taken for a line and word, and earlier lines with that word looked at, before all of them are joined.
FEW = 4
LOOKED_AT = 1024
JOINED_ROWS = 1 << 18


class LineSets:
    """Word sets of all lines of a batch: their hashes one after another, in order of line."""

    def __init__(self, texts: list[bytes]):
        words = BatchWords.of(texts)
        line_ends = np.flatnonzero(words.data == ord("\n"))
        first = np.searchsorted(line_ends, words.text_starts)
        self.text = np.repeat(np.arange(len(texts)), np.diff(np.append(first, len(line_ends))))
        self.number = np.arange(len(line_ends)) - first[self.text]
        encoded = words.encoded()
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64, len(encoded.dictionary))
        held = np.searchsorted(line_ends, words.starts) * len(hashes) + encoded.indices.to_numpy()
        held.sort()
        self.line, word = np.divmod(held[np.diff(held, prepend=-1) != 0], max(1, len(hashes)))
        self.words = hashes[word]
        self.sizes = np.bincount(self.line, minlength=len(line_ends))
        mixed = (self.words ^ self.words >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
        self.key = _per_set(np.add, mixed, self.sizes).view(np.int64)


def _per_set(how: np.ufunc, values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``how`` (an addition or exclusive or) over the values of each set, zero for an empty one."""
    sums = np.concatenate((np.zeros(1, values.dtype), how.accumulate(values)))
    ends = np.cumsum(sizes)
    return (np.subtract if how is np.add else how)(sums[ends], sums[ends - sizes])


def _needed(size: np.ndarray) -> np.ndarray:
    """Words that a match of a set of this size must share with it."""
    return np.ceil(SIMILARITY * size - 1e-9).astype(np.int64)


def _line_sets(chosen: DataFrame) -> DataFrame:
    """(key, id, line, size, words): every line with a word. Sets of three words or fewer match equal sets only and keep no words."""

    def make():
        def work(batch: pa.RecordBatch) -> dict:
            sets = LineSets(utf8(batch.column(1)))
            some = sets.sizes > 0
            held = np.where(sets.sizes > 3, sets.sizes, 0)
            ends = np.concatenate(([0], np.cumsum(held[some]))).astype(np.int32)
            words = sets.words[held[sets.line] > 0].view(np.int64)
            return {
                "key": pa.array(sets.key[some]), "id": batch.column(0).take(pa.array(sets.text[some])), "line": pa.array(sets.number[some]),
                "size": pa.array(sets.sizes[some]), "words": pa.ListArray.from_arrays(pa.array(ends), pa.array(words)),
            }

        return work

    return map_texts(chosen, make, "key long, id long, line long, size long, words array<long>")


def _word_counts(sets: DataFrame) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(WORD_BUCKETS, np.int64)
        for batch in batches:
            np.add.at(total, _buckets(batch.column(0).flatten().to_numpy()), 1)
        yield sum_slices("", 0, total)

    found = added_sums(sets.select("words").mapInArrow(count, SUMS))
    return np.minimum(found[""][1], 2**31 - 1).astype(np.int32) if found else np.zeros(WORD_BUCKETS, np.int32)


def _buckets(words: np.ndarray) -> np.ndarray:
    return words & (WORD_BUCKETS - 1)


def _prefixes(sets: DataFrame, counts: Broadcast, only: Broadcast | None = None) -> DataFrame:
    """(word, place, outline, key, id, line, size): the rarest words of every set, as many as a match cannot do without.

    ``word`` has 32 bits of the hash. ``outline`` has a bit for each odd one of 64 groups of words, so
    two outlines differ in no more bits than the sets in words. ``only`` is a bitmap of the words to give.
    """

    def make():
        def work(batch: pa.RecordBatch) -> dict:
            by = [("key", "ascending"), ("id", "ascending"), ("line", "ascending")]
            order = pc.sort_indices(batch.select(["key", "id", "line"]), sort_keys=by, null_placement="at_start")
            key = batch.column(0).take(order).to_numpy()
            batch = batch.take(order.filter(pa.array(np.diff(key, prepend=~key[:1]) != 0)))  # the first of equal sets
            words = batch.column(4).flatten().to_numpy()
            sizes = batch.column(4).value_lengths().to_numpy().astype(np.int64)
            outline = _per_set(np.bitwise_xor, np.int64(1) << (words >> 32 & 63), sizes)
            row = np.repeat(np.arange(len(sizes)), sizes)
            common = counts.value[_buckets(words)].astype(np.int64)
            order = np.lexsort((words, row << 32 | common))
            place = np.arange(len(row)) - (np.cumsum(sizes) - sizes)[row]
            order, place = (x[place <= (sizes - _needed(sizes))[row]] for x in (order, place))
            word = words[order].astype(np.int32)
            keep = common[order] > 1  # a word of one line joins nothing
            if only is not None:
                keep &= _in_bitmap(only.value, word)
            row = row[order][keep]
            kept = {c: batch.column(i).take(pa.array(row)) for i, c in enumerate(("key", "id", "line", "size"))}
            return {"word": pa.array(word[keep]), "place": pa.array(place[keep]), "outline": pa.array(outline[row])} | kept

        return work

    return map_texts(sets.where("size > 3"), make, "word int, place long, outline long, key long, id long, line long, size long", text=4)


def _few_candidates(prefixes: DataFrame, few: int, looked_at: int) -> DataFrame:
    """(key, e_key, word): for every set and word the first ``few`` earlier sets that may match it.

    A row without ``e_key`` says that there may be more, as only the first ``looked_at`` sets with a word are compared.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.table({c: pa.array([], t) for c, t in zip(names, (pa.int32(), *[pa.int64()] * 4))})
        parts, rows = [], 0
        for batch in chain(batches, [None]):
            if batch is not None:
                parts.append(batch)
                rows += batch.num_rows
            if parts and (batch is None or rows >= JOINED_ROWS):
                table = pa.concat_tables([held, pa.Table.from_batches(parts).cast(held.schema)])
                found, last = candidates(table, held.num_rows)
                held, parts, rows = table.slice(last, looked_at + 1), [], 0  # one more shows that some were left out
                yield found

    def candidates(table: pa.Table, old: int) -> tuple[pa.RecordBatch, int]:
        """Candidates of all rows but the ``old`` first, and where the last word starts."""
        word, place, outline, key, size = (c.to_numpy() for c in table.columns)
        starts = np.flatnonzero(np.diff(word, prepend=~word[:1]))
        start = np.repeat(starts, np.diff(np.append(starts, len(word))))
        later = np.arange(old, len(word))
        taken, more, pairs = np.zeros(len(word), np.int64), [], []
        for at in range(looked_at):
            later = later[start[later] + at < later]
            if not len(later):
                break
            early = start[later] + at
            both = size[later] + size[early]
            may = np.minimum(size[later] - place[later], size[early] - place[early]) >= SHARED * both - 1e-9
            may &= np.minimum(size[later], size[early]) >= SIMILARITY * np.maximum(size[later], size[early]) - 1e-9
            may &= np.bitwise_count((outline[later] ^ outline[early]).view(np.uint64)) <= APART * both + 1e-9
            may &= key[later] != key[early]
            hit = later[may]
            full = taken[hit] == few
            pairs.append((hit[~full], early[may][~full]))
            taken[hit] += 1
            more.append(hit[full])
            later = later[taken[later] <= few]
        more.append(later[start[later] + looked_at < later])
        left = np.concatenate(more)
        row = np.concatenate([*(p[0] for p in pairs), left])
        early = pa.array(np.concatenate([key[p[1]] for p in pairs] or [key[:0]]))
        found = {"key": pa.array(key[row]), "e_key": pa.concat_arrays([early, pa.nulls(len(left), pa.int64())]), "word": pa.array(word[row])}
        return pa.RecordBatch.from_pydict(found), int(starts[-1])

    names = ["word", "place", "outline", "key", "size"]
    in_order = prefixes.repartition("word").sortWithinPartitions("word", "id", "line").select(names)
    return in_order.mapInArrow(run, "key long, e_key long, word int")


def _all_candidates(prefixes: DataFrame, wanted: DataFrame) -> DataFrame:
    """(key, e_key): every earlier set that may match, for the sets and words in ``wanted`` (key, word)."""
    earlier = prefixes.select("word", *[F.col(c).alias(f"e_{c}") for c in ("key", "size", "place", "outline", "id", "line")])
    before = (F.struct("e_id", "e_line") < F.struct("id", "line")) & (F.col("e_key") != F.col("key")) & _may_match()
    return prefixes.join(wanted, ["key", "word"], "left_semi").join(earlier, "word").where(before)


def _may_match() -> Column:
    """Size, position and outline filters for a later set (key, size, place, outline) and an earlier one (e_...)."""
    small, large, both = F.least("size", "e_size"), F.greatest("size", "e_size"), F.col("size") + F.col("e_size")
    shared = F.least(F.col("size") - F.col("place"), F.col("e_size") - F.col("e_place"))
    apart = F.bit_count(F.col("outline").bitwiseXOR(F.col("e_outline")))
    return (small >= SIMILARITY * large - 1e-9) & (shared >= SHARED * both - 1e-9) & (apart <= APART * both + 1e-9)


def _bitmap(values: DataFrame, name: str) -> np.ndarray:
    """A bit for each value of a whole-number column, by its remainder."""
    spot = F.pmod(F.col(name).cast("long"), F.lit(FILTER_WORDS * 64))
    bits = values.select(F.floor(spot / 64).cast("int").alias("at"), F.expr(f"shiftleft(1L, cast(pmod({name}, 64) as int))").alias("bit"))
    held = np.zeros(FILTER_WORDS, np.int64)
    for row in bits.groupBy("at").agg(F.bit_or("bit").alias("bits")).collect():  # FILTER_WORDS rows at most
        held[row["at"]] = row["bits"]
    return held


def _in_bitmap(held: np.ndarray, values: np.ndarray) -> np.ndarray:
    spot = values.astype(np.int64) % (FILTER_WORDS * 64)
    return (held[spot // 64] >> (spot % 64) & 1).astype(bool)


def _word_sets(sets: DataFrame, wanted: DataFrame) -> DataFrame:
    """(key, words, at: first line) of the sets whose key is in ``wanted``; a bitmap of their hashes keeps most others in the tasks."""
    sent = sets.sparkSession.sparkContext.broadcast(_bitmap(wanted, "key"))

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_in_bitmap(sent.value, batch.column(0).to_numpy())))

    likely = sets.select("key", "id", "line", "words").mapInArrow(chosen, "key long, id long, line long, words array<long>")
    return likely.join(wanted, "key", "left_semi").groupBy("key").agg(F.first("words").alias("words"), F.min(F.struct("id", "line")).alias("at"))


def _verified(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Keys of later sets that truly match one of their earlier ones."""
    pairs = saved(pairs.select("key", "e_key").distinct(), "line-pairs")
    wanted = pairs.select("key").union(pairs.select("e_key")).distinct()
    sets = _word_sets(lines, wanted)
    both = pairs.join(sets, "key").join(sets.select(*[F.col(c).alias(f"e_{c}") for c in sets.columns]), "e_key").where("e_at < at")
    shared = F.size(F.array_intersect("words", "e_words"))
    alike = shared >= SIMILARITY * (F.size("words") + F.size("e_words") - shared) - 1e-9
    return saved(both.where(alike).select("key").distinct(), "matched-lines")


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", few: int = FEW, looked_at: int = LOOKED_AT) -> DataFrame:
    """(id, line, repeated) for every line with a word: whether an earlier line matches it.

    Lines are numbered from 0 and ordered by document id, then number; null ids come first.
    Words are runs of characters other than white space. Null texts have no lines.
    ``few`` and ``looked_at`` bound the first round of comparisons and do not change the result.
    """
    chosen = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    # Word hashes repeat, so a large dictionary stores them in two or three bytes each.
    lines = saved(_line_sets(chosen), "line-sets", **{"parquet.dictionary.page.size": str(8 << 20)})
    send = docs.sparkSession.sparkContext.broadcast
    counts = send(_word_counts(lines))
    found = saved(_few_candidates(_prefixes(lines, counts), few, looked_at), "line-candidates")
    matched = _verified(found.where("e_key IS NOT NULL"), lines)
    left = saved(found.where("e_key IS NULL").select("key", "word").join(matched, "key", "left_anti").distinct(), "open-lines")
    if not left.isEmpty():
        rest = saved(_prefixes(lines, counts, send(_bitmap(left, "word"))), "line-prefixes")
        matched = matched.union(_verified(_all_candidates(rest, left), lines)).distinct()
    firsts = lines.groupBy("key").agg(F.min(F.struct("id", "line")).alias("first"))
    marked = firsts.join(matched.withColumn("matched", F.lit(True)), "key", "left")
    repeated = F.coalesce("matched", F.lit(False)) | (F.struct("id", "line") != F.col("first"))
    return lines.join(marked, "key").select("id", "line", repeated.alias("repeated"))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the lines removed that repeat an earlier one; lines without a word stay. Ids must name one row each."""
    gone = repeated_lines(docs, id_col, text_col).where("repeated").groupBy(F.col("id").alias("_id")).agg(F.collect_set("line").alias("_gone"))
    kept = F.filter(F.split(text_col, "\n"), lambda line, i: ~F.array_contains("_gone", i.cast("long")))
    text = F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    joined = docs.join(gone, F.col(id_col).cast("long").eqNullSafe(F.col("_id")), "left")
    return joined.select(*[text.alias(c) if c == text_col else F.col(c) for c in docs.columns])
