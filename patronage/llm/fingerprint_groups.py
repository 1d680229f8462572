"""Near-duplicate groups of documents by 64-bit similarity fingerprints.

A document's fingerprint has a bit set where more than half of its word shingles' hashes
have it set. Documents whose fingerprints differ in at most two bits are linked, and
linked documents form groups.

Finding the links: a fingerprint is cut into segments of 23, 23 and 18 bits. With two
flipped bits in all, either the third segment is untouched and one of the others has at
most one flip, or one of the first two is untouched and the other has at most one flip.
Each case gives an exact segment plus a codeword key (``golay``) that survives one flip;
fingerprints sharing such a key are compared. Equal fingerprints are compared once,
however many documents share them, and the link table is only ever joined and aggregated.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.batches import map_texts, saved, utf8
from patronage.llm.components import connected_components
from patronage.llm.golay import own_keys, probe_keys

HASH_SEED = 42
MAX_BITS = 2
LOW, HIGH = (1 << 23) - 1, (1 << 18) - 1


def fingerprint(text: bytes, shingle: int) -> int:
    """Majority bits of the XXH64 hashes of all runs of ``shingle`` lower-cased words; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, HASH_SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-shingle])).tolist()
    parts = map(joined.__getitem__, map(slice, starts, (ends[shingle - 1 :] - 1).tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(HASH_SEED)), np.uint64, len(starts))
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """(id, fp long) per row of ``docs``: the fingerprint's 64 bits as a signed long. Null text has no words."""

    def make():
        def work(batch: pa.RecordBatch) -> dict:
            found = np.array([fingerprint(t, shingle) for t in utf8(batch.column(1))], np.uint64)
            return {"id": batch.column(0), "fp": pa.array(found.view(np.int64))}

        return work

    chosen = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_texts(chosen, make, "id long, fp long")


def _keyed(distinct: DataFrame, probe: bool) -> DataFrame:
    """Rows (key, fp, id): four keys per fingerprint, or with ``probe`` all keys that one flip can lead to."""

    def make():
        def work(batch: pa.RecordBatch) -> dict | None:
            fp, ids = (np.asarray(batch.column(i), dtype=np.int64) for i in (0, 1))
            a, b, c = fp & LOW, fp >> 23 & LOW, fp >> 46 & HIGH
            out = []
            for tag, (exact, coded) in enumerate(((c, a), (c, b), (b, a), (a, b))):
                codes = probe_keys(coded) if probe else own_keys(coded)[:, None]
                codes = np.sort(codes.astype(np.int64), axis=1)
                new = np.ones(codes.shape, bool)
                new[:, 1:] = codes[:, 1:] != codes[:, :-1]
                rows, cols = np.nonzero(new)
                out.append(((tag << 35 | exact[rows] << 12 | codes[rows, cols]), fp[rows], ids[rows]))
            key, fps, named = (np.concatenate(x) for x in zip(*out))
            return {"key": key, "fp": fps, "id": named}

        return work

    def run(batches):
        work = make()
        for batch in batches:
            yield pa.RecordBatch.from_pydict(work(batch))

    return distinct.select("fp", "id").mapInArrow(run, "key long, fp long, id long")


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """(u, v): ids of all pairs of ``distinct`` rows (fp, id) whose fingerprints differ in one or two bits."""
    own = _keyed(distinct, probe=False)
    probes = _keyed(distinct, probe=True).select("key", F.col("fp").alias("other"), F.col("id").alias("other_id"))
    near = (F.col("fp") < F.col("other")) & (F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= MAX_BITS)
    return own.join(probes, "key").where(near).select(F.col("id").alias("u"), F.col("other_id").alias("v"))


def fingerprint_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """(id, fp, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links of at most two
    differing bits, the row's own included. Rows with a null id are grouped but never
    name a group: a group of such rows alone has a null component_id. Texts without a
    word have fingerprint 0 and are linked like any other.
    """
    marked = saved(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = saved(marked.groupBy("fp").agg(F.min("id").alias("id")), "distinct-fingerprints")
    named = distinct.where("id IS NOT NULL")
    joined = connected_components(fingerprint_links(named))
    roots = named.join(joined, F.col("id") == F.col("node"), "left").select(
        "fp", F.coalesce("component", "id").alias("component_id")
    )
    return marked.join(roots, "fp", "left").select("id", "fp", "component_id")


def keep_first_of_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.

    A row that repeats another's id and text counts once. Rows with a null id all stay,
    because no id says which of them to remove.
    """
    groups = fingerprint_groups(docs, id_col, text_col, shingle)
    first = groups.where("component_id = id").select(F.col("id").alias("_first")).distinct()
    named = docs.join(first, F.col(id_col).cast("long") == F.col("_first"), "left_semi")
    return named.dropDuplicates([id_col, text_col]).unionByName(docs.where(F.col(id_col).isNull()))
