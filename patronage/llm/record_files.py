"""Token ids of documents in length-delimited binary record files with an offset index.

A record is the payload's length (64 bits), a masked CRC-32C of those bytes, the payload,
and a masked CRC-32C of the payload, all little-endian: the framing of TFRecord files. The
payload is the document's id (64 bits) and its token ids, 16 bits each where the
vocabulary allows it, else 32.

Documents lie in order of id, or in another order such as that of a training run. Each
task writes one file under a name of its own; the index, a Parquet table with the place of
every record, names the files that count, so a task that ran twice leaves no double.
Readers can shuffle the index and read records one by one. Paths may lie on any file system that ``pyarrow.fs`` reaches.
"""

from __future__ import annotations

import os
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.batches import text_slices, texts

BLOCK = 64
#: Reversed Castagnoli polynomial, and the constant that masked checksums add.
CASTAGNOLI, MASK = 0x82F63B78, 0xA282EAD8
#: Most words kept between batches; they take about 120 MB.
CACHED_WORDS = 500_000
#: What stands between words that are encoded together, and how many these are.
SEPARATOR, JOINED_WORDS = "|", 512
READ_BYTES = 4 << 20
#: Longest run of characters that is encoded and remembered as one word.
LONG_WORD = 64


@lru_cache(maxsize=1)
def _crc_tables() -> np.ndarray:
    """Row k: what a byte adds to the checksum when k bytes of its block follow it."""
    byte = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        byte = np.where(byte & 1, byte >> 1 ^ np.uint32(CASTAGNOLI), byte >> 1)
    rows = [byte]
    for _ in range(BLOCK - 1):
        rows.append(byte[rows[-1] & 0xFF] ^ rows[-1] >> 8)
    return np.stack(rows)


def masked_crcs(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Masked CRC-32C of the slices of ``data`` (bytes) that begin at ``starts``; each has four bytes or more."""
    if not len(sizes):
        return np.zeros(0, np.uint32)
    table = _crc_tables()
    blocks = -(-sizes // BLOCK)
    first = np.concatenate(([0], np.cumsum(blocks)))
    padded = np.zeros(first[-1] * BLOCK, np.uint8)
    begins = first[1:] * BLOCK - sizes  # zeros in front do not change the sum
    for to, at, size in zip(begins.tolist(), starts.tolist(), sizes.tolist()):
        padded[to : to + size] = data[at : at + size]
    for i in range(4):
        padded[begins + i] ^= 0xFF
    columns = padded.reshape(-1, BLOCK)
    sums = np.zeros(len(columns), np.uint32)
    for i in range(BLOCK):
        sums ^= table[BLOCK - 1 - i][columns[:, i]]
    crc = np.zeros(len(sizes), np.uint32)
    order = np.argsort(-blocks, kind="stable")
    for step in range(int(blocks.max())):
        live = order[: np.searchsorted(-blocks[order], -step)]
        c = crc[live]
        moved = table[BLOCK - 1][c & 0xFF] ^ table[BLOCK - 2][c >> 8 & 0xFF] ^ table[BLOCK - 3][c >> 16 & 0xFF] ^ table[BLOCK - 4][c >> 24]
        crc[live] = moved ^ sums[first[live] + step]
    crc = ~crc
    return (crc >> 15 | crc << 17) + np.uint32(MASK)


class WordEncoder:
    """Token ids of whole texts under a tokenizer that never joins text across white space.

    Each word is encoded by the tokenizers library once and its ids are kept. New words are
    encoded many at a time, with a separator between them if the tokenizer keeps it apart.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[str, bytes] = {"": b""}
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.marks_apart = all(ids("thin" + m) == ids("thin") + ids(m) for m in (".", ",", ".,"))
        self.separator = ids(SEPARATOR)
        if len(self.separator) != 1 or ids(f"thin {SEPARATOR} thin") != ids("thin") + self.separator + ids("thin"):
            self.separator = None

    def _encode_new(self, words: list[str]) -> None:
        alone = words
        if self.separator:
            alone, joined = [w for w in words if SEPARATOR in w], [w for w in words if SEPARATOR not in w]
            groups = [joined[i : i + JOINED_WORDS] for i in range(0, len(joined), JOINED_WORDS)]
            texts = [f" {SEPARATOR} ".join(group) for group in groups]
            for group, encoding in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
                ids = np.array(encoding.ids, "<u4")
                ends = np.append(np.flatnonzero(ids == self.separator[0]), len(ids))
                if len(ends) != len(group):  # a word that the separator does not keep apart
                    alone += group
                    continue
                data, start = ids.tobytes(), 0
                for word, end in zip(group, ends.tolist()):
                    self.known[word] = data[4 * start : 4 * end]
                    start = end + 1
        for word, encoding in zip(alone, self.tokenizer.encode_batch_fast(alone, add_special_tokens=False)):
            self.known[word] = array("I", encoding.ids).tobytes()

    def encode(self, batch: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers."""
        split = [t.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") for t in batch]
        words = set().union(*split)
        if len(self.known) > CACHED_WORDS:
            self.known = {"": b""} | {word: self.known[word] for word in words if word in self.known}
        known = self.known
        new = words.difference(known)
        closed = {}  # words with closing marks, which are pieces of their own
        for word in new if self.marks_apart else ():
            if word[-1] in ".,":
                letters = word.rstrip(".,")
                if letters.lower()[-1:].isalpha():
                    closed[word] = (letters, word[len(letters) :])
        whole = list((new - closed.keys()).union(*closed.values()).difference(known) if closed else new)
        self._encode_new(whole)
        for word, (letters, marks) in closed.items():
            known[word] = known[letters] + known[marks]
        found = [b"".join(map(known.__getitem__, words)) for words in split]
        for word in new.union(whole):
            if len(word) > LONG_WORD:
                del known[word]
        return found


def _frames(ids: list[int], tokens: list[np.ndarray], width: int) -> tuple[bytes, np.ndarray]:
    """Framed records of a batch, and their sizes."""
    payloads = [i.to_bytes(8, "little", signed=True) + t.astype(f"<u{width}").tobytes() for i, t in zip(ids, tokens)]
    sizes = np.array([len(p) for p in payloads], np.int64)
    data = np.frombuffer(b"".join(payloads), np.uint8)
    lengths = sizes.astype("<u8").view(np.uint8)
    heads = masked_crcs(lengths, np.arange(len(sizes)) * 8, np.full(len(sizes), 8)).astype("<u4").tobytes()
    tails = masked_crcs(data, np.cumsum(sizes) - sizes, sizes).astype("<u4").tobytes()
    lengths = lengths.tobytes()
    framed = (
        part
        for k, payload in enumerate(payloads)
        for part in (lengths[8 * k : 8 * k + 8], heads[4 * k : 4 * k + 4], payload, tails[4 * k : 4 * k + 4])
    )
    return b"".join(framed), sizes + 16


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs, so that known words stay known."""
    return WordEncoder(tokenizer_json)


INDEX = "id long, file string, part int, position long, size long, n_tokens long"


def write_records(
    docs: DataFrame,
    tokenizer: str,
    folder: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    files: int | None = None,
    order: list[Column] | None = None,
) -> DataFrame:
    """Encode all ``docs``, write their records under ``folder``, and return the index read back from it.

    ``end_id`` closes every document; a null text gives that id alone. Rows with a null id
    cannot be addressed and are left out. Rows that share an id each get a record. There
    are as many files as shuffle partitions unless ``files`` says otherwise. Records follow
    ``order``, by default the ids and then the texts.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as f:
        spec = spark.sparkContext.broadcast(f.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(spec.value)
        top = max(encoder.tokenizer.get_vocab_size(with_added_tokens=True) - 1, end_id)
        width = 2 if top < 1 << 16 else 4
        name = f"records-{width * 8}-{uuid.uuid4().hex}.bin"
        store, root = fs.FileSystem.from_uri(folder)
        position, out, task = 0, None, TaskContext.get().partitionId()
        try:
            for batch in batches:
                for part in text_slices(batch, 1, READ_BYTES):
                    if out is None:
                        store.create_dir(root, recursive=True)
                        out = store.open_output_stream(f"{root}/{name}")
                    ids = part.column(0).to_pylist()
                    tokens = [np.append(np.frombuffer(t, "<u4"), np.uint32(end_id)) for t in encoder.encode(texts(part.column(1)))]
                    framed, sizes = _frames(ids, tokens, width)
                    out.write(framed)
                    begins = position + np.cumsum(sizes) - sizes
                    position += len(framed)
                    yield pa.RecordBatch.from_pydict(
                        {"id": part.column(0), "file": pa.array([name] * len(ids)), "part": pa.array([task] * len(ids), pa.int32()), "position": pa.array(begins), "size": pa.array(sizes), "n_tokens": pa.array([len(t) for t in tokens], pa.int64())}
                    )
        finally:
            if out is not None:
                out.close()

    places = [column.alias(f"order_{i}") for i, column in enumerate(order or [])]
    by = [f"order_{i}" for i in range(len(places))] or ["id", "text"]
    chosen = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), *places).where("id IS NOT NULL")
    count = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = chosen.repartitionByRange(count, *by[: len(places) or 1]).sortWithinPartitions(*by)
    ordered.select("id", "text").mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def _records(stream, size: int, width: int) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """(ids, token ids) of a run of records, a few megabytes at a time; a wrong checksum is an error."""
    rest, left = b"", size
    while left or rest:
        more = stream.read(min(left, max(READ_BYTES, len(rest))))
        left -= len(more)
        if left and not more:
            raise OSError("a record file is shorter than its index says")
        data, at, places = rest + more, 0, []
        while at + 12 <= len(data):
            length = int.from_bytes(data[at : at + 8], "little")
            if at + length + 16 > len(data):
                break
            places.append((at, length))
            at += length + 16
        if not places and not left:
            raise OSError("a record file ends inside a record")
        rest = data[at:]
        if places:
            raw = np.frombuffer(data, np.uint8)
            starts, lengths = np.array(places, np.int64).T
            four = lambda where: raw[where[:, None] + np.arange(4)].copy().view("<u4")[:, 0]
            if (masked_crcs(raw, starts, np.full(len(starts), 8)) != four(starts + 8)).any() or (
                masked_crcs(raw, starts + 12, lengths) != four(starts + 12 + lengths)
            ).any():
                raise OSError("a record's checksum does not match")
            ids = [int.from_bytes(data[s + 12 : s + 20], "little", signed=True) for s in starts.tolist()]
            yield np.array(ids, np.int64), [np.frombuffer(data, f"<u{width}", (n - 8) // width, s + 20) for s, n in places]


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """(id, start, n_tokens, ids_crc32) of every record, from the files that the index names.

    ``start`` counts the ids of all records before it in the order they were written in; ``ids_crc32`` is the
    CRC-32 of the record's ids as little-endian 32-bit numbers.
    """
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    files = index.groupBy("file").agg(F.min("part").alias("part"), F.sum("size").alias("bytes"), F.sum("n_tokens").alias("tokens"))
    listed, before = [], 0
    for row in sorted(files.collect(), key=lambda r: r["part"]):  # one small row for each file
        listed.append((row["file"], before, row["bytes"]))
        before += row["tokens"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                start, width = row["before"], int(row["file"].split("-")[1]) // 8
                with store.open_input_stream(f"{root}/{row['file']}") as stream:
                    for ids, tokens in _records(stream, row["bytes"], width):
                        counts = np.array([len(t) for t in tokens], np.int64)
                        sums = [zlib.crc32(t.astype("<u4").tobytes()) for t in tokens]
                        yield pa.RecordBatch.from_pydict(
                            {"id": pa.array(ids), "start": pa.array(start + np.cumsum(counts) - counts), "n_tokens": pa.array(counts), "ids_crc32": pa.array(sums, pa.int64())}
                        )
                        start += int(counts.sum())

    if not listed:
        return spark.createDataFrame([], "id long, start long, n_tokens long, ids_crc32 long")
    rows = spark.createDataFrame(spark.sparkContext.parallelize(listed, len(listed)), "file string, before long, bytes long")
    return rows.mapInArrow(read, "id long, start long, n_tokens long, ids_crc32 long")


def records_at(index: DataFrame, folder: str) -> DataFrame:
    """(id, tokens) of the records that ``index`` rows point to, read one by one in the order of those rows.

    ``index`` is the index of ``folder`` or any part of it, sampled or shuffled as a reader likes.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, stream = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["file"] != name:
                    name, stream = row["file"], store.open_input_file(f"{root}/{row['file']}")
                stream.seek(row["position"])
                for ids, tokens in _records(stream, row["size"], int(name.split("-")[1]) // 8):
                    yield pa.RecordBatch.from_pydict({"id": pa.array(ids), "tokens": pa.array([t.astype("<i8") for t in tokens], pa.list_(pa.int64()))})

    return index.select("file", "position", "size").mapInArrow(read, "id long, tokens array<long>")
