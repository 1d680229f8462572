"""Running a text function over every row of a table in Arrow batches, and saving results between steps."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.session import new_work_dir

BATCH_TEXT_BYTES = 8 << 20


def text_slices(batch: pa.RecordBatch, text: int, limit: int = BATCH_TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` cut into runs of rows with about ``limit`` bytes of text or of 64-bit numbers (one row at least), to bound memory."""
    column = batch.column(text)
    sizes = pc.multiply(pc.list_value_length(column), 8) if pa.types.is_list(column.type) else pc.binary_length(column)
    ends = np.cumsum(np.asarray(pc.fill_null(sizes, 0), dtype=np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_texts(
    df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], dict]], schema: str, text: int = 1, limit: int = BATCH_TEXT_BYTES
) -> DataFrame:
    """One output table from ``df``: ``make()`` runs once per task and gives a function of a small batch.

    ``text`` is the position of the column whose bytes bound the batch size, to about ``limit``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for part in text_slices(batch, text, limit):
                out = work(part)
                if out is not None:
                    yield pa.RecordBatch.from_pydict(out)

    return df.mapInArrow(run, schema)


def utf8(column: pa.Array) -> list[bytes]:
    """Texts as UTF-8 bytes; null becomes empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def texts(column: pa.Array) -> list[str]:
    """Texts as strings; null becomes empty."""
    return [t or "" for t in column.to_pylist()]


def saved(df: DataFrame, job: str, **options: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, so that later steps do not compute it again."""
    path = new_work_dir(df.sparkSession, job)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_order(df: DataFrame) -> list[Column]:
    """Columns that sort ``df`` as it was written, if it was read from files; else as its partitions lie."""
    try:
        df.select("_metadata.row_index")
    except AnalysisException:
        return [F.monotonically_increasing_id()]
    return [F.col("_metadata.file_name"), F.col("_metadata.row_index")]


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


SLICE = 1 << 12
SUMS = "name string, slice int, rows long, sums binary"


def sum_slices(name: str, rows: int, sums: np.ndarray) -> pa.RecordBatch:
    """One task's sums under a name, cut into compressed slices that can be added apart from each other."""
    parts = [zlib.compress(part.astype("<i8").tobytes(), 1) for part in sums.reshape(-1, SLICE)]
    return pa.RecordBatch.from_pydict(
        {"name": pa.array([name] * len(parts)), "slice": pa.array(range(len(parts)), pa.int32()), "rows": pa.array([rows] * len(parts), pa.int64()), "sums": pa.array(parts, pa.binary())}
    )


def added_sums(parts: DataFrame) -> dict[str, tuple[int, np.ndarray]]:
    """Total rows and sums of each name over all tasks. Their size depends on the names and slices alone."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, int], list] = {}
        for batch in batches:
            for row in batch.to_pylist():
                total = held.setdefault((row["name"], row["slice"]), [0, np.zeros(SLICE, np.int64)])
                total[0] += row["rows"]
                total[1] += np.frombuffer(zlib.decompress(row["sums"]), "<i8")
        for (name, part), (rows, sums) in held.items():
            packed = zlib.compress(sums.tobytes(), 1)
            yield pa.RecordBatch.from_pydict({"name": pa.array([name]), "slice": pa.array([part], pa.int32()), "rows": pa.array([rows], pa.int64()), "sums": pa.array([packed], pa.binary())})

    found: dict[str, list] = {}
    for row in parts.repartition("name", "slice").mapInArrow(add, SUMS).collect():
        found.setdefault(row["name"], []).append(row)
    return {
        name: (rows[0]["rows"], np.concatenate([np.frombuffer(zlib.decompress(r["sums"]), "<i8") for r in sorted(rows, key=lambda r: r["slice"])]))
        for name, rows in found.items()
    }
