"""Spreadsheet workbooks (XLSX) read as a distributed job.

Each workbook is one ``binaryFile`` row and is decoded where it is read: an executor
opens the ZIP container, finds the first sheet through the workbook relations, and
turns its rows into text cells (shared strings, inline strings, numbers, booleans;
cached values for formulas). The first row names the columns; the declared schema
then types the text with guarded casts. A ZIP cannot be split, so parallelism is one
task per file and a folder of many workbooks spreads over the cluster.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _number_text(v: str) -> str:
    """Numbers keep their stored text, except that whole values drop a trailing '.0'."""
    return v[:-2] if v.endswith(".0") else v


def first_sheet_rows(data: bytes) -> list[list[str | None]]:
    """Cell text of the first sheet, row by row, with None for empty cells."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        sheet = wb.find("m:sheets/m:sheet", _NS)
        rid = sheet.get(f"{{{_NS['r']}}}id")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("rel:Relationship", _NS) if r.get("Id") == rid)
        target = target.lstrip("/")
        path = target if target.startswith("xl/") else f"xl/{target}"
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.findall("m:si", _NS)]
        root = ET.fromstring(z.read(path))
    rows: list[list[str | None]] = []
    for row in root.iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, str | None] = {}
        for c in row.findall("m:c", _NS):
            idx = _column_index(_CELL_REF.match(c.get("r")).group(1)) if c.get("r") else len(cells)
            kind = c.get("t", "n")
            v = c.find("m:v", _NS)
            if kind == "s":
                value = shared[int(v.text)] if v is not None else None
            elif kind == "inlineStr":
                is_node = c.find("m:is", _NS)
                value = _text(is_node) if is_node is not None else None
            elif kind == "b":
                value = None if v is None else ("true" if v.text == "1" else "false")
            elif kind in ("str", "e"):
                value = v.text if v is not None else None
            else:
                value = _number_text(v.text) if v is not None and v.text is not None else None
            cells[idx] = value
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def read_workbooks(spark: SparkSession, path: str, schema: T.StructType, glob: str = "*.xlsx") -> DataFrame:
    """One typed row per data row of the first sheet of every workbook, plus ``source_file``."""
    names = schema.fieldNames()
    text_schema = T.StructType([T.StructField(n, T.StringType()) for n in names] + [
        T.StructField("source_file", T.StringType())
    ])

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                rows = first_sheet_rows(bytes(content))
                if not rows:
                    continue
                header = [h.strip() if h else h for h in rows[0]]
                pos = {h: i for i, h in enumerate(header) if h}
                out = {n: [(r[pos[n]] if n in pos and pos[n] < len(r) else None) for r in rows[1:]] for n in names}
                out["source_file"] = [file_path.rsplit("/", 1)[-1]] * (len(rows) - 1)
                yield pd.DataFrame(out, columns=names + ["source_file"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path", "content")
    raw = files.mapInPandas(decode, text_schema)
    typed = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            typed.append(c.alias(f.name))
        elif isinstance(f.dataType, (T.IntegerType, T.LongType)):
            typed.append(F.when(c.rlike(r"^[+-]?\d+$"), c.try_cast(f.dataType)).alias(f.name))
        else:
            typed.append(c.try_cast(f.dataType).alias(f.name))
    return raw.select(*typed, "source_file")
