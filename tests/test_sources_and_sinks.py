"""Readers and sinks on small files the tests write: workbooks, CSV quarantine, store, export."""

import csv
import datetime as dt
import io
import os
import random
import zipfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.plans.measure_store import MeasureStore
from patronage.sources import INVOICE_LINES_SCHEMA
from patronage.sources.sinks import export_by_segment
from patronage.sources.workbooks import first_sheet_rows, read_workbooks
from patronage.streaming import tables

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
PNS = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'


def _workbook(sheet_rows_xml: str, shared: list[str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {NS} {RNS}><sheets><sheet name="S" sheetId="1" r:id="rId7"/></sheets></workbook>')
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships {PNS}><Relationship Id="rId7" Type="worksheet" Target="worksheets/data.xml"/></Relationships>',
        )
        z.writestr("xl/sharedStrings.xml", f"<sst {NS}>" + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        z.writestr("xl/worksheets/data.xml", f"<worksheet {NS}><sheetData>{sheet_rows_xml}</sheetData></worksheet>")
    return buf.getvalue()


def test_workbook_cells(spark, tmp_path):
    # A small workbook made up for the test: shared and inline strings, a boolean, a gap, a number as text.
    rows = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="inlineStr"><is><t>flag</t></is></c></row>'
        '<row r="2"><c r="A2"><v>101</v></c><c r="B2" t="inlineStr"><is><t>Urban</t></is></c><c r="C2" t="b"><v>1</v></c></row>'
        '<row r="3"><c r="A3" t="s"><v>2</v></c><c r="C3" t="b"><v>0</v></c></row>'
    )
    data = _workbook(rows, ["customer_id", "zip_code", "102"])
    assert first_sheet_rows(data) == [["customer_id", "zip_code", "flag"], ["101", "Urban", "true"], ["102", None, "false"]]
    folder = tmp_path / "books"
    folder.mkdir()
    (folder / "one.xlsx").write_bytes(data)
    schema = T.StructType([T.StructField("customer_id", T.LongType()), T.StructField("zip_code", T.StringType()),
                           T.StructField("flag", T.StringType())])
    got = sorted(tuple(r) for r in read_workbooks(spark, str(folder), schema).collect())
    assert got == [(101, "Urban", "true", "one.xlsx"), (102, None, "false", "one.xlsx")]


def test_measure_store_merges_once(spark, tmp_path):
    lines = spark.createDataFrame(
        [
            ("1", "A", "X", 2, "8/1/2011 9:07", 1.0, 7, "France", dt.datetime(2011, 8, 1, 9, 10)),
            ("2", "A", "X", 1, "9/2/2011 10:00", 3.0, 7, "France", dt.datetime(2011, 9, 2, 10, 5)),
            ("3", "A", "X", 1, "9/3/2011 10:00", 4.0, 8, "France", dt.datetime(2011, 9, 3, 10, 5)),
        ],
        INVOICE_LINES_SCHEMA,
    )
    store = MeasureStore(spark, str(tmp_path / "store"))
    early = lines.where(F.col("ingest_ts") < F.lit(dt.datetime(2011, 9, 1)))
    late = lines.where(F.col("ingest_ts") >= F.lit(dt.datetime(2011, 9, 1)))
    assert store.merge(early, "a") and store.merge(late, "b")
    assert not store.merge(late, "b")
    # A version that never finished (no completion marker) is ignored.
    late.write.parquet(str(tmp_path / "store" / "version=00000099" / "data"))
    got = {r["customer_id"]: (r["frequency"], r["revenue"]) for r in store.table().collect()}
    assert got == {7: (2, 5.0), 8: (1, 4.0)}


def test_export_replaces_the_whole_folder(spark, tmp_path):
    df = spark.createDataFrame([(1, "Low-Value"), (2, "High-Value")], "customer_id long, segment string")
    target = str(tmp_path / "out")
    assert export_by_segment(df, target) == export_by_segment(df.where("customer_id = 1"), target) == target
    assert [d for d in os.listdir(target) if d.startswith("segment=")] == ["segment=Low-Value"]
    back = spark.read.option("header", True).csv(target).collect()
    assert [(r["customer_id"], r["segment"]) for r in back] == [("1", "Low-Value")]


def _csv(folder, *lines, header="invoice_no,stock_code,description,quantity,invoice_date,unit_price,customer_id,country"):
    folder.mkdir()
    (folder / "part.csv").write_text("\n".join([header, *lines]) + "\n", encoding="latin-1")
    return str(folder)


def test_merge_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    when = dt.datetime(2011, 8, 1, 9, 10)
    line = lambda customer, price: ("1", "A", "X", 1, "8/1/2011 9:07", price, customer, "France", when)
    store = MeasureStore(spark, str(tmp_path / "store"), buckets=8)
    store.merge(spark.createDataFrame([line(c, 1.0) for c in range(40)], INVOICE_LINES_SCHEMA), "all")
    store.merge(spark.createDataFrame([line(3, 5.0), line(99, 2.0)], INVOICE_LINES_SCHEMA), "two")
    written = [d for d in os.listdir(tmp_path / "store" / "version=00000002" / "data") if d.startswith("bucket=")]
    assert 1 <= len(written) <= 2
    store.merge(spark.createDataFrame([], INVOICE_LINES_SCHEMA), "none")
    got = {r["customer_id"]: r["revenue"] for r in store.table().collect()}
    assert got == {c: 1.0 for c in range(40)} | {3: 6.0, 99: 2.0}


def test_keyed_log_is_compacted_and_replayed_safely(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_EVERY", 3)
    path = str(tmp_path / "log")
    for batch_id in [0, 1, 2, 3, 3, 4, 5, 6, 6]:  # two batches run twice
        tables.append_batch(spark.createDataFrame([(batch_id % 4, batch_id), (9, batch_id)], "k int, v int"), path, batch_id, ["k"])
    assert sorted(os.listdir(f"{path}/snapshots")) == ["version=000000000003", "version=000000000006"]
    assert {r["k"]: r["v"] for r in tables.current_rows(spark, path, ["k"], ["v"]).collect()} == {0: 4, 1: 5, 2: 6, 3: 3, 9: 6}
