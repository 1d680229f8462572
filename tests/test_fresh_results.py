"""Jobs see what their tables hold now, and leave nothing cached behind."""

import datetime as dt

import pandas as pd
import pytest

from patronage.functions import invoice_ts, to_number
from patronage.learning.artefacts import new_version, newest_version, publish
from patronage.plans.reports import customer_rfm_measures
from patronage.plans.segmentation import rfm_segmentation


def _add_customers(folder, name, customers):
    """Invoice lines made up for the test, written without Spark, as another program would."""
    folder.mkdir(exist_ok=True)
    rows = [(str(c), "A", "X", 1 + c, "8/1/2011 9:07", 1.0, c, "France", pd.Timestamp(dt.datetime(2011, 8, 1, 9, 10))) for c in customers]
    names = ["invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price", "customer_id", "country", "ingest_ts"]
    table = pd.DataFrame(rows, columns=names).astype({"quantity": "int32", "ingest_ts": "datetime64[us]"})
    table.to_parquet(folder / f"{name}.parquet")


@pytest.mark.parametrize("job", [customer_rfm_measures, rfm_segmentation])
def test_job_sees_files_added_since_its_last_call(spark, tmp_path, job):
    folder = tmp_path / "invoice_lines.parquet"
    _add_customers(folder, "first", range(1, 7))
    assert job(spark, str(tmp_path)).count() == 6
    _add_customers(folder, "second", range(7, 10))
    assert job(spark, str(tmp_path)).count() == 9
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_unfinished_model_version_is_ignored(spark, tmp_path):
    folder = str(tmp_path / "model")
    assert newest_version(spark, folder) is None
    done, broken = new_version(folder), new_version(folder)
    publish(spark, done)
    spark.range(1).write.parquet(f"{broken}/trees")
    assert newest_version(spark, folder) == done


def test_line_ends_and_second_60_do_not_parse(spark):
    texts = ["2011-05-01 10:00:60", "2011-05-01 10:00:59\n", "5/1/2011 10:00\n", "2011-05-01 10:00:59"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] is None for r in df.select(invoice_ts("t")).collect()] == [True, True, True, False]
    assert spark.createDataFrame([("12\n",)], "t string").select(to_number("t")).first()[0] is None
