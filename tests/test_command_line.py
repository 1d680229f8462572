"""The command line writes every product of a job."""

from patronage import cli
from tests.conftest import data_dir


def test_response_model_writes_holdout_probabilities(spark, tmp_path):
    out = str(tmp_path / "response")
    cli.main(["response_model_uptick", "--tables", data_dir("sf0.001"), "--out", out])
    assert all(0 <= r["conversion_probability"] <= 1 for r in spark.read.parquet(f"{out}/probabilities").collect())
    assert {r["offer"] for r in spark.read.parquet(f"{out}/uptick").collect()} == {"Discount", "Buy One Get One"}


def test_job_parameters_reach_the_job(spark, tmp_path):
    out = str(tmp_path / "segments")
    cli.main(["rfm_segmentation", "--tables", data_dir("sf0.001"), "--out", out, "--param", "start=2011-06-01"])
    later = spark.read.parquet(out).count()
    cli.main(["rfm_segmentation", "--tables", data_dir("sf0.001"), "--out", f"{out}-all"])
    assert 0 < later < spark.read.parquet(f"{out}-all").count()
