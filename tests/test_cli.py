import os

from tubelake import cli


def test_cli_writes_a_job_result(spark, sf001, tmp_path):
    out = str(tmp_path / "top")
    cli.main(["top_viewed_videos", sf001, out, "n=3"])
    assert spark.read.parquet(out).count() == 3
    assert os.path.isdir(out)
