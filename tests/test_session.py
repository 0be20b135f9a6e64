"""Session helpers, the job list and small profile operators."""

from __future__ import annotations

from quarry import jobs
from quarry.__main__ import main
from quarry.operators.profile import table_shape
from quarry.session import checkpoint_dir, work_path


def test_work_paths_are_unique_and_under_the_checkpoint_folder(spark):
    base = checkpoint_dir(spark)  # with its scheme, so that the path stays on its file system
    a, b = work_path(spark, "job"), work_path(spark, "job")
    assert a != b and a.startswith(base.rstrip("/")) and "/quarry-work/job/" in a


def test_every_job_takes_spark_and_a_folder():
    import inspect
    assert "default_rate_by_sex" in jobs.JOBS and "feed_ingest" in jobs.JOBS
    for fn in jobs.JOBS.values():
        assert list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]
        assert fn.__doc__


def test_command_line_lists_jobs(capsys):
    assert main(["list"]) == 0
    assert "vehicle_line_count" in capsys.readouterr().out.split()


def test_table_shape(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "x int, y string")
    row = table_shape(df).first()
    assert (row["rows"], row["columns"]) == (2, 2)


def test_command_line_runs_a_job(spark, small_dir):
    import os
    import tempfile
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    assert main(["run", "vehicle_line_count", small_dir, out]) == 0
    row = spark.read.parquet(out).first()
    assert row["lines"] == row["header_lines"] + row["blank_lines"] + row["data_lines"]
