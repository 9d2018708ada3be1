"""The command-line runner finds the jobs and runs one."""

from __future__ import annotations

from comparison import data_dir
from keyfold import cli


def test_jobs_are_listed():
    jobs = cli.available_jobs()
    for name in ("id_mapping", "trip_current_state", "behavior_snapshot", "stream_id_mapping",
                 "trip_json_ingest", "table_to_csv"):
        assert name in jobs
    assert "identity_rows" not in jobs


def test_runs_a_job_with_parameters(spark, tmp_path):
    source = data_dir("sf0.001")
    out = str(tmp_path / "out")
    cli.main(["multi_device_users", source, "--param", "start=20241101", "--param", "end=20241201",
              "--output", out])
    assert spark.read.parquet(out).columns == ["user_id", "total"]
