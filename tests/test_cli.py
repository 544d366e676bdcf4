"""The command line lists jobs and writes a job's result."""

from __future__ import annotations

import os

from estatelens.__main__ import available_jobs, main


def test_list_and_run(spark, sf_dir, scratch_dir, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "agent_revenue" in listed and listed == sorted(available_jobs())
    out = os.path.join(scratch_dir, "price_buckets")
    assert main(["run", "price_buckets", sf_dir, out]) == 0
    assert spark.read.parquet(out).count() == 4
