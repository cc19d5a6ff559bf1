"""The command-line runner: job discovery and one job written to Parquet."""

from __future__ import annotations

import os

from clickforge.__main__ import available_jobs, main
from clickforge.plans import tokens
from oracle import assert_same


def test_jobs_are_found_by_name():
    jobs = available_jobs()
    assert {"hot_products_report", "word_count", "ad_realtime_app",
            "phone_flow_totals"} <= set(jobs)
    assert all(callable(fn) for fn in jobs.values())


def test_runs_a_job_into_parquet(spark, small_dir, duck_small, tmp_folder, capsys):
    out = os.path.join(tmp_folder, "wc")
    assert main(["word_count", small_dir, out]) == 0
    assert_same(spark.read.parquet(out), duck_small, tokens.WORD_COUNT_SQL)
    assert main(["--list"]) == 0
    assert "word_count" in capsys.readouterr().out
