"""The command line finds every query and runs one."""

from __future__ import annotations

import os

from dialtone.__main__ import main
from dialtone.session import fresh_folder


def test_run_writes_result(spark, sf0001):
    out = f"{fresh_folder(spark, 'cli')}/plan_rates"
    assert main(["churn_rate_by_plan", sf0001, "--out", out]) == 0
    assert os.path.isdir(out)
    assert spark.read.parquet(out).columns == ["plan_type", "total", "churned", "active", "churn_rate"]
