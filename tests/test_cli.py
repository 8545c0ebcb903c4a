"""The command line lists the reports and writes one."""

from __future__ import annotations

import os
import tempfile

from tillroll.__main__ import main, reports


def test_run_writes_a_report(spark, small_dir, capsys):
    out = os.path.join(tempfile.mkdtemp(prefix="tillroll-cli-"), "months")
    assert main(["run", "revenue_monthly", "--tables", small_dir, "--out", out]) == 0
    assert "rows written" in capsys.readouterr().out
    assert spark.read.parquet(out).count() == 36
