"""The command-line runner lists jobs and writes a job's result."""

import os

from orderscrub import __main__ as cli


def test_list_names_every_job(capsys):
    assert cli.main(["list"]) == 0
    out = capsys.readouterr().out
    assert "clean_orders " in out and "monthly_revenue " in out


def test_run_writes_parquet(spark, small_dir, tmp_path):
    out = str(tmp_path / "kpi")
    assert cli.main(["kpi_summary", small_dir, "--out", out]) == 0
    assert os.path.isdir(out)
    assert spark.read.parquet(out).columns == ["total_revenue", "total_orders", "avg_order_value", "total_customers"]
