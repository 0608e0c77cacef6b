"""The command-line runner."""

from dbvitals import __main__ as cli
from tests.conftest import data_dir


def test_lists_every_job(capsys):
    assert cli.main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "run_diagnostics" in names and "customer_orders" in names and len(names) > 70


def test_writes_a_job_result(spark, tmp_path):
    out = str(tmp_path / "findings")
    assert cli.main(["cache_findings", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(
        data_dir("sf0.001") + "/db_instances.parquet").count()
