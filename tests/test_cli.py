"""The command-line entry points run jobs and the daily refresh."""

from __future__ import annotations

import tempfile

import pytest

from commodex.__main__ import find_job, main, table_target
from commodex.sinks.tables import JdbcTarget, ParquetTarget


def test_job_command_writes_the_result(spark, sf01):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ytd"
    assert main(["job", "demand_price_ytd", "--landing", sf01, "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["commodity_id", "month", "ytd_volume", "ytd_avg_close"]
    assert written.count() == find_job("demand_price_ytd")(spark, sf01).count()


def test_refresh_command_publishes_three_tables(spark, sf01):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert main(["refresh", "--landing", sf01, "--target", target]) == 0
    for table in ("yf_rate", "bi_rate", "inflasi_rate"):
        assert ParquetTarget(target).read(spark, table).count() > 0


def test_database_targets_take_their_properties_from_a_file(tmp_path):
    secrets = tmp_path / "database.json"
    secrets.write_text('{"user": "made-up", "password": "made-up"}')  # made up for the test
    target = table_target("jdbc:derby:memory:prices", str(secrets))
    assert target == JdbcTarget("jdbc:derby:memory:prices", {"user": "made-up", "password": "made-up"})
    assert table_target("/data/published") == ParquetTarget("/data/published")


def test_writing_jobs_are_found_and_unknown_ones_refused():
    assert find_job("bars_merge_upsert") and find_job("csv_sink") and find_job("commodity_dashboard")
    with pytest.raises(SystemExit):
        find_job("no_such_job")
