"""End-to-end tests for the command-line interface."""

import pytest
from innledger.cli import main
from innledger.jobs.journal import LakeBusyError, exclusive_lease
from innledger.plans.cleaning_sql import FOREIGN_KEY_CHECK
from tests.building import day


def test_gold_command_fails_while_another_run_holds_the_lease(lake):
    with exclusive_lease(lake.leases), pytest.raises(LakeBusyError):
        main(["gold", "--lake", lake.root.uri])


def test_queries_command_lists_names_and_descriptions(spark, capsys):
    main(["queries"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert "daily_revenue" in descriptions
    assert all(description.endswith(".") for description in descriptions.values())


def test_query_command_writes_parquet_to_new_directory(spark, data_dir, tmp_path):
    main(["query", "load_audit", "--data", data_dir, "--output", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == 5
