"""Test the medallion layer jobs and their restart behavior on a small synthetic dataset."""

import os
import re
import time
from datetime import datetime

import pytest
from innledger.jobs import gold, silver, summaries
from innledger.jobs.journal import LakeBusyError, RunJournal, exclusive_lease
from innledger.jobs.refresh import full_refresh
from innledger.operators.cleaning import clean_tables
from tests.building import raw

MONDAY = datetime(2025, 1, 6, 5)
TUESDAY = datetime(2025, 1, 7, 5)

CONTROL_TOTALS = [
    ("bronze", "hotels", 2, None),
    ("bronze", "rooms", 2, None),
    ("bronze", "customers", 2, None),
    ("bronze", "bookings", 3, 650),
    ("bronze", "payments", 2, 410),
    ("silver", "hotels", 1, None),
    ("silver", "rooms", 1, None),
    ("silver", "customers", 1, None),
    ("silver", "bookings", 3, 700),
    ("silver", "payments", 2, 410),
    ("gold", "daily_revenue", 2, 400),
    ("gold", "cancellation_rate_by_source", 1, None),
    ("gold", "collection_rate_by_hotel", 1, 400),
    ("gold", "overbooking_alerts", 1, None),
    ("gold", "customer_value", 1, 700),
]


def test_empty_kpi_preserves_existing_table_unless_skip_empty_is_false(
    spark, lake, caplog
):
    for table, df in clean_tables(
        {t: raw(spark, t, {}) for t in gold.SILVER_INPUTS}
    ).items():
        lake.silver(table).replace(df)
    lake.gold("overbooking_alerts").replace(spark.range(7))

    summary_df = summaries.summarize_gold(lake, gold.publish(lake))
    assert ("overbooking_alerts", 0, False, 0.0) in summary_df.collect()
    assert lake.gold("overbooking_alerts").read().count() == 7
    assert "overbooking_alerts is empty" in caplog.text

    gold.publish(lake, skip_empty=False)
    assert lake.gold("overbooking_alerts").read().isEmpty()


def test_failed_stage_is_retried_exactly_once(spark, lake):
    journal = RunJournal.open(lake.root / "runs", MONDAY)
    outcomes = iter(
        [OSError("blip"), "done", OSError("first"), OSError("second"), "never"]
    )

    def run_stage():
        if isinstance(outcome := next(outcomes), OSError):
            raise outcome
        return outcome

    assert journal.run(spark, {"flaky": run_stage}) == {"flaky": "done"}
    with pytest.raises(OSError, match="second"):
        journal.run(spark, {"broken": run_stage})
    assert journal.run(spark, {"flaky": run_stage}) == {"flaky": "done"}


def test_stage_with_truncated_journal_entry_is_rerun(spark, lake):
    journal = RunJournal.open(lake.root / "runs", MONDAY)
    (journal.folder / "stage").write_text('{"resu')
    assert journal.run(spark, {"stage": lambda: 3}) == {"stage": 3}


def test_lease_is_renewed_while_held_and_expires_after_crash(lake):
    lease_dir = lake.root / "leases"
    with exclusive_lease(lease_dir, seconds=1.5):
        time.sleep(2)
        with pytest.raises(LakeBusyError), exclusive_lease(lease_dir, seconds=1.5):
            pass

    (lease_dir / "2").write_text()
    os.utime((lease_dir / "2").uri, (0, time.time() - 600))
    with exclusive_lease(lease_dir):
        assert (lease_dir / "3").exists()
