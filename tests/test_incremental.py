from datetime import datetime

import pytest

from innledger.jobs import incremental
from innledger.operators import kpis
from innledger.operators.cleaning import clean_tables
from innledger.sources.tables import Table
from tests.building import day, raw, make_booking
from tests.comparing import assert_same_rows

EARLY = datetime(2025, 1, 1)
LATE = datetime(2025, 1, 2)


@pytest.fixture
def stored(spark, lake):
    """Seed the lake with three bookings on days 1 and 2 (one duplicated) and three payments."""
    bookings = [
        make_booking("B1", 1, 3),
        make_booking("B1", 1, 3),
        make_booking("B2", 2, 3),
        make_booking(None, 2, 3),
    ]
    payments = [{"payment_id": f"P{n}", "booking_id": f"B{n}"} for n in (1, 2, 3)]
    tables = clean_tables(
        {
            "bookings": raw(spark, "bookings", *bookings),
            "payments": raw(spark, "payments", *payments),
        }
    )
    for table, df in tables.items():
        lake.silver(table).replace(df)
    lake.gold("daily_revenue").replace(kpis.daily_revenue(tables["bookings"]))
    return lake


def test_late_arriving_change_does_not_overwrite_newer_record(spark, stored):
    newer_batch = raw(
        spark, "booking_changes", {"changed_at": LATE, "total_amount": None}
    )
    older_batch = raw(spark, "booking_changes", {"change_id": 2, "changed_at": EARLY})
    for batch in (newer_batch, older_batch, newer_batch, older_batch):
        incremental.merge_booking_changes(stored, batch)
    merged_df = stored.silver("bookings").read()
    assert_same_rows(
        merged_df.select("booking_id", "line_no", "change_id", "total_amount"),
        [("B1", None, 1, None), ("B2", 3, None, 400), (None, 4, None, 400)],
    )


def test_changes_propagate_to_revenue_and_dq_flags_after_crash_recovery(
    spark, stored, monkeypatch
):
    first_batch = raw(
        spark,
        "booking_changes",
        make_booking("B1", 5, 6, total_amount="100"),
        make_booking("B3", 2, 4),
    )
    second_batch = raw(
        spark,
        "booking_changes",
        make_booking("B1", 8, 9, change_id=3, total_amount="90"),
    )
    reflagged_df = incremental.apply_booking_changes(stored, first_batch)
    assert sorted(row.payment_id for row in reflagged_df.collect()) == ["P1", "P3"]

    original_upsert = Table.upsert

    def fail_bookings_upsert(table, *args, **kwargs):
        if table == stored.silver("bookings"):
            raise OSError("lost the cluster")
        original_upsert(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "upsert", fail_bookings_upsert)
        incremental.apply_booking_changes(stored, second_batch)
    for batch in (second_batch, first_batch):
        incremental.apply_booking_changes(stored, batch)

    assert_same_rows(
        stored.gold("daily_revenue").read(), [(day(2), 1200, 2), (day(8), 90, 1)]
    )
    assert_same_rows(
        stored.silver("payments")
        .read()
        .select("payment_id", "dq_orphan", "dq_over_amount"),
        [("P1", False, True), ("P2", False, False), ("P3", False, False)],
    )
