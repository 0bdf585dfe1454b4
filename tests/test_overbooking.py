"""Compare overbooking alerts, flags and clusters with a brute-force pairwise reference."""

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, explode, lit, sequence

from innledger.operators import intervals, overbooking
from innledger.operators.cleaning import clean_bookings
from tests.building import day, raw, make_booking
from tests.comparing import assert_same_rows, reference_connected_components


def brute_force_conflicts(rows):
    valid_rows = [
        row for row in rows if all(row[name] is not None for name in overbooking.STAY)
    ]
    return [
        (
            a,
            b,
            max(a.checkin_date, b.checkin_date),
            min(a.checkout_date, b.checkout_date),
        )
        for a, b in permutations(valid_rows, 2)
        if a.room_id == b.room_id
        and a.booking_id < b.booking_id
        and a.checkin_date < b.checkout_date
        and b.checkin_date < a.checkout_date
    ]


@pytest.fixture(scope="module", params=[(120, 3, 8), (25, 12, 70), (2, 200, 400)])
def bookings(request, spark):
    """Generate random bookings with varying cardinalities of rooms, booking IDs and dates."""
    num_rooms, num_ids, num_days = request.param
    rng = random.Random(num_rooms)
    rows = [
        make_booking(None, 1, 9),
        make_booking("B1", 1, 9, room_id=None),
        make_booking("B2", 1, 9, room_id=None),
    ]
    for _ in range(500):
        checkin = rng.randrange(num_days)
        nights = rng.choice([0, 0, 1, 1, 2, 3, 5, -2, num_days // 10])
        room_id = f"R{rng.randrange(num_rooms)}"
        rows.append(
            make_booking(
                f"B{rng.randrange(num_ids)}", checkin, checkin + nights, room_id=room_id
            )
        )
    return clean_bookings(raw(spark, "bookings", *rows, *rng.choices(rows, k=60)))


@pytest.fixture(params=[overbooking.STRETCH_DAYS, 3])
def any_stretch(request, monkeypatch):
    monkeypatch.setattr(overbooking, "STRETCH_DAYS", request.param)


@pytest.mark.parametrize("arrivals_per_task", [intervals.ARRIVALS_PER_TASK, 2])
def test_alerts_match_brute_force_conflicts(bookings, monkeypatch, arrivals_per_task):
    monkeypatch.setattr(intervals, "ARRIVALS_PER_TASK", arrivals_per_task)
    monkeypatch.setattr(intervals, "MAX_SALTED_CELLS", 20)
    expected = [
        (a.room_id, a.booking_id, b.booking_id, start, end)
        for a, b, start, end in brute_force_conflicts(bookings.collect())
    ]
    assert_same_rows(overbooking.overbooking_alerts(bookings), expected)


@pytest.mark.parametrize(
    "stays",
    [
        [],
        [
            make_booking("B1", 1, 5),
            make_booking("B1", 1, 5),
            make_booking("B1", 2, 9),
            make_booking("B2", 9, 11),
        ],
        [
            make_booking("B1", 1, 5),
            make_booking("B2", 1, 1),
            make_booking("B3", 5, 5),
            make_booking("B4", 5, 5),
            make_booking(None, 1, 5),
        ],
        [make_booking("B1", 1, 5), make_booking("B2", 3, 3)],
        [
            make_booking("B1", 1, 200),
            make_booking("B1", 150, 151),
            make_booking("B2", 151, 152),
        ],
    ],
    ids=[
        "no rows",
        "one id",
        "touching or no id",
        "no nights inside",
        "behind its own id",
    ],
)
def test_observation_reports_whether_alerts_exist(spark, stays):
    bookings = clean_bookings(raw(spark, "bookings", *stays))
    observation = Observation()
    overbooking.overbooking_alerts(bookings, observation)
    assert observation.get["has_alerts"] is bool(
        brute_force_conflicts(bookings.collect())
    )


def test_overbooked_flag_matches_brute_force_conflicts(bookings, any_stretch):
    rows = bookings.collect()
    conflict_lines = {
        row.line_no for a, b, _, _ in brute_force_conflicts(rows) for row in (a, b)
    }
    flags = overbooking.with_overbooked_flag(bookings).select(
        "line_no", "is_overbooked"
    )
    assert_same_rows(
        flags, [(row.line_no, row.line_no in conflict_lines) for row in rows]
    )


def test_find_new_alerts_returns_pairs_with_a_new_row(bookings):
    df = overbooking.filter_comparable_bookings(bookings).withColumn(
        "is_new", col("line_no") >= 300
    )
    pairs = [
        (a.line_no, b.line_no)
        for a, b, _, _ in brute_force_conflicts(bookings.collect())
    ]
    alerts = overbooking.find_new_alerts(df).select("line_no_1", "line_no_2")
    assert_same_rows(alerts, [pair for pair in pairs if max(pair) >= 300])


def test_candidate_filter_preserves_new_alerts_with_duplicates_nulls_and_zero_nights(
    bookings,
):
    df = overbooking.filter_comparable_bookings(bookings).withColumn(
        "is_new", col("line_no") >= 300
    )
    expected = [
        (a.line_no, b.line_no, a.room_id, a.booking_id, b.booking_id, start, end)
        for a, b, start, end in brute_force_conflicts(bookings.collect())
        if max(a.line_no, b.line_no) >= 300
    ]
    assert_same_rows(
        overbooking.find_new_alerts(overbooking.find_overlap_candidate_rows(df)),
        expected,
    )


def test_rows_with_duplicate_or_null_line_numbers_each_produce_alerts(spark):
    stays = 3 * [make_booking("B2", 1, 4, line_no=7)] + 2 * [
        make_booking("B1", 3, 5, line_no=None)
    ]
    df = clean_bookings(raw(spark, "bookings", *stays)).withColumn("is_new", lit(True))
    alerts = overbooking.find_new_alerts(overbooking.find_overlap_candidate_rows(df))
    assert_same_rows(alerts, 6 * [(None, 7, "R1", "B1", "B2", day(3), day(4))])


def test_clusters_match_connected_components_of_alerts(bookings, any_stretch):
    alerts = [
        ((a.room_id, a.booking_id), (b.room_id, b.booking_id), start, end)
        for a, b, start, end in brute_force_conflicts(bookings.collect())
    ]
    expected = []
    for members in reference_connected_components((a, b) for a, b, _, _ in alerts):
        starts, ends = zip(
            *(alert[2:] for alert in alerts if alert[0] in members), strict=True
        )
        cluster_summary = (min(members)[1], len(members), min(starts), max(ends))
        expected += [(*member, *cluster_summary) for member in members]
    assert_same_rows(overbooking.overbooking_clusters(bookings), expected)


def test_long_chain_of_overlapping_stays_forms_one_cluster(spark):
    raw_df = raw(
        spark, "bookings", *(make_booking(f"B{n:04}", n, n + 2) for n in range(3000))
    )
    clusters = overbooking.overbooking_clusters(clean_bookings(raw_df)).drop(
        "booking_id"
    )
    assert Counter(clusters.collect()) == {
        ("R1", "B0000", 3000, day(1), day(3000)): 3000
    }


def test_duplicate_bookings_do_not_cause_self_join_explosion(spark):
    duplicates_df = raw(spark, "bookings", make_booking("B1", 1, 5)).withColumn(
        "line_no", explode(sequence(lit(2).cast("bigint"), lit(300_001)))
    )
    bookings = clean_bookings(
        duplicates_df.union(raw(spark, "bookings", make_booking("B2", 4, 6)))
    )
    assert overbooking.overbooking_alerts(bookings).count() == 300_000


def test_alerts_handle_pre_epoch_and_open_ended_stays(spark):
    bookings = raw(
        spark,
        "bookings",
        {"checkin_date": "1969-12-01", "checkout_date": "9999-12-31"},
        {
            "booking_id": "B2",
            "checkin_date": "1969-12-30",
            "checkout_date": "1970-01-02",
        },
        make_booking("B3", 1, 2),
    )
    alerts = overbooking.overbooking_alerts(clean_bookings(bookings))
    assert_same_rows(
        alerts.select("booking_id_1", "booking_id_2"), [("B1", "B2"), ("B1", "B3")]
    )


def test_clusters_are_empty_without_conflicts(spark):
    bookings = clean_bookings(
        raw(spark, "bookings", make_booking("B1", 1, 2), make_booking("B2", 2, 3))
    )
    assert overbooking.overbooking_clusters(bookings).isEmpty()
