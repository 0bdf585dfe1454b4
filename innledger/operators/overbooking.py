"""Detect overlapping bookings of the same room as alert pairs, row flags and clusters.

Two cleaned bookings of any status conflict if they have the same room and different ids, and
each checks in strictly before the other checks out. Only the alerts enumerate booking pairs.
Flags and clusters use a sweep line over the distinct date spans per room and date bucket, so
their window partitions do not grow with the number of bookings for a room.
"""

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    unix_date,
    when,
)

from innledger.functions.arithmetic import null_as_false
from innledger.operators.components import connected_components
from innledger.operators.intervals import join_overlapping_arrivals
from innledger.operators.keys import join_dimension, repeat_rows
from innledger.scratch import materialize

SPAN = ("room_id", "checkin_date", "checkout_date")
STAY = (*SPAN, "booking_id")

STRETCH_DAYS = 256
SCREENING_DAYS = 64


def filter_comparable_bookings(bookings: DataFrame) -> DataFrame:
    """Keep bookings that can conflict: those with a non-null room, id and both stay dates."""
    return bookings.dropna(subset=STAY)


def find_conflicts(stays: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return conflicting pairs where a row of ``arrivals`` checks in after a row of ``stays``.

    Ties on check-in date are broken by treating the larger id as the later booking. The result
    has ``room_id``, the structs ``first`` and ``second`` ordered by id, and the overlap dates.
    """
    earlier, later = col("earlier"), col("later")
    in_id_order = earlier["booking_id"] < later["booking_id"]
    return (
        join_overlapping_arrivals(stays, arrivals)
        .filter(earlier["booking_id"] != later["booking_id"])
        .filter(in_id_order | (earlier["checkin_date"] < later["checkin_date"]))
        .select(
            "room_id",
            when(in_id_order, earlier).otherwise(later).alias("first"),
            when(in_id_order, later).otherwise(earlier).alias("second"),
            later["checkin_date"].alias("overlap_start"),
            least(earlier["checkout_date"], later["checkout_date"]).alias(
                "overlap_end"
            ),
        )
    )


def alert_columns() -> list[Column | str]:
    """Return the alert columns to select from the output of ``find_conflicts``."""
    return [
        "room_id",
        col("first.booking_id").alias("booking_id_1"),
        col("second.booking_id").alias("booking_id_2"),
        "overlap_start",
        "overlap_end",
    ]


def _arrival_window(*partition_cols: str) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy("checkin_date", "checkout_date")


def _max_prior_checkout(window: WindowSpec) -> Column:
    return F.max("checkout_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _may_overlap(window: WindowSpec) -> Column:
    """Return whether a row may overlap another row in its ``window`` partition."""
    checkin = col("checkin_date")
    checkout = col("checkout_date")
    return (_max_prior_checkout(window) > checkin) | (
        lead(checkin).over(window) < checkout
    )


def _find_overlap_candidate_stays(bookings: DataFrame) -> DataFrame:
    """Return the distinct stays that may overlap another row, each with its row ``count``.

    Most stays have no overlap, and a window pass filters them out more cheaply than a join.
    ``meets_rival`` is true if the preceding stay with the latest check-out is still active at
    check-in and has a different id. This always indicates a conflict, and it holds for the
    first conflict in every room.
    """
    checkin = col("checkin_date")
    checkout = col("checkout_date")
    latest_stay = col("longest")
    first_bucket, last_bucket = (
        floor(unix_date(day) / SCREENING_DAYS) for day in (checkin, checkout)
    )
    bucket_window = _arrival_window("room_id", "stretch")
    prior_window = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    has_conflict = (latest_stay["checkout_date"] > checkin) & (
        latest_stay["booking_id"] != col("booking_id")
    )
    return (
        filter_comparable_bookings(bookings)
        .select(*STAY, explode(sequence(first_bucket, last_bucket)).alias("stretch"))
        .withColumn("overlaps", _may_overlap(bucket_window))
        .filter(col("overlaps"))
        .withColumn("longest", F.max(struct(checkout, "booking_id")).over(prior_window))
        .groupBy(*STAY, "stretch")
        .agg(count("*").alias("count"), bool_or(has_conflict).alias("meets_rival"))
        .groupBy(*STAY, "count")
        .agg(bool_or("meets_rival").alias("meets_rival"))
    )


def overbooking_alerts(
    bookings: DataFrame, screening: Observation | None = None
) -> DataFrame:
    """Return one row per pair of conflicting booking rows, with the overlap date range.

    Duplicate rows are collapsed before the join and expanded afterwards, so they are never
    compared with each other. The ``screening`` observation records ``has_alerts`` before any
    pairs are generated.
    """
    screening = screening or Observation()
    metrics = F.max("count").alias("copies"), null_as_false(
        bool_or("meets_rival")
    ).alias("has_alerts")
    stays = _find_overlap_candidate_stays(bookings).observe(screening, *metrics)
    stays = materialize(stays.drop("meets_rival"))
    pair_count = (col("first.count") * col("second.count")).alias("copies")
    alerts = find_conflicts(stays, stays).select(*alert_columns(), pair_count)
    return repeat_rows(alerts, "copies", at_most=(screening.get["copies"] or 1) ** 2)


def find_overlap_candidate_rows(bookings: DataFrame) -> DataFrame:
    """Return the rows that may overlap another row, preserving duplicates.

    Expects the output of ``filter_comparable_bookings``. Rows are salted by ``line_no``, and
    each room and salt partition is scanned separately. A stay contained in another is always a
    candidate and cannot reveal further overlaps, so it remains in its salted partition. The
    room-level window therefore gets at most one row per day and salt, regardless of skew.
    """
    num_salts = int(bookings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_window = _arrival_window("room_id", "share")
    room_window = _arrival_window("room_id", "left_in_share")
    is_contained = _max_prior_checkout(salted_window) >= col("checkout_date")
    retained_salt = when(is_contained, col("share"))
    return (
        bookings.withColumn("share", pmod(F.hash("line_no"), lit(num_salts)))
        .withColumns(
            {"overlaps": _may_overlap(salted_window), "left_in_share": retained_salt}
        )
        .withColumn("overlaps", col("overlaps") | _may_overlap(room_window))
        .filter(col("overlaps") | col("left_in_share").isNotNull())
        .select(*bookings.columns)
    )


def find_new_alerts(bookings: DataFrame) -> DataFrame:
    """Return alerts where at least one row has ``is_new`` set, with both line numbers.

    Expects the output of ``filter_comparable_bookings``. The room join key is extended with a
    flag that separates old and new arrivals. Old stays join only to new arrivals, so old rows
    are never compared with each other again. Arrivals carry their line number through the join.
    The earlier stays are deduplicated and joined back to their line numbers afterwards, which
    avoids work that is quadratic in the number of duplicates.
    """

    def with_composite_key(new_arrivals: Column, stays: DataFrame) -> DataFrame:
        return stays.withColumn(
            "room_id", struct("room_id", new_arrivals.alias("new_arrivals"))
        )

    # If the flag were nullable on only one side, the join would shuffle the other side twice.
    is_new = null_as_false(col("is_new"))
    join_keys = [*STAY, "is_new"]
    lines = bookings.select(*join_keys, "line_no")
    stays = lines.select(*join_keys).distinct().withColumn("line_no", lit(None))
    arrival_flag = explode(when(is_new, lit([True, False])).otherwise(lit([True])))
    keyed_stays = with_composite_key(
        col("meets"), stays.withColumn("meets", arrival_flag)
    ).drop("meets")
    pairs = find_conflicts(keyed_stays, with_composite_key(is_new, lines))
    pairs = pairs.withColumn("room_id", col("room_id.room_id"))

    first = col("first")
    second = col("second")
    earlier_line_no = col("line_no")
    first_is_earlier = first["checkin_date"] <= second["checkin_date"]
    earlier_stay = when(first_is_earlier, first).otherwise(second)
    pairs = pairs.withColumns(
        {key: earlier_stay[key] for key in join_keys if key != "room_id"}
    )
    # Use a sort-merge join: a broadcast would load all lines into the memory of the tasks that
    # sort and pair the stays.
    return pairs.join(lines.hint("merge"), join_keys).select(
        when(first_is_earlier, earlier_line_no)
        .otherwise(first["line_no"])
        .alias("line_no_1"),
        when(first_is_earlier, second["line_no"])
        .otherwise(earlier_line_no)
        .alias("line_no_2"),
        *alert_columns(),
    )


def _bucket_date_spans(stays: DataFrame) -> DataFrame:
    """Explode each room's distinct date spans into one row per date bucket (``stretch``).

    Overlapping spans always share at least one bucket. The minimum and maximum booking ids
    show whether a span belongs to one booking or several.
    """
    first_bucket, last_bucket = (
        floor(unix_date(day) / STRETCH_DAYS) for day in SPAN[1:]
    )
    return (
        stays.groupBy(*SPAN)
        .agg(F.min("booking_id").alias("low_id"), F.max("booking_id").alias("high_id"))
        .withColumn("stretch", explode(sequence(first_bucket, last_bucket)))
    )


def _has_id_other_than(booking_id: Column) -> Column:
    return (col("low_id") != booking_id) | (col("high_id") != booking_id)


def _find_conflicting_ids(spans: DataFrame) -> DataFrame:
    """Return one overlapping id per conflicting span, and whether multiple ids overlap it.

    A sweep line over a room's check-in and check-out events tracks the stay with the latest
    check-out, and the latest date until which two different ids occupy the room. At a span's
    check-out event, all earlier check-ins have been processed, so it is enough to compare
    those two dates with the span's own check-in date.
    """
    checkin = col("checkin_date")
    checkout = col("checkout_date")
    is_checkin = col("arrives")
    prior_window = (
        Window.partitionBy("room_id", "stretch")
        .orderBy(
            when(is_checkin, checkin).otherwise(checkout), is_checkin, checkin, checkout
        )
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_stay_id = col("longest.low_id")
    latest_checkout = col("longest.checkout_date")
    overlap_end = when(col("low_id") != col("high_id"), checkout).when(
        col("low_id") != latest_stay_id, least(checkout, latest_checkout)
    )
    return (
        spans.withColumn("arrives", explode(lit([True, False])))
        .withColumn(
            "longest",
            F.max(when(is_checkin, struct(checkout, "low_id"))).over(prior_window),
        )
        .withColumn(
            "has_several",
            F.max(when(is_checkin, overlap_end)).over(prior_window) > checkin,
        )
        .filter(~is_checkin & (latest_checkout > checkin))
        .filter(col("has_several") | _has_id_other_than(latest_stay_id))
        .groupBy(*SPAN)
        .agg(
            F.min(latest_stay_id).alias("rival_id"),
            (
                bool_or("has_several")
                | (F.min(latest_stay_id) != F.max(latest_stay_id))
            ).alias("has_several"),
        )
    )


def with_overbooked_flag(bookings: DataFrame) -> DataFrame:
    """Add an ``is_overbooked`` column that is true for rows involved in at least one alert."""
    is_overbooked = null_as_false(
        col("has_several") | (col("rival_id") != col("booking_id"))
    )
    is_overbooked &= col("booking_id").isNotNull()
    joined = join_dimension(
        bookings,
        _find_conflicting_ids(_bucket_date_spans(filter_comparable_bookings(bookings))),
        SPAN,
        "left",
    )
    return joined.select(*bookings.columns, is_overbooked.alias("is_overbooked"))


def _find_conflicting_spans(stays: DataFrame) -> DataFrame:
    """Group each room's overlapping spans into runs and keep the runs with multiple ids.

    This is a gaps-and-islands grouping, and all ids in a retained run are connected by alerts.
    The conflict starts at the earliest check-in of an id other than the first to arrive, and
    ends at the latest check-out of an id other than the last to leave.
    """
    checkin = col("checkin_date")
    checkout = col("checkout_date")
    bucket_window = Window.partitionBy("room_id", "stretch").orderBy(unix_date(checkin))
    occupied_until = F.max(checkout).over(
        bucket_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    run_window = Window.partitionBy("room_id", "stretch", "run_start")
    conflict_checkin = when(_has_id_other_than(col("first_id")), checkin)
    conflict_checkout = when(_has_id_other_than(col("last_id")), checkout)
    return (
        _bucket_date_spans(stays)
        .withColumn("finds_room_taken", null_as_false(occupied_until > checkin))
        .withColumn(
            "run_start",
            F.max(when(~col("finds_room_taken"), checkin)).over(bucket_window),
        )
        .filter(col("finds_room_taken") | (checkin < checkout))
        .withColumns(
            {
                "first_id": min_by("low_id", checkin).over(run_window),
                "last_id": max_by("low_id", checkout).over(run_window),
            }
        )
        .select(
            *SPAN,
            concat(col("run_start").cast("string"), "room_id").alias("run"),
            F.min(conflict_checkin).over(run_window).alias("conflict_start"),
            F.max(conflict_checkout).over(run_window).alias("conflict_end"),
        )
        .dropna(subset="conflict_start")
    )


def overbooking_clusters(bookings: DataFrame) -> DataFrame:
    """Return one row per room and conflicting booking id, with its cluster of connected alerts.

    The cluster id is the smallest booking id in the cluster. A single sweep finds overlap
    chains of any length. Connected components are needed only when an id appears in multiple
    runs of the same room.
    """
    stays = filter_comparable_bookings(bookings).select(*STAY)
    member_keys = ["room_id", "booking_id"]
    conflict_bounds = [
        F.min("conflict_start").alias("conflict_start"),
        F.max("conflict_end").alias("conflict_end"),
    ]
    memberships = materialize(
        join_dimension(stays, _find_conflicting_spans(stays), SPAN)
        .groupBy(*member_keys, "run")
        .agg(*conflict_bounds)
    )
    members = memberships.groupBy(*member_keys).agg(
        F.min("run").alias("node"), count("*").alias("runs"), *conflict_bounds
    )
    edges = join_dimension(
        memberships, members.filter(col("runs") > 1), member_keys
    ).select(col("node").alias("src"), col("run").alias("dst"))
    labeled_members = materialize(
        join_dimension(members, connected_components(edges), "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    clusters = labeled_members.groupBy("component").agg(
        F.min("booking_id").alias("cluster_id"),
        count("*").alias("cluster_size"),
        *conflict_bounds,
    )
    return join_dimension(
        labeled_members.select(*member_keys, "component"), clusters, "component"
    ).drop("component")
