"""An interval join on stays whose cost scales with overlaps, not quadratically per room."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    date_sub,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    unix_date,
    xxhash64,
)

from innledger.operators.keys import repartition_for_compute

PERIOD_DAYS = 16
ARRIVALS_PER_TASK = 256
MAX_SALTED_CELLS = 50_000

_CELL = ["room_id", "period"]


def _period_index(day: Column | str) -> Column:
    return floor(unix_date(day) / PERIOD_DAYS)


def join_overlapping_arrivals(stays: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Join each stay to the overlapping arrivals that check in to the same room during it.

    Both inputs need non-null ``room_id``, ``checkin_date`` and ``checkout_date``, with no swapped
    dates. The result has ``room_id`` plus the other columns in ``earlier`` and ``later`` structs.
    Back-to-back stays do not overlap; a zero-night stay strictly inside another does.

    Dates are binned into periods. A stay is exploded to every period containing one of its
    nights, while an arrival is assigned only to its check-in period, so no pair is duplicated.
    When many stays share a room and period, most must overlap, so wasted comparisons remain
    proportional to the output.
    """
    checkin = col("checkin_date")
    checkout = col("checkout_date")
    periods = sequence(_period_index(checkin), _period_index(date_sub(checkout, 1)))
    binned_stays = stays.filter(checkin < checkout).select(
        "room_id",
        explode(periods).alias("period"),
        struct(*stays.drop("room_id").columns).alias("earlier"),
    )
    binned_arrivals = arrivals.select(
        "room_id",
        _period_index(checkin).alias("period"),
        struct(*arrivals.drop("room_id").columns).alias("later"),
    )

    salt_counts = _compute_salt_counts(binned_arrivals)
    matches_cell = xxhash64(*_CELL) == col("cell_hash")
    num_salts = coalesce("salts", lit(1))
    binned_stays = binned_stays.join(salt_counts, matches_cell, "left").select(
        *_CELL, "earlier", explode(sequence(lit(0), num_salts - 1)).alias("salt")
    )
    binned_arrivals = binned_arrivals.join(salt_counts, matches_cell, "left").select(
        *_CELL, "later", pmod(xxhash64("later"), num_salts).alias("salt")
    )
    # A broadcast join would defeat the salting and run in the few tasks that scan the stays.
    join_keys = [*_CELL, "salt"]
    return (
        repartition_for_compute(binned_stays, *join_keys)
        .join(
            repartition_for_compute(binned_arrivals, *join_keys).hint("merge"),
            join_keys,
        )
        .filter(col("earlier.checkin_date") <= col("later.checkin_date"))
        .filter(col("later.checkin_date") < col("earlier.checkout_date"))
        .filter(col("earlier.checkin_date") < col("later.checkout_date"))
        .select("room_id", "earlier", "later")
    )


def _compute_salt_counts(binned_arrivals: DataFrame) -> DataFrame:
    """Compute the number of ``salts`` for the most skewed (room, period) cells.

    The broadcast is capped at ``MAX_SALTED_CELLS`` rows of two numbers. Any cell past the limit
    holds less than ``1 / MAX_SALTED_CELLS`` of the arrivals and is joined in full without salting.
    """
    return broadcast(
        binned_arrivals.groupBy(xxhash64(*_CELL).alias("cell_hash"))
        .agg(ceil(count("*") / ARRIVALS_PER_TASK).alias("salts"))
        .filter(col("salts") > 1)
        .orderBy(desc("salts"), "cell_hash")
        .limit(MAX_SALTED_CELLS)
    )
