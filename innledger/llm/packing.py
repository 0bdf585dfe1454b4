"""Bin-pack document pieces into sequences using best-fit decreasing and swap-based local search.

Pieces are hash-partitioned into shards of bounded size, each a representative sample of the length
distribution. Each shard is first packed with best-fit decreasing. Its underfull bins then swap or
move up to two pieces at a time, always in favour of the fuller bin. Every swap increases the sum of
squared bin loads, which concentrates free space in a few bins until they are empty. Bins that
remain underfull are repartitioned for a second pass, to swap with bins from other shards.
"""

from collections import defaultdict
from collections.abc import Iterable
from heapq import heappop, heappush
from itertools import combinations_with_replacement
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from innledger.operators.keys import repartition_for_compute
from innledger.scratch import materialize, materialize_with_count

PLACEMENT_COLUMNS = ("sequence_id", "offset", "sequence_length")


def pack(pieces: DataFrame, capacity: int, pieces_per_shard: int = 16_384) -> DataFrame:
    """Pack ``pieces`` into sequences, adding ``sequence_id``, ``offset`` and ``sequence_length``.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``. Other columns are passed through,
    but existing placement columns are overwritten. Every row is placed once, including duplicates
    and null ids. Rows whose length is null or outside 1 to ``capacity`` get a null placement.
    """
    materialized, num_pieces = materialize_with_count(pieces.drop(*PLACEMENT_COLUMNS))
    has_valid_length = coalesce(col("length").between(1, capacity), lit(False))
    # Salt with the file row index, which spreads out duplicate ids and is stable across retries.
    row_hash = xxhash64(
        "doc_id", "piece", materialized.metadataColumn("_metadata")["row_index"]
    )
    unpacked = materialized.filter(has_valid_length).select(
        struct("*").alias("row"), row_hash.alias("sequence_id")
    )
    first_pass = materialize(
        _pack_shards(
            unpacked, capacity, ceil(num_pieces / pieces_per_shard), regrouped=False
        )
    )

    underfull = first_pass.filter(col("sequence_length") < capacity)
    num_shards = ceil(underfull.count() / pieces_per_shard)
    return (
        first_pass.filter(col("sequence_length") == capacity)
        .unionByName(_pack_shards(underfull, capacity, num_shards, regrouped=True))
        .select("row.*", *PLACEMENT_COLUMNS)
        .unionByName(materialized.filter(~has_valid_length), allowMissingColumns=True)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``.

    Pieces with a null placement are dropped, so no sequence exceeds the capacity.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.filter("sequence_id IS NOT NULL").groupBy("sequence_id")
    return sequences.agg(
        _concat_binary(pieces["ids"]).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def _concat_binary(parts: Column) -> Column:
    return aggregate(parts, lit(b""), lambda acc, part: concat(acc, part))


def _pack_shards(
    df: DataFrame, capacity: int, num_shards: int, regrouped: bool
) -> DataFrame:
    """Pack each shard, starting from its sequences if ``regrouped``, else best-fit decreasing."""

    def pack_shard(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(f".row.{name}", "ascending") for name in ("doc_id", "piece")]
        )
        lengths = table["row"].combine_chunks().field("length").to_pylist()
        rows_by_length = defaultdict(list)
        sequences = defaultdict(list)
        for row, sequence_id in enumerate(table["sequence_id"].to_pylist()):
            rows_by_length[lengths[row]].append(row)
            sequences[sequence_id].append(lengths[row])
        bins = (
            list(sequences.values())
            if regrouped
            else best_fit_decreasing(lengths, capacity)
        )

        placement = np.zeros((len(PLACEMENT_COLUMNS), len(lengths)), np.int64)
        first_id = (2 * key[0].as_py() + regrouped) << 32
        for sequence_id, contents in enumerate(
            improve_packing(bins, capacity), first_id
        ):
            offset, sequence_length = 0, sum(contents)
            for length in contents:
                placement[:, rows_by_length[length].pop()] = (
                    sequence_id,
                    offset,
                    sequence_length,
                )
                offset += length
        return pa.table([table["row"], *placement], ["row", *PLACEMENT_COLUMNS])

    shard = pmod(xxhash64("sequence_id"), lit(max(1, num_shards))).alias("shard")
    output_template = df.select(
        "row", *(lit(None).cast("long").alias(name) for name in PLACEMENT_COLUMNS)
    )
    partitioned = repartition_for_compute(
        df.select("row", "sequence_id", shard), "shard"
    )
    return partitioned.groupBy("shard").applyInArrow(pack_shard, output_template.schema)


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[list[int]]:
    """Pack lengths longest first, placing each in the bin where it leaves the least free space."""
    bins = []
    bins_by_free_space = defaultdict(list)
    free_space_bitset = 0
    for length in sorted(lengths, reverse=True):
        if candidate_bits := free_space_bitset >> length:
            free_space = length + (candidate_bits & -candidate_bits).bit_length() - 1
            contents = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_bitset ^= 1 << free_space
        else:
            free_space, contents = capacity, []
            bins.append(contents)
        contents.append(length)
        bins_by_free_space[free_space - length].append(contents)
        free_space_bitset |= 1 << (free_space - length)
    return bins


def improve_packing(bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Swap between underfull bins until no swap helps or the bin count reaches its lower bound."""
    min_bins = ceil(sum(map(sum, bins)) / capacity)
    swapped = True
    while swapped and len(bins) > min_bins:
        swapped, swap_index = False, _SwapIndex()
        for receiver in sorted(
            (contents for contents in bins if sum(contents) < capacity), key=sum
        ):
            while swap_index.trade_with(receiver, capacity - sum(receiver)):
                swapped = True
            if sum(receiver) < capacity:
                swap_index.offer(receiver)
        bins = [contents for contents in bins if contents]
    return bins


def _get_swap_candidates(contents: list[int]) -> dict[int, tuple[int, ...]]:
    """Return a bin's one- and two-piece subsets by total length, preferring single pieces."""
    lengths = sorted(set(contents))
    pairs = combinations_with_replacement(lengths, 2)
    pairs_by_total = {
        a + b: (a, b) for a, b in pairs if a != b or contents.count(a) > 1
    }
    return pairs_by_total | {length: (length,) for length in lengths}


class _SwapIndex:
    """Swap candidates from emptier bins, indexed by total length with the emptiest donor first."""

    def __init__(self) -> None:
        self._offers = defaultdict(list)
        self._totals = 0
        self._givers: list[list[int] | None] = []

    def offer(self, contents: list[int]) -> None:
        donor_id, load = len(self._givers), sum(contents)
        self._givers.append(contents)
        for total, subset in _get_swap_candidates(contents).items():
            heappush(self._offers[total], (len(subset), load, donor_id, subset))
            self._totals |= 1 << total

    def trade_with(self, receiver: list[int], free_space: int) -> bool:
        """Apply the swap that best fills ``receiver``, and return whether one was found."""
        outgoing_by_total = {0: ()} | _get_swap_candidates(receiver)
        gain_mask = (1 << free_space) - 1
        while True:
            gain, _, outgoing_total = max(
                (
                    (self._totals >> (total + 1) & gain_mask).bit_length(),
                    len(subset) != 1,
                    total,
                )
                for total, subset in outgoing_by_total.items()
            )
            if gain == 0:
                return False
            if candidate := self._take_offer(outgoing_total + gain):
                break
        donor, incoming = candidate
        for source, target, subset in (
            (receiver, donor, outgoing_by_total[outgoing_total]),
            (donor, receiver, incoming),
        ):
            for length in subset:
                source.remove(length)
                target.append(length)
        self.offer(donor)
        return True

    def _take_offer(self, total: int) -> tuple[list[int], tuple[int, ...]] | None:
        """Pop the best valid candidate for ``total`` and invalidate its donor's other entries."""
        while self._offers[total]:
            *_, donor_id, subset = heappop(self._offers[total])
            if donor := self._givers[donor_id]:
                self._givers[donor_id] = None
                return donor, subset
        self._totals ^= 1 << total
        return None
