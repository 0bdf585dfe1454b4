"""Near-duplicate detection by SimHash, with candidates pruned by the pigeonring principle.

The bits of a fingerprint are split into a ring of m segments. If two fingerprints differ in at most
d bits, the ring has a starting segment from which every chain of l consecutive segments holds at
most l * d / m of the differences (Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded
Similarity Search", 2018). Short chains have a threshold below one bit, so they must match exactly
and serve as bucket keys. Longer chains then prune the candidate pairs in each bucket before the
full Hamming distance is computed. The pruning has no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    conv,
    count,
    inline,
    lit,
    shiftleft,
    substring,
)

from innledger.functions.rows import array_literal
from innledger.llm.batches import text_udf
from innledger.operators.components import connected_components
from innledger.operators.keys import join_dimension, repartition_for_compute, union_all
from innledger.scratch import materialize, materialize_with_count

HASH_SEED = 42
ALL_BITS = 2**64 - 1
SHINGLE_BATCH_SIZE = 1 << 15
BUCKET_KEY = ["chain", "key"]


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_limit: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and each connected
    component is identified by its smallest document id. ``bucket_limit`` bounds the work per task
    and does not affect the result.

    A text with fewer than ``shingle_words`` words is one shingle. A null text or one without words
    has fingerprint zero and is matched like any other. Duplicate rows are preserved. A component's
    id is null only if all of its document ids are null.
    """
    fingerprint_udf = text_udf(
        lambda texts: [[f"{fingerprint(text, shingle_words):016x}" for text in texts]],
        "hex string",
    )
    doc_fingerprints = materialize(
        documents.select("doc_id", fingerprint_udf("text")["hex"].alias("fingerprint"))
    )
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = build_fingerprint_edges(distinct_fingerprints, max_distance, bucket_limit)
    components = connected_components(edges, finish=_find_components_in_memory)
    members = materialize(
        distinct_fingerprints.join(
            components.toDF("fingerprint", "component"), "fingerprint"
        )
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    matched = join_dimension(members, component_ids, "component").select(
        "fingerprint", "component_id"
    )
    component_lookup = distinct_fingerprints.join(
        matched, "fingerprint", "left"
    ).select("fingerprint", coalesce("component_id", "first_id").alias("component_id"))
    return join_dimension(doc_fingerprints, component_lookup, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row, with all columns, for the smallest document id in each component.

    Rows that share an id count as one document, as do all rows with a null id.
    """
    is_canonical = bool_or(col("doc_id").eqNullSafe(col("component_id")))
    duplicate_ids = materialize(
        find_near_duplicates(documents, shingle_words, max_distance)
        .groupBy(col("doc_id").alias("listed_id"))
        .agg(is_canonical.alias("stays"), count("*").alias("rows"))
        .filter("NOT stays OR rows > 1")
    )
    join_condition = documents["doc_id"].eqNullSafe(duplicate_ids["listed_id"])
    unique_docs = documents.join(duplicate_ids, join_condition, "left_anti")
    repeated_canonical_ids = duplicate_ids.filter("stays")
    if repeated_canonical_ids.isEmpty():
        return unique_docs
    deduplicated_docs = documents.join(
        repeated_canonical_ids, join_condition, "left_semi"
    ).dropDuplicates(["doc_id"])
    return unique_docs.union(deduplicated_docs)


def fingerprint(text: str, shingle_words: int) -> int:
    """Compute the SimHash: the bitwise majority of the ASCII-lowercased shingles' XXH64 hashes."""
    words = text.encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes())


@dataclass(frozen=True)
class Chain:
    """A pigeonring chain from one starting segment.

    ``agreed`` masks the bits that must match exactly. ``budgets`` holds a (mask, maximum Hamming
    distance) pair for each longer prefix of the chain.
    """

    max_distance: int
    agreed: int = 0
    budgets: tuple[tuple[int, int], ...] = ()

    def refined(self) -> list["Chain"]:
        """Return the chains of a new ring over the bits that can still differ within a bucket."""
        free_bits = [1 << bit for bit in range(64) if not self.agreed >> bit & 1]
        num_segments = min(2 * self.max_distance + 1, len(free_bits))
        segments = [
            sum(free_bits[offset::num_segments]) for offset in range(num_segments)
        ]
        chains = []
        for start in range(num_segments):
            prefix_masks = enumerate(accumulate(segments[start:] + segments[:start]), 1)
            budgets = [
                (mask, length * self.max_distance // num_segments)
                for length, mask in prefix_masks
            ]
            exact_match_mask = max(
                (mask for mask, budget in budgets if budget == 0), default=0
            )
            pruning_budgets = tuple(
                (mask, budget) for mask, budget in budgets[:-1] if budget > 0
            )
            chains.append(
                Chain(
                    self.max_distance, self.agreed | exact_match_mask, pruning_budgets
                )
            )
        return chains


def build_fingerprint_edges(
    distinct_fingerprints: DataFrame, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Return ``src``, ``dst`` edges with the same connected components as all matching pairs.

    Buckets larger than ``bucket_limit`` are never compared pairwise. Their members can differ only
    outside the bucket key, so they are split on a new ring over those bits until all buckets fit.
    """
    if not 0 <= max_distance < 32 or bucket_limit < 2**max_distance:
        raise ValueError(
            "max_distance must be 0 to 31, and bucket_limit at least 2**max_distance"
        )
    halves = [
        conv(substring("fingerprint", pos, 8), 16, 10).cast("long") for pos in (1, 9)
    ]
    value = shiftleft(halves[0], 32).bitwiseOR(halves[1])
    pending = distinct_fingerprints.select(value.alias("value"), lit(0).alias("chain"))
    chains = [Chain(max_distance)]
    parent_ids = [0]
    small_buckets = []
    while parent_ids:
        entries = _assign_buckets(pending, chains, parent_ids)
        oversized_buckets, num_oversized = materialize_with_count(
            entries.groupBy(BUCKET_KEY)
            .count()
            .filter(col("count") > bucket_limit)
            .select(BUCKET_KEY)
        )
        small_buckets.append(
            entries.join(oversized_buckets, BUCKET_KEY, "left_anti")
            if num_oversized
            else entries
        )
        if not num_oversized:
            break
        pending = materialize(entries.join(oversized_buckets, BUCKET_KEY, "left_semi"))
        parent_ids = [
            row.chain for row in oversized_buckets.select("chain").distinct().collect()
        ]

    def build_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trailing_bucket = np.empty((3, 0), np.int64)
        for batch in batches:
            rows = np.hstack(
                [
                    trailing_bucket,
                    [batch[name].to_numpy() for name in (*BUCKET_KEY, "value")],
                ]
            )
            trailing_bucket = rows[:, (rows[:2] == rows[:2, -1:]).all(axis=0)]
            for chain_id in np.unique(rows[0]):
                _, keys, values = rows[:, rows[0] == chain_id].astype(np.uint64)
                roots = _link_buckets(keys, values, chains[chain_id])
                non_roots = np.flatnonzero(roots != np.arange(len(roots)))
                endpoints = [
                    [f"{x:016x}" for x in values[i].tolist()]
                    for i in (non_roots, roots[non_roots])
                ]
                yield pa.record_batch(
                    [pa.array(nodes, pa.string()) for nodes in endpoints],
                    ["src", "dst"],
                )

    return (
        repartition_for_compute(union_all(small_buckets), *BUCKET_KEY)
        .sortWithinPartitions(*BUCKET_KEY, "value")
        .mapInArrow(build_partition_edges, "src string, dst string")
    )


def _assign_buckets(
    pending: DataFrame, chains: list[Chain], parent_ids: list[int]
) -> DataFrame:
    """Bucket each fingerprint once per refinement of its chain, appending these to ``chains``."""
    refinements = [[] for _ in chains]
    for parent_id in parent_ids:
        for chain in chains[parent_id].refined():
            signed_mask = (chain.agreed + 2**63 & ALL_BITS) - 2**63
            refinements[parent_id].append({"chain": len(chains), "mask": signed_mask})
            chains.append(chain)
    refinements_by_parent = array_literal(
        refinements, "array<struct<chain: int, mask: bigint>>"
    )
    entries = pending.select("value", inline(refinements_by_parent[col("chain")]))
    return entries.selectExpr("chain", "value & mask AS key", "value")


def _link_buckets(keys: np.ndarray, values: np.ndarray, chain: Chain) -> np.ndarray:
    """Union matches within each bucket and return each entry's root. ``keys`` must be sorted."""
    roots = np.arange(len(keys))
    left = np.flatnonzero(keys[:-1] == keys[1:])
    offset = 1
    while len(left):
        candidates = left[roots[left] != roots[left + offset]]
        for mask, budget in (*chain.budgets, (ALL_BITS, chain.max_distance)):
            differing_bits = (
                values[candidates] ^ values[candidates + offset]
            ) & np.uint64(mask)
            candidates = candidates[np.bitwise_count(differing_bits) <= budget]
        roots = _union_roots(roots, candidates, candidates + offset)
        offset += 1
        left = left[left + offset < len(keys)]
        left = left[keys[left] == keys[left + offset]]
    return roots


def _find_components_in_memory(edges: DataFrame) -> DataFrame:
    def run_union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        endpoints = pa.concat_arrays(
            table["src"].chunks + table["dst"].chunks
        ).dictionary_encode()
        nodes = endpoints.dictionary
        roots = _union_roots(
            np.arange(len(nodes)), *endpoints.indices.to_numpy().reshape(2, -1)
        )
        yield pa.record_batch([nodes, nodes.take(roots)], ["node", "component"])

    return edges.coalesce(1).mapInArrow(run_union_find, "node string, component string")


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    while (roots[left] != roots[right]).any():
        root_pairs = np.stack([roots[left], roots[right]])
        np.minimum.at(roots, root_pairs.max(axis=0), root_pairs.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
