"""Connected components by iterative contraction, for graphs of any diameter.

Each iteration merges every node into the member of its neighbourhood with the smallest hash and
rebuilds the edges between the merged nodes (Łącki, Mirrokni and Włodarczyk, "Connected
Components at Scale via Local Contractions", 2018). The graph shrinks by a constant factor each
time and converged components drop out, so the total cost is about twice the first iteration's.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from innledger.operators.keys import join_dimension
from innledger.scratch import materialize, materialize_with_count

MAX_EDGES_TO_FINISH = 100_000


def connected_components(
    edges: DataFrame, finish: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to at least one other node.

    ``edges`` has the string columns ``src`` and ``dst``. Each component is labelled with one of
    its nodes; the choice is arbitrary but deterministic. The final iterations process few edges,
    so once contraction leaves at most ``MAX_EDGES_TO_FINISH``, the optional ``finish`` callback
    computes the remaining components in one step.
    """
    remaining = materialize(_normalize_edges(edges))
    mappings = []
    for seed in count():
        mapping = materialize(_find_merge_targets(remaining, seed))
        mappings.append(mapping)
        remaining, num_edges = materialize_with_count(
            _normalize_edges(_contract_edges(remaining, mapping))
        )
        if num_edges == 0:
            break
        if finish and num_edges <= MAX_EDGES_TO_FINISH:
            mappings.append(materialize(finish(remaining)))
            break

    components = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = components.toDF("component", "final")
        components = join_dimension(mapping, final_labels, "component", "left").select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, order each edge so that ``src < dst``, and deduplicate."""
    return (
        edges.filter(col("src") != col("dst"))
        .select(least("src", "dst").alias("src"), greatest("src", "dst").alias("dst"))
        .distinct()
    )


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    ranked = [
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("name"))
        for endpoint in ("src", "dst")
    ]
    return (
        edges.select(
            explode(array("src", "dst")).alias("node"), least(*ranked).alias("best")
        )
        .groupBy("node")
        .agg(F.min("best")["name"].alias("component"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        edges = join_dimension(
            edges, mapping.toDF(endpoint, f"merged_{endpoint}"), endpoint
        )
    return edges.select(col("merged_src").alias("src"), col("merged_dst").alias("dst"))
