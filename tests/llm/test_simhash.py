import random
import re
from itertools import combinations

import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from innledger.functions.rows import create_small_dataframe
from innledger.llm import queries, simhash
from innledger.operators import components
from tests.building import session_settings
from tests.comparing import assert_same_rows, reference_connected_components
from tests.llm.building import documents, prose


def reference_fingerprint(text: str | None) -> str:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    bits = "".join("01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes))
    return f"{int(bits or '0', 2):016x}"


def reference_groups(fingerprints: set[str], max_distance: int) -> set[frozenset]:
    values = [(fingerprint, int(fingerprint, 16)) for fingerprint in fingerprints]
    pairs = combinations(values, 2)
    edges = [(a, b) for (a, x), (b, y) in pairs if (x ^ y).bit_count() <= max_distance]
    return set(reference_connected_components(edges))


def reference_components(rows: list[tuple]) -> list[tuple]:
    hashed = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = {
        fp: group
        for group in reference_groups({h for _, h in hashed}, 2)
        for fp in group
    }
    return [
        (
            doc_id,
            fp,
            min(i for i, h in hashed if i is not None and h in groups.get(fp, [fp])),
        )
        for doc_id, fp in hashed
    ]


@settings(deadline=None, database=None)
@given(st.integers(0, 5), st.data())
def test_pairs_within_hamming_distance_match_a_chain_at_every_depth(distance, data):
    diff_mask = sum(
        1 << bit for bit in data.draw(st.sets(st.integers(0, 63), max_size=distance))
    )
    chain = simhash.Chain(distance)
    while 64 - chain.agreed.bit_count() > distance:
        chain = next(
            candidate
            for candidate in chain.refined()
            if not diff_mask & candidate.agreed
            and candidate.agreed != chain.agreed
            and all(
                (diff_mask & mask).bit_count() <= limit
                for mask, limit in candidate.budgets
            )
        )


@pytest.mark.parametrize(("distance", "bucket_limit"), [(2, 1024), (2, 16), (3, 64)])
def test_edge_components_match_brute_force_with_skewed_buckets(
    spark, distance, bucket_limit
):
    rng, values = random.Random(15), set()
    for size in (600, 30, 30, 5):
        centre, noisy_bits = rng.getrandbits(64), rng.sample(range(64), 20)
        values |= {
            centre ^ sum(1 << bit for bit in rng.sample(noisy_bits, 6))
            for _ in range(size)
        }
    fingerprints = {
        f"{value:016x}" for value in values | {0, 1 << 63, 2**64 - 1, 2**63 - 2}
    }
    df = create_small_dataframe(
        spark, [(fp,) for fp in fingerprints], "fingerprint string"
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        edges = simhash.build_fingerprint_edges(df, distance, bucket_limit).collect()
    assert set(reference_connected_components(edges)) == reference_groups(
        fingerprints, distance
    )


@pytest.mark.parametrize("edges_to_finish", [3, 1000])
def test_near_duplicates_are_grouped_transitively(spark, monkeypatch, edges_to_finish):
    monkeypatch.setattr(components, "MAX_EDGES_TO_FINISH", edges_to_finish)
    words = prose(random.Random(22), 1200).split()
    rows = [(start, " ".join(words[start : start + 1000])) for start in range(200)]
    expected = reference_components(rows)
    assert len({row[1] for row in expected}) > 5 * len({row[2] for row in expected})
    assert_same_rows(simhash.find_near_duplicates(documents(spark, rows)), expected)


@pytest.fixture(scope="module")
def odd_rows():
    long_text = prose(random.Random(16), 70_000)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "ONE two",
        "É a\xa0b",
        "é a\xa0b",
        long_text,
        long_text + " x",
    ]
    return [*enumerate(texts + ["a hot copy"] * 300), (3, "One"), (None, "one")]


def test_handles_edge_case_texts_and_duplicate_rows(spark, odd_rows):
    actual = simhash.find_near_duplicates(documents(spark, odd_rows)).collect()
    assert_same_rows(actual, reference_components(odd_rows))
    assert {row.component_id for row in actual} == {0, 3, 5, 6, 7, 8, 10}


def test_drop_near_duplicates_keeps_one_full_row_per_component(spark, odd_rows):
    docs_df = documents(spark, odd_rows)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert_same_rows(
        deduplicated_df, docs_df.filter("doc_id IN (0, 3, 5, 6, 7, 8, 10)").distinct()
    )
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []


def test_corpus_components_match_brute_force(spark, data_dir):
    rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        queries.near_duplicate_components(spark, data_dir), reference_components(rows)
    )
