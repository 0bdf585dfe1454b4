import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, chain
from math import ceil

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from innledger.functions.rows import create_small_dataframe
from innledger.llm import packing, queries, tokens
from tests.llm.building import documents, prose, with_clashing_columns

EDGE_CASE_FRAGMENTS = [
    *tokens.LETTERS[::7],
    *"ßÿÀİΣς'<|>!.,1٣ \t\n\x1c\x85\xa0́ 😀語\0",
    "'s",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokens.resolve_tokenizer_path(queries.TOKENIZER))


def packed_ids(tokenizer: Tokenizer, text: str | None, *suffix_ids: int) -> bytes:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, *suffix_ids], "<u4").tobytes()


def sequence_count(placements: list, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, then return the count."""
    sequences = defaultdict(list)
    for row in placements:
        sequences[row.sequence_id].append((row.offset, row.length, row.sequence_length))
    for pieces in sequences.values():
        offsets, lengths, sequence_lengths = zip(*sorted(pieces))
        assert offsets == (0, *accumulate(lengths[:-1]))
        assert set(sequence_lengths) == {sum(lengths)} and sum(lengths) <= capacity
    return len(sequences)


@pytest.mark.parametrize(
    ("name", "wordwise"), [(queries.TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_cached_encoder_matches_tokenizer_ids(name, wordwise):
    tokenizer = Tokenizer.from_file(tokens.resolve_tokenizer_path(name))
    rng = random.Random(2)
    fragments = [*EDGE_CASE_FRAGMENTS, "<|endoftext|>", " ", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    encoder = tokens.CachedEncoder(tokenizer)
    assert encoder.wordwise == wordwise
    assert encoder.encode(pa.array(texts)) == [
        packed_ids(tokenizer, text) for text in texts
    ]
    assert encoder.encode(pa.array([""])) == [b""]


def test_improve_packing_uses_fewer_bins_than_best_fit():
    initial_bins = packing.best_fit_decreasing([5, 4, 3, 3, 3, 2], 10)
    assert len(initial_bins) == 3
    assert sorted(map(sorted, packing.improve_packing(initial_bins, 10))) == [
        [2, 3, 5],
        [3, 3, 4],
    ]


def test_improve_packing_closes_most_of_optimality_gap_on_triplets():
    rng, lengths = random.Random(4), []
    for _ in range(600):
        first = rng.randint(380, 490)
        second = rng.randint(250, (1000 - first) // 2)
        lengths += [first, second, 1000 - first - second]
    initial_bins = packing.best_fit_decreasing(lengths, 1000)
    initial_gap = len(initial_bins) - 600
    assert len(packing.improve_packing(initial_bins, 1000)) - 600 < initial_gap / 2


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40), max_size=60))
def test_improve_packing_preserves_pieces_and_never_lowers_squared_fill(lengths):
    initial_bins = packing.best_fit_decreasing(lengths, 40)
    initial_squared_fill = sum(sum(contents) ** 2 for contents in initial_bins)
    bins = packing.improve_packing(initial_bins, 40)
    assert Counter(chain(*bins)) == Counter(lengths) and all(
        0 < sum(c) <= 40 for c in bins
    )
    assert sum(sum(contents) ** 2 for contents in bins) >= initial_squared_fill


def test_documents_round_trip_through_packed_sequences(spark, tokenizer):
    rng = random.Random(6)
    texts = [None, "", "a " * 31, "a " * 32, prose(rng, 20_000)]
    texts += [prose(rng, rng.randrange(20)) for _ in range(300)]
    path = tokens.resolve_tokenizer_path(queries.TOKENIZER)
    packed_df = packing.pack(
        tokens.tokenize_and_chunk(documents(spark, texts), path, 32, 7), 32, 100
    )
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }

    reconstructed = defaultdict(bytes)
    rows = sorted(packed_df.collect())
    for row in rows:
        assert row.start == 32 * row.piece == len(reconstructed[row.doc_id]) // 4
        reconstructed[row.doc_id] += sequences[row.sequence_id][4 * row.offset :][
            : 4 * row.length
        ]
    assert list(reconstructed.values()) == [
        packed_ids(tokenizer, text, 7) for text in texts
    ]
    assert sequence_count(rows, 32) <= 1.01 * sum(row.length for row in rows) / 32


def test_handles_duplicate_rows_null_ids_and_invalid_lengths(spark):
    schema = "doc_id bigint, piece int, length bigint"
    rows = (
        [(None, 0, 5)] * 200
        + [(1, None, 5)] * 200
        + [(2, 0, None), (3, 0, 11), (4, 0, 0)]
    )
    pieces_df = with_clashing_columns(create_small_dataframe(spark, rows, schema))
    placements = packing.pack(pieces_df, 10, pieces_per_shard=50).collect()
    assert sorted(row.doc_id for row in placements if row.sequence_id is None) == [
        2,
        3,
        4,
    ]
    assert sequence_count([row for row in placements if row.length == 5], 10) == 200
    assert {(row.row, row.shard) for row in placements} == {("extra", "extra")}


def test_assemble_sequences_skips_oversized_pieces(spark):
    rows = [(1, 0, 2, bytes(8)), (2, 0, 3, bytes(12)), (3, 0, 3, bytes(12))]
    pieces_df = create_small_dataframe(
        spark, rows, "doc_id bigint, piece int, length bigint, ids binary"
    )
    sequences = packing.assemble_sequences(packing.pack(pieces_df, 2)).collect()
    assert [(row.doc_ids, row.ids) for row in sequences] == [([1], bytes(8))]


def test_empty_input_produces_no_sequences(spark):
    assert queries.build_packing_plan(documents(spark, [])).collect() == []


def test_corpus_packing_is_lossless_and_near_optimal(spark, data_dir, tokenizer):
    placements = queries.packed_pieces(spark, data_dir).collect()
    expected = []
    for document in queries.read_table(spark, data_dir, "documents").collect():
        ids = packed_ids(tokenizer, document.text, 0)
        chunks = [
            ids[start : start + 4 * 2048] for start in range(0, len(ids), 4 * 2048)
        ]
        expected += [
            (document.doc_id, n, zlib.crc32(chunk)) for n, chunk in enumerate(chunks)
        ]
    assert sorted(
        (row.doc_id, row.piece, row.ids_crc32) for row in placements
    ) == sorted(expected)
    assert (
        sequence_count(placements, 2048)
        <= ceil(sum(row.length for row in placements) / 2048) + 1
    )
