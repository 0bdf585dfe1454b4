import random
import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, transform

from innledger.functions.rows import create_small_dataframe
from innledger.llm import expressions, varints
from innledger.llm.batches import iter_batch_slices, split_words
from innledger.llm.fitting import sample_labelled_documents, minimize
from tests.llm.building import documents

hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(st.lists(st.integers(0, 2**63 - 1)), st.integers(0, 10))
def test_varints_round_trip_when_split_and_concatenated(values, split):
    split = min(split, len(values))
    first, second = varints.encode(
        np.array(values, np.int64), [0, split, len(values)]
    ).to_pylist()
    assert varints.decode(first).tolist() == values[:split]
    assert varints.decode(first + second).tolist() == values


@hypothesis_settings
@given(st.lists(st.none() | st.text("aé \t\n\v\f\r\x1c\xa0")))
def test_splits_words_on_ascii_whitespace_only(texts):
    words, offsets = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    actual = [words[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]


def test_batches_cover_all_rows_without_splitting_oversized_row():
    slices = iter_batch_slices([4, 4, 30, 0, 0, 0, 9], max_size=10, max_rows=2)
    assert [(batch.start, batch.stop) for batch in slices] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 7),
    ]


def test_regex_matches_and_replacements_use_code_point_offsets(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("a😀é\n 12", k=size)) for size in (0, 1, 2, 7, 1024, 5000)
    ]
    matches_col = expressions.find_regex_matches(col("text"), "[0-9]+")
    spans_col = transform(
        matches_col, lambda match: match.withField("replacement", lit("#"))
    )
    result_df = documents(spark, texts).select(
        "text",
        matches_col,
        expressions.extract_substrings(col("text"), matches_col),
        expressions.replace_spans(col("text"), spans_col),
        expressions.prefix_scan(matches_col["end"]),
    )
    for text, matches, substrings, replaced, prefix_sums in result_df.collect():
        expected = [(match[0], *match.span()) for match in re.finditer("[0-9]+", text)]
        assert [match[:3] for match in matches] == expected
        assert substrings == [value for value, _, _ in expected]
        assert replaced == re.sub("[0-9]+", "#", text)
        assert prefix_sums == list(accumulate(end for _, _, end in expected))


def test_sampling_respects_limits_and_preserves_rare_labels(spark):
    texts = (
        [f"text {n:03}" for n in range(300)] + ["a copy"] * 300 + [None, "", "x" * 999]
    )
    labels_df = spark.range(603).selectExpr("id AS doc_id", "id < 10 AS label")
    sample = sample_labelled_documents(
        documents(spark, texts), labels_df, max_documents=30, max_bytes=200
    )
    sample_texts = [example["text"] for example in sample]
    assert (
        len(set(sample_texts)) == len(sample_texts) <= 30
        and sum(map(len, sample_texts)) <= 200
    )
    assert sum(example["label"] for example in sample) == 10


def test_sampling_raises_when_label_count_exceeds_max_documents(spark):
    labels_df = create_small_dataframe(
        spark, [(0, "a"), (1, "b")], "doc_id bigint, label string"
    )
    with pytest.raises(ValueError, match="more labels"):
        sample_labelled_documents(
            documents(spark, "xy"), labels_df, max_documents=1, max_bytes=100
        )


def test_minimize_solves_least_squares():
    rng = np.random.default_rng(0)
    matrix = rng.standard_normal((50, 10))
    target = rng.standard_normal(50)

    def objective(weights):
        residuals = matrix @ weights - target
        return residuals @ residuals, 2 * residuals @ matrix

    expected = np.linalg.lstsq(matrix, target)[0]
    assert minimize(objective, np.zeros(10), 100) == pytest.approx(expected, abs=1e-3)
