"""End-to-end tests for the corpus pipeline. The documents and the password are synthetic."""

import random

import pytest

import corpus_pipeline
from innledger.functions.rows import create_small_dataframe
from innledger.scratch import materialize
from tests.llm.building import prose, with_clashing_columns

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK_ITEM = prose(random.Random(20), 30)
PASSWORD = "9f3b6c1d8e2a47f5c0"


@pytest.fixture
def corpus_dir(spark, tmp_path):
    benchmark_df = create_small_dataframe(
        spark, [(0, BENCHMARK_ITEM), (1, None)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    rng = random.Random(21)
    long_text = prose(rng, 100_000)
    contaminated_text = f"{prose(rng, 50)} {BENCHMARK_ITEM}"
    texts = [
        None,
        "",
        "1 + 2",
        long_text,
        long_text + " ko",
        contaminated_text,
        f"{prose(rng, 50)} password={PASSWORD}",
    ]
    rows = [(n, text, "en", "web", 1) for n, text in enumerate(texts)]
    rows += [(n, prose(rng, 50), "en", None, None) for n in (*range(7, 20), None)]
    rows += [(n, prose(rng, 50, "sch ein ung"), "de", "web", 1) for n in range(20, 30)]
    rows += [(30, prose(rng, 50), None, "web", 1)] * 3

    docs_df = input_df = with_clashing_columns(
        create_small_dataframe(spark, rows, COLUMNS)
    )
    expected_ids = {row[0] for row in rows}
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{0, 1, 2}, {4}, {5}, set()]
    ):
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        expected_ids -= dropped_ids
        assert docs_df.dtypes == input_df.dtypes
        assert {row.doc_id for row in docs_df.collect()} == expected_ids
    assert docs_df.count() == len(expected_ids)
    redacted = docs_df.filter("doc_id = 6").first()
    assert redacted.text.endswith("password=[SECRET]") and redacted.n_chars == len(
        redacted.text
    )

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir).collect()
    assert {piece.doc_id for piece in pieces} == expected_ids


def test_empty_corpus_produces_empty_output(spark, corpus_dir):
    create_small_dataframe(spark, [], COLUMNS).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, corpus_dir).collect() == []
