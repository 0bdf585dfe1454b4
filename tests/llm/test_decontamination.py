"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

import random
import re

import pytest

from innledger.functions.rows import create_small_dataframe
from innledger.llm import decontamination, queries
from tests.llm.building import collect_by_id, documents, prose, with_clashing_columns

QUESTION_TEMPLATE = (
    "{} walks {} to the market and buys {} apples. {} then gives {} another {} apples."
    " How many apples does {} carry on the {} back to {} home?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", "3 miles", 12, "Bob", "Alice", 5, "Alice", "3 miles", "her"
)
PERTURBED_QUESTION = QUESTION_TEMPLATE.format(
    "Jo Li", "1,200.5 m", "twenty-one", "Émile", "Jo Li", 7, "Jo Li", "1,200.5m", "his"
)
INCONSISTENT_QUESTION = QUESTION_TEMPLATE.format(
    "Ann", "3 miles", 12, "Bob", "Cy", 5, "Dan", "8 kg", "her"
)
BENCHMARK = [
    (1, ORIGINAL_QUESTION),
    (2, ORIGINAL_QUESTION),
    (3, "name the tallest tree"),
    (None, "who first climbed the north face in winter"),
    *[(4, "42"), (5, None), (6, ""), (7, "1 2 3 4 5 6 7 8 9 and 10")],
]


def benchmark(spark, rows=BENCHMARK):
    return with_clashing_columns(
        create_small_dataframe(spark, rows, "item_id bigint, text string")
    )


@pytest.fixture(scope="module")
def corpus(spark):
    texts = [
        f"😀 quiz: {ORIGINAL_QUESTION} The end.",
        PERTURBED_QUESTION,
        ORIGINAL_QUESTION.upper().replace(" ", "!! "),
        f"{PERTURBED_QUESTION}\n{ORIGINAL_QUESTION}",
        prose(random.Random(13), 200_000)
        + " "
        + ORIGINAL_QUESTION.replace("then", "now also"),
        "Please, name the tallest tree. Who first climbed the north face in winter?",
        INCONSISTENT_QUESTION,
        ORIGINAL_QUESTION[:47],
        "42, that is 9 8 7 6 5 4 3 2 1 and 10",
        None,
        "",
        *[(None, ORIGINAL_QUESTION)] * 2,
    ]
    return documents(spark, texts)


@pytest.fixture(scope="module")
def matches(spark, corpus):
    return decontamination.find_benchmark_matches(corpus, benchmark(spark)).cache()


def test_flags_exact_copies_and_perturbed_questions(corpus, matches):
    results = collect_by_id(decontamination.flag_contaminated(corpus, matches))
    assert results[0][1:] == (True, 1, 1.0, 1, False, 8, 7 + len(ORIGINAL_QUESTION))
    assert [results[n][3:6] for n in (1, 2)] == [(1.0, 1, True), (1.0, 1, False)]
    assert results[3].coverage == 1 and 0.9 < results[4].coverage < 1
    assert results[5].n_items == 2 and results[None].contaminated


def test_keeps_inconsistent_substitutions_fragments_and_edge_case_texts(
    corpus, matches
):
    assert sorted(decontamination.drop_contaminated(corpus, matches).collect()) == (
        corpus.collect()[6:11]
    )
    assert decontamination.flag_contaminated(corpus, matches).count() == corpus.count()


def test_items_with_few_words_match_only_with_original_values(spark):
    items = [*BENCHMARK, (8, "What is 12345 + 67890?"), (9, "世界上最高的树是什么？")]
    texts = [
        "Quiz: what is 12345 + 67890? Go.",
        "请问世界上最高的树是什么呢",
        "42, that is 1 2 3 4 5 6 7 8 9 and 10",
        "What is 2 + 3?",
    ]
    matches_df = decontamination.find_benchmark_matches(
        documents(spark, texts), benchmark(spark, items)
    )
    assert sorted(matches_df.collect()) == [
        (0, 8, 1.0, False, 6, 27),
        (1, 9, 1.0, False, 2, 12),
        (2, 7, 1.0, False, 12, 36),
    ]


def test_short_item_matches_with_one_word_substituted_inserted_or_deleted(spark):
    letters = "abcdefghijklmnopqrstu"
    items = {
        size: [f"q{letters[size]}{char}" for char in letters[:size]]
        for size in range(7, 21)
    }
    variants = [
        (size, " ".join(["so", *words[:position], *edit, *words[position + 1 :], "on"]))
        for size, words in items.items()
        for position in range(size)
        for edit in (["other"], ["other", words[position]], [])
    ]
    swapped = [
        " ".join(words[size // 2 :] + words[: size // 2])
        for size, words in items.items()
    ]
    matches_df = decontamination.find_benchmark_matches(
        documents(spark, [text for _, text in variants] + swapped),
        benchmark(spark, [(size, " ".join(words)) for size, words in items.items()]),
    )
    expected = [(doc_id, size) for doc_id, (size, _) in enumerate(variants)]
    # Swapped halves exceed a one-word edit, so they match only if each half fills a whole window.
    expected += [
        (len(variants) + n, size) for n, size in enumerate(items) if size >= 16
    ]
    assert sorted(row[:2] for row in matches_df.collect()) == expected


def test_saturated_filter_does_not_change_matches(spark, corpus, matches, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 0)
    unfiltered_df = decontamination.find_benchmark_matches(corpus, benchmark(spark))
    assert set(unfiltered_df.collect()) == set(matches.collect())


def test_empty_inputs_produce_no_matches(spark, corpus):
    assert (
        decontamination.find_benchmark_matches(corpus, benchmark(spark, [])).collect()
        == []
    )
    assert (
        decontamination.find_benchmark_matches(
            documents(spark, []), benchmark(spark)
        ).collect()
        == []
    )


def test_report_is_consistent_with_ngram_overlap(spark, data_dir):
    def extract_ngrams(text, n):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[i:] for i in range(n))))

    docs = queries.read_table(spark, data_dir, "documents").collect()
    items = queries.read_table(spark, data_dir, "benchmark").collect()

    def find_overlapping_ids(n):
        benchmark_ngrams = set().union(
            *(extract_ngrams(item.text, n) for item in items)
        )
        return {
            row.doc_id for row in docs if extract_ngrams(row.text, n) & benchmark_ngrams
        }

    report = queries.contamination_report(spark, data_dir).collect()
    assert len(report) == len(docs)
    assert (
        set()
        < find_overlapping_ids(13)
        <= {row.doc_id for row in report if row.contaminated}
        <= find_overlapping_ids(8)
    )
