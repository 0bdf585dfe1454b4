"""Toxicity tagging tests. "grakk" and all words starting with "zorb" are synthetic toxic terms."""

import random
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import avg

from innledger.functions.rows import create_small_dataframe
from innledger.llm import queries, toxicity
from innledger.llm.crf import forward_backward
from tests.llm.building import collect_by_id, documents, prose, with_clashing_columns

LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize("length", [1, 2, 5, 11])
@pytest.mark.parametrize("transition", [-2.0, 0.0, 3.0])
def test_forward_backward_matches_brute_force_enumeration(length, transition):
    emissions = np.random.default_rng(length).normal(-1, 2, length)
    tag_sequences = np.array(list(product([0, 1], repeat=length)))
    pair_counts = (tag_sequences[:, 1:] & tag_sequences[:, :-1]).sum(axis=1)
    weights = np.exp(tag_sequences @ emissions + transition * pair_counts)

    posterior = forward_backward(emissions, transition)
    assert posterior.marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert posterior.expected_pairs == pytest.approx(
        weights @ pair_counts / weights.sum()
    )
    assert posterior.log_partition == pytest.approx(np.log(weights.sum()))


def test_concatenated_sequences_have_independent_marginals():
    first, second = np.random.default_rng(0).normal(-3, 1, (2, 3000))
    marginals = forward_backward(
        np.concatenate([first, [-np.inf], second]), 4.0
    ).marginals
    assert marginals[3001:] == pytest.approx(forward_backward(second, 4.0).marginals)


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(3)

    def make_text(is_toxic: bool) -> str:
        words = prose(rng, 60).split()
        for _ in range(3 * is_toxic):
            words.insert(
                rng.randrange(60), rng.choice(["grakk", "zorb" + prose(rng, 1)])
            )
        return " ".join(words)

    # Near-duplicates of a toxic text must not turn its rare benign word into a toxicity signal.
    base_text = f"{make_text(True)} bystander {make_text(True)}"
    texts = [make_text(n % 3 == 0) for n in range(240)] + [
        f"{base_text} {n}" for n in range(40)
    ]
    labels = [(n, int(n % 3 == 0 or n >= 240)) for n in range(281)] + [
        (None, 1),
        (3, None),
    ]
    corpus = documents(spark, [*texts, None])
    return toxicity.fit_from_document_labels(
        corpus, create_small_dataframe(spark, labels, LABEL_SCHEMA)
    )


def test_toxic_spans_use_code_point_offsets(spark, tagger):
    text = "😀 İko mi, GRAKK! reta vo Zorbunseen nu."
    result = toxicity.tag_toxicity(documents(spark, [text]), tagger).first()
    assert [text[span.start : span.end] for span in result.spans] == [
        "GRAKK",
        "Zorbunseen",
    ]
    assert result.score > 0.5


def test_scores_edge_case_and_long_texts_without_truncation(spark, tagger):
    long_text = prose(random.Random(5), 200_000)
    rows = [None, "", "?!", "ko bystander mi", long_text, long_text + " grakk ko grakk"]
    tagged = toxicity.tag_toxicity(
        documents(spark, rows + [(None, "grakk")] * 2), tagger
    ).collect()
    rows_by_id = {row.doc_id: row for row in tagged}
    assert len(tagged) == 8 and rows_by_id[None].score > 0.5
    assert [rows_by_id[n][1:] for n in range(3)] == [(0.0, [])] * 3
    assert rows_by_id[3].score < 0.1 and rows_by_id[4].score < 0.1
    assert [span.start for span in rows_by_id[5].spans] == [
        len(long_text) + 1,
        len(long_text) + 10,
    ]


def test_fit_from_spans_learns_words_that_are_toxic_only_as_a_phrase(spark):
    rng, rows = random.Random(7), []
    for doc_id in range(150):
        text = f"{prose(rng, 9)} {rng.choice(['snow brain', 'snow', 'brain'])} {prose(rng, 9)}"
        spans = [
            {"start": m.start(), "end": m.end()}
            for m in re.finditer("snow brain", text)
        ]
        rows.append((doc_id, text, spans))
    rows += [(150, "snow brain", None), (151, None, []), (152, "ko", [None])]
    schema = "doc_id bigint, text string, spans array<struct<start: int, end: int>>"
    tagger = toxicity.fit_from_spans(
        with_clashing_columns(create_small_dataframe(spark, rows, schema))
    )
    docs_df = documents(spark, ["ko snow brain mi", "ko snow mi brain"])
    rows_by_id = collect_by_id(toxicity.tag_toxicity(docs_df, tagger))
    assert [span[:2] for span in rows_by_id[0].spans] == [(3, 13)] and rows_by_id[
        1
    ].spans == []


def test_tagger_fitted_without_labels_warns_and_scores_zero(spark, caplog):
    empty_df = documents(spark, [])
    tagger = toxicity.fit_from_document_labels(
        empty_df, create_small_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert "every text will score 0" in caplog.text
    assert toxicity.tag_toxicity(empty_df, tagger).collect() == []
    assert toxicity.tag_toxicity(documents(spark, ["grakk"]), tagger).first().score == 0


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, data_dir):
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = scores_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        labelled_df.groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] >= 0.7 and positive_rate_by_label[0] <= 0.05
