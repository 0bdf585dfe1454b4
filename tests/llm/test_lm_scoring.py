import random
import zlib
from collections import Counter
from math import log10

import pytest
from pyspark.sql.functions import col, lit

from innledger.llm import lm_scoring, queries
from tests.comparing import assert_same_rows
from tests.llm.building import documents, prose

START, END = "start", "end"


class ReferenceModel:
    """Reference n-gram model that computes the same smoothing recursively, without an automaton."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.counts = Counter()
        self.histories = Counter()
        for text in texts:
            for ngram in self.ngrams(text):
                self.counts.update(ngram[start:] for start in range(len(ngram)))
                self.histories.update(ngram[start:-1] for start in range(len(ngram)))
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = (START, *(text or "").encode().lower().split(), END)
        return [
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        ]

    def chance(self, ngram: tuple) -> float:
        history_count = self.histories[ngram[:-1]]
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (history_count + len(self.vocabulary) + 1)
        backoff_mass = 4 * max(history_count, 1) ** 0.75
        return (self.counts[ngram] + backoff_mass * self.chance(ngram[1:])) / (
            history_count + backoff_mass
        )

    def figures(self, text: str | None) -> tuple:
        ngrams = self.ngrams(text)
        return (
            len(ngrams),
            sum(ngram[-1:] in self.counts for ngram in ngrams),
            self.histories[()],
            sum(log10(self.chance(ngram[-1:])) for ngram in ngrams),
            sum(log10(self.chance(ngram)) for ngram in ngrams),
        )


METRIC_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score", "score")


def test_smoothed_probabilities_sum_to_one_for_any_history():
    model = ReferenceModel(["a b a c", "b a", ""], 3)
    for history in [(START,), (START, b"a"), (b"b", b"a"), (b"c", b"a"), (b"x", b"y")]:
        probabilities = [
            model.chance((*history, word)) for word in [*model.vocabulary, b"unknown"]
        ]
        assert sum(probabilities) == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(1, 2**22), (2, 2**22), (3, 4000), (5, 2**22)]
)
def test_automaton_scores_match_reference_model(spark, order, block_bytes):
    rng = random.Random(19)
    texts = [
        None,
        "",
        " \n",
        "A a\tÉ é\xa0b",
        "unseen words",
        "ko " * 5000,
        prose(rng, 20_000),
    ]
    texts += [prose(rng, rng.randrange(40), "ba ko mi") for _ in range(200)]
    rows = [*enumerate(texts), (3, texts[3]), (None, "ko ba")]
    is_training = col("doc_id") % 3 != 1
    scores_df = lm_scoring.score_documents(
        documents(spark, rows), is_training, order, block_bytes=block_bytes
    )
    model = ReferenceModel(
        [text for n, text in rows if n is not None and n % 3 != 1], order
    )
    assert_same_rows(
        scores_df.select("doc_id", *METRIC_COLUMNS),
        [(n, *model.figures(t)) for n, t in rows],
    )


def test_handles_empty_training_set_and_empty_input(spark):
    scores_df = lm_scoring.score_documents(documents(spark, ["a b", None]), lit(False))
    assert_same_rows(
        scores_df.select(*METRIC_COLUMNS), [(3, 0, 0, 0.0, 0.0), (1, 0, 0, 0.0, 0.0)]
    )
    assert lm_scoring.score_documents(documents(spark, []), lit(True)).collect() == []


def test_corpus_scores_match_reference_and_beat_unigram_baseline_on_held_out_set(
    spark, data_dir
):
    docs = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = [(n, zlib.crc32(str(n).encode()) % 7 == 2, text) for n, text in docs]
    model = ReferenceModel([text for _, held_out, text in rows if not held_out], 3)
    scores = queries.language_model_scores(spark, data_dir).collect()
    assert_same_rows(
        scores, [(n, held_out, *model.figures(text)) for n, held_out, text in rows]
    )
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0
