"""Tests for language identification, using synthetic text labelled with real language codes."""

import random

import pytest
from pyspark.sql.functions import avg, expr

from innledger.functions.rows import create_small_dataframe
from innledger.llm import language, queries
from tests.llm.building import collect_by_id, documents, prose, with_clashing_columns

SYLLABLES = {
    "es": "la de que mente ra co ción ño",
    "pt": "la de que mente ra co ção nho",
    "de": "sch ein ge ver en st ung ß",
    "nl": "sch ein ge ver en st ij oo",
    "xx": "ка ро ми ну",
}


def make_labelled_df(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    schema = "doc_id bigint, text string, lang string"
    return with_clashing_columns(create_small_dataframe(spark, rows_with_ids, schema))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(10)
    rows = [
        (prose(rng, 40, parts), code)
        for code, parts in SYLLABLES.items()
        for _ in range(40)
    ]
    rows += [(None, "fr"), ("123", "it"), ("la de", None)] + [rows[0]] * 200
    return language.fit_language_model(make_labelled_df(spark, rows))


def test_distinguishes_languages_in_same_family(spark, model):
    languages_by_family = {
        family: clf.classes.tolist() for family, clf in model.within_family.items()
    }
    assert languages_by_family == {
        "romance": ["es", "pt"],
        "germanic": ["de", "nl"],
        "xx": ["xx"],
    }

    rng, codes = random.Random(11), [*SYLLABLES] * 20
    texts = [prose(rng, 30, SYLLABLES[code]) for code in codes]
    predictions = collect_by_id(
        language.identify_languages(documents(spark, texts), model)
    )
    assert [predictions[n].lang_pred for n in range(100)] == codes
    assert all(0.5 < row.score <= 1 for row in predictions.values())


def test_prediction_is_case_insensitive_and_independent_of_batch(model):
    expected = model.predict(["Que mente, ción!"])[1][0]
    assert model.predict(["sch", "", " QUE MENTE CIÓN", "ка"])[1][2] == pytest.approx(
        expected
    )


def test_handles_edge_case_rows_and_long_mixed_language_text(spark, model):
    rng = random.Random(12)
    long_text = (
        prose(rng, 5000, SYLLABLES["de"]) + " " + prose(rng, 200_000, SYLLABLES["pt"])
    )
    df = documents(
        spark, [None, "", "12 ?! ́", long_text, *[(None, "каро минука")] * 2]
    )
    predictions = language.identify_languages(df, model).collect()
    assert [row[1:3] for row in predictions[:3]] == [("und", 0.0)] * 3
    assert [row[:2] for row in predictions[3:]] == [
        (3, "pt"),
        (None, "xx"),
        (None, "xx"),
    ]
    assert language.filter_by_language_score(df, model).collect() == df.collect()[3:]


def test_filters_out_text_in_unseen_script(spark, model):
    df = documents(spark, ["你好世界", "αβγδεζηθικλ que", "la de que mente ción"])
    assert [
        row.doc_id for row in language.filter_by_language_score(df, model).collect()
    ] == [2]


def test_handles_empty_and_single_language_training_sets(spark):
    df = documents(spark, ["deal"])
    for train_rows, expected in (([], ("und", 0.0)), ([("la de", "es")], ("es", 1.0))):
        model = language.fit_language_model(make_labelled_df(spark, train_rows))
        assert language.identify_languages(df, model).first()[1:3] == expected
        assert language.identify_languages(documents(spark, []), model).collect() == []
        assert (
            language.filter_by_language_score(
                documents(spark, ["12", "deal"]), model
            ).count()
            == 1
        )


def test_accuracy_on_held_out_documents(spark, data_dir):
    predictions_df = queries.document_languages(spark, data_dir).filter("held_out")
    labelled_df = predictions_df.join(
        queries.read_table(spark, data_dir, "documents"), "doc_id"
    )
    assert labelled_df.agg(avg(expr("int(lang = lang_pred)"))).first()[0] >= 0.99
