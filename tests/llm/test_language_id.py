"""Test language identification: held-out accuracy and backoff order."""

import pytest

from orderlake.llm import queries
from orderlake.llm.language_id import train_language_identifier
from tests.helpers import collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, with_clashing_columns


def predict_languages(spark, identifier, texts):
    docs = make_documents_df(spark, enumerate(texts))
    return [
        (pred["lang"], pred["score"])
        for (pred,) in collect_tuples(docs, identifier.predict())
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    """Train on two synthetic languages. The word "kakakika" resembles "k" but is labelled "m"."""
    rows = [(1, "kaka kiki kakaki akakika", "k"), *[(None, "kika kaki", "k")] * 2]
    rows += [
        (2, "momo mumu ωμο kakakika", "m"),
        (3, "zzz", None),
        (4, None, "x"),
        (5, "12", "y"),
    ]
    return train_language_identifier(
        with_clashing_columns(make_documents_df(spark, rows))
    )


def test_predicts_language_of_held_out_sample_documents(spark, data_dir):
    docs = queries.read_corpus_table(spark, data_dir, "documents")
    predictions = queries.document_languages(spark, data_dir).join(docs, "doc_id")
    rows = collect_tuples(predictions, "held_out", "lang", "lang_pred", "score")
    held_out_correct = [
        lang == pred for is_held_out, lang, pred, _ in rows if is_held_out
    ]
    assert len(rows) == docs.count() and all(0 <= row[3] <= 1 for row in rows)
    assert len(held_out_correct) > 150 and sum(held_out_correct) >= 0.98 * len(
        held_out_correct
    )


def test_known_words_take_precedence_and_unknown_words_back_off_to_ngrams(
    spark, identifier
):
    texts = [
        "KAKAKIKA!",
        "kakakiki",
        "mumomu",
        "uo",
        "Ω",
        "kiki " * 20_000 + "momo " * 60_000,
    ]
    assert [lang for lang, _ in predict_languages(spark, identifier, texts)] == list(
        "mkmmmm"
    )


def test_texts_without_letters_are_undetermined_and_ties_use_most_frequent_language(
    spark, identifier
):
    assert identifier.languages == ["k", "m"]
    predictions = predict_languages(
        spark, identifier, ["zzz", "\u0301", *EDGE_CASE_TEXTS]
    )
    assert predictions[0] == ("k", 0.5)
    assert [n for n, pred in enumerate(predictions) if pred == ("und", 0)] == [
        1,
        2,
        3,
        4,
        6,
    ]


def test_empty_training_set_predicts_undetermined(spark):
    untrained = train_language_identifier(make_documents_df(spark, []))
    assert predict_languages(spark, untrained, ["word"]) == [("und", 0)]
    assert predict_languages(spark, untrained, []) == []
