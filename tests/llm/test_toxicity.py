"""Tests for the CRF against brute force, and the toxicity tagger on held-out and synthetic data."""

from itertools import product
from random import Random

import numpy as np
import pytest

from orderlake.llm import queries
from orderlake.llm.chain_crf import fit_chain_crf, marginals
from orderlake.llm.toxicity import (
    SPANS_TYPE,
    drop_toxic,
    train_from_document_labels,
    train_tagger,
)
from tests.helpers import make_df, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, with_clashing_columns

LABELS_SCHEMA = "doc_id long, toxic int"

# Nonsense placeholders for a toxic phrase and a benign vocabulary.
TOXIC_PHRASE = "blörg snarf"
BENIGN_WORDS = ["".join(letters) for letters in product("ptk", "aei", "lmn", "ou")]


def random_benign_text(random, n_words):
    return " ".join(random.choices(BENIGN_WORDS, k=n_words))


def tag_texts(spark, tagger, texts):
    """Return the toxicity score and tagged substrings for each text."""
    tagged = collect_tuples(
        make_documents_df(spark, enumerate(texts)), "text", tagger.tag()
    )
    return [
        (t["score"], [text[s["start"] : s["end"]] for s in t["spans"]])
        for text, t in tagged
    ]


def enumerate_taggings(scores, coupling):
    taggings = np.array(list(product([0, 1], repeat=len(scores))))
    potentials = np.exp(
        taggings @ scores + coupling * (taggings[:, 1:] * taggings[:, :-1]).sum(axis=1)
    )
    return taggings, potentials / potentials.sum()


@pytest.mark.parametrize("coupling", [-3, 0, 6])
def test_marginals_match_brute_force_enumeration(coupling):
    random = np.random.default_rng(0)
    sequences = [random.normal(-coupling, 2, length) for length in (1, 12, 2, 9)]
    is_first = np.concatenate([np.arange(len(scores)) == 0 for scores in sequences])
    expected = [
        p @ taggings
        for taggings, p in (enumerate_taggings(s, coupling) for s in sequences)
    ]
    actual = marginals(np.concatenate(sequences), coupling, is_first)
    assert actual == pytest.approx(np.concatenate(expected), rel=1e-9)


def test_fit_chain_crf_recovers_true_parameters():
    random = np.random.default_rng(0)
    weights = np.array([-2, 0, 1.0])
    tokens = [0, 1, 2, 0, 0, 1]
    taggings, probabilities = enumerate_taggings(weights[tokens], coupling=1.5)
    sampled_tags = random.choice(taggings, 4000, p=probabilities).ravel() == 1
    is_first = np.arange(len(sampled_tags)) % len(tokens) == 0
    fitted_weights, coupling = fit_chain_crf(
        np.arange(3)[:, None], np.tile(tokens, 4000), sampled_tags, is_first, 0.1
    )
    assert [*fitted_weights, coupling] == pytest.approx([*weights, 1.5], abs=0.15)


def test_held_out_predictions_meet_per_class_recall_thresholds(spark, data_dir):
    labels = queries.read_corpus_table(spark, data_dir, "labels")
    scored_df = queries.toxicity_scores(spark, data_dir).join(labels, "doc_id", "left")
    rows = collect_tuples(scored_df, "held_out", "toxic", "predicted", "score")
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5) for *_, predicted, score in rows
    )
    for label, min_recall in ((0, 0.98), (1, 0.8)):
        correct = [
            predicted == label
            for held_out, toxic, predicted, _ in rows
            if held_out and toxic == label
        ]
        assert correct and sum(correct) >= min_recall * len(correct)


def test_tagger_learns_spans_from_token_labels(spark):
    random = Random(0)
    rows = [(None, True, None), ("unlabelled", None, [(0, 5)])]
    for n in range(120):
        prefix = random_benign_text(random, random.randint(0, 20)) + " "
        span = [(len(prefix), len(prefix) + len(TOXIC_PHRASE))]
        rows.append(
            (f"{prefix}{TOXIC_PHRASE} tail", True, span)
            if n % 3 == 0
            else (prefix, False, [])
        )
    tagger = train_tagger(
        make_df(spark, rows, f"text string, toxic boolean, spans {SPANS_TYPE}")
    )
    texts = ["İ \U0001f600 palo BLÖRG, snarf! kinu", "palo"]
    (toxic_score, toxic_spans), (benign_score, benign_spans) = tag_texts(
        spark, tagger, texts
    )
    assert (
        (toxic_spans, benign_spans) == (["BLÖRG, snarf"], [])
        and benign_score < 0.1
        and toxic_score > 0.9
    )


def test_training_from_document_labels_handles_duplicates_nulls_and_conflicts(spark):
    random = Random(1)
    duplicate_text = f"{random_benign_text(random, 30)} harmless {TOXIC_PHRASE}"
    texts = [
        f"{random_benign_text(random, 30)} {TOXIC_PHRASE * (n % 5 == 0)}"
        for n in range(150)
    ] + [duplicate_text] * 40
    rows = [*enumerate([*texts, *EDGE_CASE_TEXTS]), (None, TOXIC_PHRASE), (1, texts[1])]
    labels = [(n, int(TOXIC_PHRASE in (text or ""))) for n, text in rows] + [
        (2, 1),
        (3, None),
        (999, 1),
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    tagger = train_from_document_labels(docs, make_df(spark, labels, LABELS_SCHEMA))
    filtered_df = drop_toxic(docs, tagger)
    assert filtered_df.columns == docs.columns
    assert collect_tuples(filtered_df, "doc_id", "text") == [
        row for row in rows if TOXIC_PHRASE not in (row[1] or "")
    ]
    long_text = f"{random_benign_text(random, 60_000)} {TOXIC_PHRASE}"
    benign_result, long_text_result = tag_texts(
        spark, tagger, ["harmless harmless", long_text]
    )
    assert benign_result[0] < 0.1 and long_text_result[1] == [TOXIC_PHRASE]


def test_tagger_trained_on_empty_input_flags_nothing(spark):
    tagger = train_from_document_labels(
        make_documents_df(spark, []), make_df(spark, [], LABELS_SCHEMA)
    )
    assert all(
        score < 0.01 and not spans
        for score, spans in tag_texts(spark, tagger, [TOXIC_PHRASE, None])
    )
    assert tag_texts(spark, tagger, []) == []
