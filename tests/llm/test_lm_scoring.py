"""Test the interpolated language model against reference n-gram counts and expectation-maximisation."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm import queries
from orderlake.llm.key_totals import FAN_OUT
from orderlake.llm.lm_scoring import InterpolatedModel
from orderlake.llm.word_blocks import BLOCK_WORDS
from tests.helpers import configured, sort_rows, collect_sorted, collect_tuples
from tests.llm.brute_force import NgramCounts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_long_text,
    with_clashing_columns,
)


def random_markov_text(rng):
    """Generate text in which each word often depends on the previous one."""
    words = [rng.randrange(60)]
    for _ in range(rng.randint(0, 60)):
        words.append(
            rng.choice([(7 * words[-1] + 1) % 60, int(rng.paretovariate(0.7))])
        )
    return " ".join(f"W{word}" for word in words)


def assert_scores_match(model, rows, is_training, order):
    counts = NgramCounts([text for doc_id, text in rows if is_training(doc_id)], order)
    expected = sort_rows(
        (
            doc_id,
            not is_training(doc_id),
            *counts.base(text),
            counts.score(text, model.weights),
        )
        for doc_id, text in rows
    )
    for actual_row, expected_row in zip(
        collect_sorted(model.scores()), expected, strict=True
    ):
        assert actual_row[:5] == expected_row[:5] and actual_row[5:] == pytest.approx(
            expected_row[5:], rel=1e-9
        )


@pytest.mark.parametrize("fan_out", [FAN_OUT.default, 2], ids=["direct", "relayed"])
def test_scores_and_weights_across_blocks_match_brute_force(spark, fan_out):
    rng = Random(0)
    rows = [(n, random_markov_text(rng)) for n in range(600)]
    docs = make_documents_df(spark, rows)
    with configured(spark, {BLOCK_WORDS.name: 2000, FAN_OUT.name: fan_out}):
        model = InterpolatedModel(docs, F.col("doc_id") >= 50, deleted_one_in=3)
    assert_scores_match(model, rows, lambda doc_id: doc_id >= 50, order=3)
    assert model.weights.sum(axis=1) == pytest.approx(1)

    training_rows = collect_tuples(
        docs.filter("doc_id >= 50"), "text", F.pmod(F.xxhash64("doc_id"), 3) == 0
    )
    retained_counts = NgramCounts(
        [text for text, is_deleted in training_rows if not is_deleted], 3
    )
    estimates_by_bucket = defaultdict(list)
    for text, is_deleted in training_rows:
        for bucket, estimates in retained_counts.estimates(text) if is_deleted else ():
            estimates_by_bucket[bucket].append(estimates)
    for bucket in sorted(
        estimates_by_bucket, key=lambda bucket: len(estimates_by_bucket[bucket])
    )[-5:]:
        estimates = np.array(estimates_by_bucket[bucket])
        em_weights = np.full(4, 0.25)
        for _ in range(300):
            em_weights *= (estimates / (estimates @ em_weights)[:, None]).mean(axis=0)
        assert (
            np.log(estimates @ model.weights[bucket] / (estimates @ em_weights)).mean()
            > -0.005
        )


def test_counts_and_scores_all_edge_case_rows(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, make_long_text(), *EDGE_CASE_TEXTS, "ONE"]),
        (None, "no id"),
        (3, "one"),
    ]
    model = InterpolatedModel(
        with_clashing_columns(make_documents_df(spark, rows)),
        F.col("doc_id") < 12,
        order=2,
    )
    assert_scores_match(
        model, rows, lambda doc_id: doc_id is not None and doc_id < 12, order=2
    )


def test_held_out_sample_documents_score_above_unigram_baseline(spark, data_dir):
    scores = queries.language_model_scores(spark, data_dir).filter("held_out")
    model_score, baseline_score = np.array(
        collect_tuples(scores, "score", "base_score")
    ).sum(axis=0)
    assert baseline_score < model_score < 0


@pytest.mark.parametrize("rows", [[], [(1, "never trained on")]])
def test_empty_training_set_returns_zero_scores(spark, rows):
    scores = InterpolatedModel(
        make_documents_df(spark, rows), F.lit(False), order=2
    ).scores()
    assert collect_tuples(scores) == [(1, True, 4, 0, 0, 0.0, 0.0)] * len(rows)
