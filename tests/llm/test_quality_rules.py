"""Tests for text statistics against a Python reference, and decision lists on held-out data."""

from collections import Counter
from random import Random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from orderlake.llm import queries
from orderlake.llm.decision_list import first_match, learn_rules
from orderlake.llm.quality_rules import evaluate_quality, learn_quality_rules
from tests.helpers import make_df, explain_plan, collect_tuples
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_long_text,
    random_text,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"
BASE_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_statistics_match_python_reference_on_edge_cases(spark):
    random = Random(0)
    fragments = [*"aab \n\n\t\r#|<\u00a0É\U0001f600", " a", " b"]
    texts = [
        "".join(random.choices(fragments, k=random.randint(0, 60))) for _ in range(500)
    ]
    texts += [*EDGE_CASE_TEXTS, "a a a", "a a a a"]
    texts += [make_long_text(), random_text(random, 200_000, 50), "a\n" * 30_000]
    rows = [*enumerate(texts), (None, "no id"), (0, texts[0])]
    evaluated_df = evaluate_quality(
        with_clashing_columns(make_documents_df(spark, rows)), []
    )
    expected = Counter(
        (doc_id, *brute_force.base_statistics(text)) for doc_id, text in rows
    )
    assert Counter(collect_tuples(evaluated_df, "doc_id", *BASE_COLUMNS)) == expected


def test_base_thresholds_are_inclusive(spark):
    def make_text(n_unique, n_repeated):
        return " ".join([*map(str, range(n_unique)), *["x"] * n_repeated])

    docs = make_documents_df(
        spark,
        enumerate(
            [
                make_text(49, 0),
                make_text(50, 0),
                make_text(25, 25),
                make_text(24, 26),
                None,
            ]
        ),
    )
    actual = collect_tuples(evaluate_quality(docs, []), "base_failed", "kept")
    assert actual == [
        (not passed, passed) for passed in (False, True, True, False, False)
    ]


def test_learn_rules_recovers_true_rules_from_noisy_labels(spark):
    random = np.random.default_rng(0)
    train, test = ({name: random.random(3000) for name in "abcd"} for _ in range(2))

    def compute_true_labels(x):
        return (x["a"] > 0.9) | (x["b"] <= 0.3) & (x["c"] > 0.6)

    rules = learn_rules(
        train, compute_true_labels(train) ^ (random.random(3000) < 0.03)
    )
    rule_features = [
        {condition.statistic for condition in rule.conditions} for rule in rules
    ]
    assert sorted(rule_features[:2], key=len) == [{"a"}, {"b", "c"}] and len(rules) <= 4
    test_df = spark.createDataFrame(pd.DataFrame(test))
    match_exprs = first_match(rules, test_df).isNotNull(), F.expr(
        " OR ".join(map(str, rules))
    )
    matched, sql_matched = np.array(collect_tuples(test_df, *match_exprs)).T
    assert (matched == sql_matched).all() and (
        matched == compute_true_labels(test)
    ).mean() > 0.99


def test_classifies_held_out_documents_without_shuffle_or_python_udfs(spark, data_dir):
    evaluated_df = queries.quality_verdicts(spark, data_dir)
    assert not any(
        node in explain_plan(evaluated_df) for node in ("Exchange", "Python", "Arrow")
    )
    labels = queries.read_corpus_table(spark, data_dir, "labels").where(
        queries.is_held_out(5)
    )
    rows = collect_tuples(
        evaluated_df.where("NOT base_failed").join(labels, "doc_id"), "quality", "kept"
    )
    assert set(rows) == {(0, False), (1, True)}


def test_rule_learning_handles_nulls_duplicates_and_conflicting_labels(spark):
    random = Random(1)
    texts = [
        random_text(random, 60).replace("w", "W" if n % 3 == 0 else "w")
        for n in range(60)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(62)] + [
        (1, 0),
        (2, None),
        (None, 0),
        (3, 0),
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, [*enumerate([*texts, None]), (0, texts[0])])
    )
    (rule,) = learn_quality_rules(docs, make_df(spark, labels, LABELS_SCHEMA))
    assert str(rule).startswith("capital_share > ")
    assert collect_tuples(evaluate_quality(docs, [rule]), "rejected_by")[:2] == [
        (str(rule),),
        (None,),
    ]


def test_empty_input_returns_no_rules_and_no_rows(spark):
    assert (
        learn_quality_rules(
            make_documents_df(spark, []), make_df(spark, [], LABELS_SCHEMA)
        )
        == []
    )
    assert collect_tuples(evaluate_quality(make_documents_df(spark, []), [])) == []
