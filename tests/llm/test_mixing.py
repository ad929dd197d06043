"""Test curriculum mixing against reference targets and numerically integrated schedules."""

from collections import Counter
from itertools import cycle
from random import Random

import numpy as np
import pytest

from orderlake.llm import queries
from orderlake.llm.mixing import plan_curriculum, order_for_training
from tests.helpers import (
    LARGE_SCALE_CONF,
    configured,
    make_df,
    explain_plan,
    collect_sorted,
    collect_tuples,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_long_text,
    random_text,
    with_clashing_columns,
)

SCHEDULES_SCHEMA = "source string, weights array<double>"


def assert_meets_targets(mix, docs, tolerance):
    """Assert that each source meets its word target. ``docs`` maps each id to (text, source)."""
    sizes, sampled_words = Counter(), Counter()
    for text, source in docs.values():
        sizes[source] += len(brute_force.words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = brute_force.source_targets(
        sizes, dict(zip(sorted_sources, cycle([3, 1, 2]))), 1.5, 2
    )
    assert sorted(row[0] for row in mix) == sorted(docs)
    for doc_id, size, source_size, target, word_count, positions in mix:
        text, source = docs[doc_id]
        assert (size, source_size) == (len(brute_force.words(text)), sizes[source])
        assert target == pytest.approx(targets[source])
        assert word_count == size * len(positions) and len(positions) <= 2
        sampled_words[source] += word_count
    assert all(
        abs(sampled_words[source] - targets[source]) <= tolerance for source in sizes
    )


def test_sample_sources_meet_targets_without_python_udfs(spark, data_dir):
    docs_df = queries.read_corpus_table(spark, data_dir, "documents")
    docs = {
        row[0]: row[1:] for row in collect_tuples(docs_df, "doc_id", "text", "source")
    }
    mix = queries.source_mix(spark, data_dir)
    assert_meets_targets(collect_tuples(mix), docs, tolerance=300)
    assert "Python" not in explain_plan(mix) and "Arrow" not in explain_plan(mix)


def test_curriculum_is_independent_of_partitioning_with_edge_cases_and_skew(spark):
    rng = Random(0)
    sources = ["hot"] * 4 + [None, "", "Z", "～", "\U0001f600"]
    texts = [random_text(rng, rng.randint(1, 9)) for _ in range(300)]
    rows = [(n, text, None, rng.choice(sources)) for n, text in enumerate(texts)]
    rows += [(300 + n, text, None, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows.append((400, None, None, "wordless"))
    docs = with_clashing_columns(
        make_documents_df(spark, [*rows, rows[0], (None, "no id", None, "hot")])
    )
    mix = collect_sorted(queries.standard_curriculum(docs))
    assert_meets_targets(mix, {row[0]: row[1::2] for row in rows}, tolerance=4.5)
    with configured(spark, LARGE_SCALE_CONF):
        assert collect_sorted(queries.standard_curriculum(docs.repartition(5))) == mix


def test_training_order_follows_schedules(spark):
    source_weights = {"early": [4, 0, 0], "late": [0, 1, 2], "steady": [1, 1, 1]}
    rows = [
        (n, "five words in each text", None, s)
        for n, s in zip(range(900), cycle(source_weights))
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, [*rows, (900, make_long_text(), None, "unscheduled")])
    )
    schedules = make_df(
        spark, {**source_weights, "early": [4, None, -1]}.items(), SCHEDULES_SCHEMA
    )
    ordered = order_for_training(
        docs, plan_curriculum(docs, schedules, volume=6000 / 64_500)
    )
    assert ordered.columns == docs.columns
    sources, positions = map(
        np.array, zip(*collect_tuples(ordered, "source", "position"))
    )
    assert np.abs(positions - 5 * np.arange(1200)).max() <= 15
    midpoints = (np.arange(1200) + 0.5) / 1200
    rates = {
        source: np.interp(midpoints, [0, 0.5, 1], weights)
        for source, weights in source_weights.items()
    }
    cumulative_demand = np.cumsum(sum(rates.values())) / 3
    for source, rate in rates.items():
        expected = np.interp(np.arange(1, 1201), cumulative_demand, np.cumsum(rate) / 3)
        assert np.abs(np.cumsum(sources == source) - expected).max() <= 2


def test_rejects_schedules_of_different_lengths(spark):
    docs = make_documents_df(spark, [(1, "a", None, "x"), (2, "b", None, "y")])
    with pytest.raises(ValueError, match="same number"):
        plan_curriculum(
            docs, make_df(spark, [("x", [1, 1]), ("y", [1, 1, 1])], SCHEDULES_SCHEMA)
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_tuples(queries.standard_curriculum(make_documents_df(spark, []))) == []
    )
