"""Test the Jaccard similarity join against brute-force pairwise comparison."""

from fractions import Fraction
from random import Random

import numpy as np
from pyspark.sql import functions as F

from orderlake.llm import queries
from orderlake.llm.count_rtree import CountRTree, meets_jaccard_threshold
from orderlake.llm.jaccard_join import (
    PAGE_SETS,
    drop_near_duplicates,
    group_similar_documents,
)
from orderlake.llm.key_totals import FAN_OUT
from orderlake.llm.word_blocks import BLOCK_WORDS
from tests.helpers import LARGE_SCALE_CONF, configured, collect_sorted, collect_tuples
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_long_text,
    random_text,
    with_clashing_columns,
)


def make_near_duplicate_chains(rng, count, length):
    """Generate chains of near duplicates, each differing from an earlier text by up to two words."""
    texts = [random_text(rng, length).split()]
    while len(texts) < count:
        words, edit_index = list(rng.choice(texts)), rng.choice(
            [0, rng.randrange(length)]
        )
        words[edit_index : edit_index + rng.randint(0, 2)] = random_text(
            rng, rng.randint(0, 1)
        ).split()
        texts.append(words)
    return [" ".join(words) for words in texts]


def test_rtree_search_matches_brute_force_overlap_bound():
    rng = np.random.default_rng(0)
    points = rng.poisson(4, (20, 24)).repeat(30, axis=0) + rng.poisson(0.6, (600, 24))
    sizes = points.sum(axis=1)
    threshold = Fraction(4, 5)
    bounds = np.minimum(points[:100, None], points).sum(axis=2)
    expected = np.argwhere(
        meets_jaccard_threshold(bounds, sizes[:100, None] + sizes, threshold)
    ).tolist()
    actual = np.column_stack(
        CountRTree(points, sizes).search(points[:100], sizes[:100], threshold)
    )
    assert sorted(actual.tolist()) == expected and 100 < len(expected) < 6000


def test_sample_documents_match_brute_force(spark, data_dir):
    texts = dict(
        collect_tuples(
            queries.read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
        )
    )
    expected = sorted(brute_force.jaccard_components(texts))
    assert collect_sorted(queries.near_duplicate_documents(spark, data_dir)) == expected


def test_finds_all_matches_across_blocks_pages_and_rounds(spark):
    rng = Random(1)
    shared_prefix = random_text(rng, 30)
    texts = [
        *make_near_duplicate_chains(rng, 120, 40),
        *["the same few words here again"] * 60,
    ]
    texts += [
        f"{shared_prefix} {random_text(rng, rng.randint(0, 20))}" for _ in range(60)
    ]
    texts += [random_text(rng, rng.randint(1, 9), vocabulary=2) for _ in range(80)]
    texts = dict(enumerate(rng.sample(texts, len(texts))))
    small_limits_conf = {BLOCK_WORDS.name: 1500, FAN_OUT.name: 2, PAGE_SETS.name: 12}
    with configured(spark, LARGE_SCALE_CONF | small_limits_conf):
        groups = collect_sorted(
            group_similar_documents(
                make_documents_df(spark, texts.items()), 0.7, shingle_words=3
            )
        )
    assert groups == sorted(brute_force.jaccard_components(texts, Fraction(7, 10), 3))


def test_handles_edge_case_rows_and_similarity_at_threshold(spark):
    boundary_texts = [
        "a b c d e f g h",
        "A  B\nc d e f g h i",
        "k l m n o p q",
        "k l m n o p q r",
    ]
    texts = dict(
        enumerate(
            [
                *boundary_texts,
                *EDGE_CASE_TEXTS * 2,
                make_long_text(),
                f"{make_long_text()} end",
            ],
            -3,
        )
    )
    rows = [
        *texts.items(),
        (None, "a b c d e f g h"),
        (0, texts[0]),
        (0, "a lesser text"),
    ]
    groups = collect_sorted(
        group_similar_documents(with_clashing_columns(make_documents_df(spark, rows)))
    )
    assert groups == sorted(brute_force.jaccard_components(texts))
    assert groups[:4] == [(-3, 4, -3, 1), (-2, 5, -3, 1), (-1, 3, -1, 0), (0, 4, 0, 0)]


def test_templated_documents_are_grouped_without_pair_explosion(spark):
    """An all-pairs comparison of these documents would produce five billion pairs."""
    template = F.lit(random_text(Random(2), 20))
    id_text = F.col("id").cast("string")
    unique_suffix = F.array_repeat(
        id_text, F.when(F.col("id") < 99_000, 1).otherwise(3)
    )
    docs = spark.range(100_000).select("id", F.concat_ws(" ", template, unique_suffix))
    groups = group_similar_documents(docs.toDF("doc_id", "text"))
    summary = groups.groupBy("n_links").agg(
        F.count("*"), F.count_distinct("component_id")
    )
    assert collect_sorted(summary) == [(99_000, 1000, 1), (99_999, 99_000, 1)]


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    rows = [
        (2, "same text"),
        (1, "SAME text"),
        (1, "SAME text"),
        (3, None),
        (4, None),
        (None, "x"),
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted(deduplicated, "doc_id", "component_id") == [
        (1, "mine"),
        (3, "mine"),
        (4, "mine"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(group_similar_documents(make_documents_df(spark, []))) == []
