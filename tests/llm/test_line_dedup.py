"""Test boilerplate removal against reference SQL and exact distinct site counts."""

from pyspark.sql import functions as F

from orderlake.llm import queries
from orderlake.llm.line_dedup import remove_boilerplate
from orderlake.llm.queries_sql import TEXTS_WITHOUT_BOILERPLATE
from tests.helpers import assert_matches_sql, sort_rows, collect_sorted, collect_tuples
from tests.llm.corpus import make_documents_df, with_clashing_columns


def test_sample_documents_match_sql(spark, data_dir):
    cleaned = queries.texts_without_boilerplate(spark, data_dir)
    assert_matches_sql(cleaned, data_dir, TEXTS_WITHOUT_BOILERPLATE)


def test_lines_near_threshold_are_counted_exactly_despite_hll_error(spark):
    site_counts = [3, *range(490, 511), 900]
    rows = [
        (n, "\n".join(f"on {k}" for k in site_counts if n < k), None, str(n))
        for n in range(900)
    ]
    docs = make_documents_df(spark, rows)
    lines = docs.select(F.explode(F.split("text", "\n")).alias("line"), "source")
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("source"), 8))
    sketch_errors = lines.groupBy("line").agg(
        ((estimate >= 500) != (F.count("*") >= 500)).alias("errs")
    )
    assert not sketch_errors.filter("errs").isEmpty()
    cleaned = remove_boilerplate(docs, min_sites=500, sketch_bits=8).filter(
        "doc_id = 0"
    )
    assert collect_tuples(cleaned, "text") == [
        ("\n".join(f"on {k}" for k in site_counts if k < 500),)
    ]


def test_removes_only_boilerplate_from_edge_case_rows(spark, at_any_size):
    cases = [
        (1, "menu\nfirst\nmenu", "a", "menu\nfirst\nmenu", 0),
        (2, "own\n\n  menu\r\n \nown", "b", "own\n\n \nown", 1),
        (2, "own\n\n  menu\r\n \nown", "b", "own\n\n \nown", 1),
        (2, "menu\ntwo sites", "b", "two sites", 1),
        (3, "menu", None, "", 1),
        (None, "two sites\nmenu\nMenu", None, "two sites\nMenu", 1),
        (4, "two sites\n", None, "two sites\n", 0),
        (5, None, "c", None, 0),
        (6, "", "d", "", 0),
        (7, "menu\nown\n" * 20_000, "b", "own\n" * 20_000, 20_000),
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, [(n, text, None, site) for n, text, site, *_ in cases])
    )
    cleaned = remove_boilerplate(docs, min_sites=3, keep_first=True)
    assert cleaned.columns == docs.columns
    expected = sort_rows(
        (n, text, removed_count, "mine") for n, _, _, text, removed_count in cases
    )
    assert (
        collect_sorted(cleaned, "doc_id", "text", "n_removed_lines", "removed")
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(remove_boilerplate(make_documents_df(spark, []))) == []
