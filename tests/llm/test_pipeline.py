"""Tests for the five corpus pipeline stages, comparing each stage's output with its input."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from orderlake.llm.queries import read_corpus_table
from tests.helpers import make_arrow_table, collect_tuples
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_long_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def tables(spark, data_dir, tmp_path_factory):
    """Return the input rows (sample documents plus edge cases), then each stage's output rows."""
    edge_case_rows = [
        *enumerate([*EDGE_CASE_TEXTS, make_long_text()], -20),
        (-17, "one"),
        (None, "a text without an id"),
    ]
    docs = read_corpus_table(spark, data_dir, "documents").unionByName(
        make_documents_df(spark, edge_case_rows)
    )
    stage_rows = [docs.toArrow().to_pylist()]
    output_dir = tmp_path_factory.mktemp("stages")
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, with_clashing_columns(docs), data_dir).write.parquet(
            str(output_dir / name)
        )
        docs = spark.read.parquet(str(output_dir / name))
        stage_rows.append(pq.read_table(output_dir / name).to_pylist())
    return stage_rows


def texts_by_id(rows):
    return {row["doc_id"]: row["text"] for row in rows}


def test_all_stages_except_last_return_document_columns(tables):
    assert all(
        list(rows[0]) == corpus_pipeline.DOCUMENT_COLUMNS for rows in tables[:-1]
    )


def test_toxicity_filter_drops_toxic_and_keeps_clean_documents(spark, data_dir, tables):
    retained = texts_by_id(tables[1])
    labels = collect_tuples(
        read_corpus_table(spark, data_dir, "labels"), "doc_id", "toxic"
    )
    confusion = Counter((toxic, doc_id in retained) for doc_id, toxic in labels)
    assert (
        confusion[0, False] <= 0.01 * confusion[0, True]
        and confusion[1, True] <= 0.15 * confusion[1, False]
    )
    assert (
        retained.items() <= texts_by_id(tables[0]).items()
        and {*range(-20, -11), None} <= retained.keys()
    )


def test_line_dedup_keeps_most_frequent_line_in_one_document(tables):
    before, after = (
        Counter(line for row in rows for line in set((row["text"] or "").split("\n")))
        for rows in tables[1:3]
    )
    ((line, doc_count),) = before.most_common(1)
    assert doc_count > 50 and after[line] == 1 and after.keys() == before.keys()
    assert all(row["n_chars"] == len(row["text"]) for row in tables[2] if row["text"])


def test_near_dedup_keeps_one_document_per_component(tables):
    texts = {
        doc_id: text
        for doc_id, text in texts_by_id(tables[2]).items()
        if doc_id is not None
    }
    components = {
        component for _, _, component, _ in brute_force.jaccard_components(texts)
    }
    assert (
        sorted(row["doc_id"] for row in tables[3])
        == sorted(components)
        != sorted(texts)
    )


def test_mixing_upsamples_whole_documents_to_target_size(tables):
    before, after = (
        sum(len(brute_force.words(r["text"])) for r in rows) for rows in tables[3:5]
    )
    assert after == pytest.approx(1.5 * before, rel=0.06)
    assert texts_by_id(tables[4]).items() <= texts_by_id(tables[3]).items()
    assert max(Counter(row["doc_id"] for row in tables[4]).values()) == 2


def test_packing_includes_every_sampled_document_in_order(tables):
    sampled_rows = tables[4]
    pieces = sorted(tables[5], key=lambda piece: piece["stretch"])
    first_pieces = [piece for piece in pieces if piece["start"] == 0]
    assert [piece["doc_id"] for piece in first_pieces] == [
        row["doc_id"] for row in sampled_rows
    ]
    assert sum(len(piece["ids"]) for piece in pieces) == 4 * sum(
        p["doc_tokens"] for p in first_pieces
    )
    sequences = {(piece["sequence_id"], *piece["stretch"]) for piece in pieces}
    assert len(sequences) == len({piece["sequence_id"] for piece in pieces})


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    pq.write_table(
        make_arrow_table([], DOCUMENTS_SCHEMA), tmp_path / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table([], "doc_id long, toxic int"), tmp_path / "labels.parquet"
    )
    assert collect_tuples(corpus_pipeline.run(spark, str(tmp_path))) == []
