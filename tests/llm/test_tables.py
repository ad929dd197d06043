"""Tests for repartitioning a corpus before text processing."""

from random import Random

import pytest
from pyspark.sql import functions as F

from orderlake.llm import queries, tables
from orderlake.llm.tables import repartition_if_few_files
from tests.helpers import explain_plan, collect_sorted, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df


@pytest.fixture
def stored(spark, tmp_path):
    """Return a factory for a synthetic corpus (a few MB, with edge cases) in N Parquet files."""

    def make_parquet_corpus(num_files):
        random = Random(0)
        texts = [
            *EDGE_CASE_TEXTS,
            *(random.randbytes(10_000).hex() for _ in range(200)),
        ]
        docs = make_documents_df(
            spark, [*enumerate(texts), (None, "no id"), (3, "one"), (3, "other")]
        )
        docs.repartition(num_files).write.parquet(
            str(tmp_path / "docs"), compression="none"
        )
        return spark.read.parquet(str(tmp_path / "docs"))

    return make_parquet_corpus


def test_single_file_is_repartitioned_without_losing_rows(spark, stored):
    docs = stored(1)
    repartitioned_df = repartition_if_few_files(docs)
    partition_ids = set(collect_tuples(repartitioned_df, F.spark_partition_id()))
    assert len(partition_ids) == min(3, spark.sparkContext.defaultParallelism)
    assert collect_sorted(repartitioned_df) == collect_sorted(docs)


def test_skips_repartition_for_enough_files_or_in_memory_data(spark, stored):
    for docs in (
        stored(4),
        make_documents_df(spark, [(1, "one")]),
        make_documents_df(spark, []),
    ):
        assert repartition_if_few_files(docs) is docs


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_documents, queries.language_model_scores]
)
def test_corpus_wide_counts_do_not_depend_on_partitioning(
    spark, data_dir, monkeypatch, query
):
    expected = collect_sorted(query(spark, data_dir))
    monkeypatch.setattr(tables, "_SMALLEST_TASK_BYTES", 1)
    assert "Exchange" in explain_plan(queries.read_texts(spark, data_dir))
    assert collect_sorted(query(spark, data_dir)) == [
        pytest.approx(row, rel=1e-9) for row in expected
    ]


def test_each_token_is_packed_once_after_repartitioning(spark, data_dir, monkeypatch):
    token_counts = set(
        collect_tuples(
            queries.packed_sequences(spark, data_dir), "doc_id", "doc_tokens"
        )
    )
    monkeypatch.setattr(tables, "_SMALLEST_TASK_BYTES", 1)
    pieces = queries.packed_sequences(spark, data_dir).toPandas()
    assert set(pieces.groupby("doc_id")["length"].sum().items()) == token_counts
    pieces = pieces.sort_values("offset")
    end_offsets = pieces.groupby("sequence_id")["length"].cumsum()
    assert (
        end_offsets == pieces["offset"] + pieces["length"]
    ).all() and end_offsets.max() == 2048
