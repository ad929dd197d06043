"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
Its output is materialized as Parquet and read back as the next stage's ``docs``, so losing an
executor recomputes at most part of one stage. Every stage except the last returns only
``DOCUMENT_COLUMNS``. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.columns import WORD
from orderlake.llm.jaccard_join import drop_near_duplicates
from orderlake.llm.line_dedup import remove_boilerplate
from orderlake.llm.mixing import order_for_training
from orderlake.llm.packing import pack_documents
from orderlake.llm.queries import (
    read_corpus_table,
    standard_curriculum,
    train_default_toxicity_tagger,
)
from orderlake.llm.tables import (
    releasing_shuffles,
    repartition_if_few_files,
    storage_order_key,
)
from orderlake.llm.toxicity import drop_toxic
from orderlake.sources.scratch import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a tagger trained on labelled data. Keep null and empty texts."""
    docs = repartition_if_few_files(docs.select(DOCUMENT_COLUMNS))
    return drop_toxic(docs, train_default_toxicity_tagger(spark, sf_dir))


def remove_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines shared by five or more sources, keeping each in its first document.

    Documents that lose lines have ``n_chars`` recomputed and are dropped if no words remain. All
    other documents, including those with null or empty text, are unchanged.
    """
    cleaned_df = remove_boilerplate(docs.select(DOCUMENT_COLUMNS), keep_first=True)
    is_unchanged = F.col("n_removed_lines") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    filtered_df = cleaned_df.filter(is_unchanged | F.col("text").rlike(WORD))
    return filtered_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, per near-duplicate group. Drop rows with a null ID."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times and return the rows in training order.

    Repeated samples share the same ID. Documents with a null ID or no words are never sampled.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return order_for_training(docs, standard_curriculum(docs)).select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return each segment's token ``ids`` and their checksum.

    Sorting by ``stretch`` and then ``sequence_id`` gives the order of the source mix. Null text is
    treated as empty.
    """
    segments_df = pack_documents(docs, stretch=storage_order_key(docs))
    return segments_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_boilerplate_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed segments."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with releasing_shuffles(spark):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
