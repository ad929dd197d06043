"""Queries that run each corpus operator on a full table in ``data_dir`` with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.embedding_dedup import group_similar_embeddings
from orderlake.llm.jaccard_join import group_similar_documents
from orderlake.llm.language_id import train_language_identifier
from orderlake.llm.line_dedup import remove_boilerplate
from orderlake.llm.lm_scoring import InterpolatedModel
from orderlake.llm.mixing import assign_schedules_round_robin, plan_curriculum
from orderlake.llm.packing import pack_documents
from orderlake.llm.quality_rules import evaluate_quality, learn_quality_rules
from orderlake.llm.tables import repartition_if_few_files
from orderlake.llm.toxicity import ToxicityTagger, train_from_document_labels

# Source weights at the start, middle and end of training: one decreasing, one increasing and one
# constant schedule. Their average weights over training are 3, 1 and 2.
SCHEDULE_CYCLE = ((4, 3, 2), (0.5, 1, 1.5), (2, 2, 2))
MIX_VOLUME = 1.5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning if needed for an expensive pass over the text."""
    return repartition_if_few_files(read_corpus_table(spark, data_dir, "documents"))


def is_held_out(n_buckets: int) -> Column:
    """Return a predicate that holds out one of ``n_buckets`` hash buckets for evaluation."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_buckets == 0, F.lit(False)
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.8 on five-word shingles."""
    return group_similar_documents(read_corpus_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    identifier = train_language_identifier(docs.filter(~is_held_out(5)))
    predictions = read_texts(spark, data_dir).select(
        "doc_id", is_held_out(5).alias("held_out"), identifier.predict().alias("guess")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at a cosine threshold of 0.9, its group and its keep flag."""
    return group_similar_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each chunk."""
    chunks = pack_documents(read_texts(spark, data_dir))
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and toxic spans."""
    docs = read_texts(spark, data_dir)
    tags = train_default_toxicity_tagger(spark, data_dir).tag().alias("tags")
    return docs.select("doc_id", is_held_out(5).alias("held_out"), tags).select(
        "doc_id",
        "held_out",
        "tags.score",
        (F.col("tags.score") >= 0.5).cast("int").alias("predicted"),
        "tags.spans",
    )


def train_default_toxicity_tagger(spark: SparkSession, data_dir: str) -> ToxicityTagger:
    """Train a toxicity tagger on an 80% split of the labelled documents."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out(5))
    return train_from_document_labels(
        read_corpus_table(spark, data_dir, "documents"), labels
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curriculum's sampling plan for each document, ordered by first position."""
    plan = standard_curriculum(read_corpus_table(spark, data_dir, "documents"))
    return plan.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")


def standard_curriculum(docs: DataFrame) -> DataFrame:
    """Plan a curriculum of 1.5 times the corpus size, with at most two epochs per source."""
    return plan_curriculum(
        docs,
        assign_schedules_round_robin(docs, SCHEDULE_CYCLE),
        MIX_VOLUME,
        max_epochs=2,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document statistics and filter results, using rules learned from 80% of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out(5))
    evaluated = evaluate_quality(
        read_texts(spark, data_dir), learn_quality_rules(docs, labels)
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document log probabilities under a trigram model trained on 90% of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return InterpolatedModel(docs, is_training=~is_held_out(10)).scores()


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines found in five or more sources, except from the first document that has them."""
    cleaned = remove_boilerplate(
        read_corpus_table(spark, data_dir, "documents"), keep_first=True
    )
    return cleaned.select("doc_id", "source", "text", "n_removed_lines")
