"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.lookup import LookupTable
from orderlake.operators.tuning import estimated_bytes

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_ROW_GROUP_BYTES = 128 << 20
_SMALLEST_TASK_BYTES = 1 << 20


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each action in the context finishes.

    Later steps read materialized results, so a job only needs disk for its largest shuffle.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def repartition_if_few_files(docs: DataFrame) -> DataFrame:
    """Repartition documents by id if there are too few input files to use the available cores.

    One task reads a whole Parquet row group, so a corpus that fits in one can take minutes to
    process. Larger corpora are returned unchanged. Sorting makes task retries deterministic.
    """
    size = estimated_bytes(docs)
    n_partitions = min(
        size // _SMALLEST_TASK_BYTES, docs.sparkSession.sparkContext.defaultParallelism
    )
    if size > _ROW_GROUP_BYTES or not 0 < len(docs.inputFiles()) < n_partitions:
        return docs
    return docs.repartition(n_partitions, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )


def deduplicate_by_id(df: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null id and keep the maximum row per id, by struct ordering.

    Only ids and rows with duplicate ids are shuffled, so usually no text is shuffled.
    """
    non_null = df.filter(F.col(key).isNotNull())
    id_counts = non_null.groupBy(key).agg(F.count("*").alias("copies"))
    duplicate_ids = LookupTable(
        id_counts.filter("copies > 1").select(key), "repeated-ids", ids=F.count("*")
    )
    if not duplicate_ids.measured["ids"]:
        return non_null
    unique, duplicates = (
        duplicate_ids.attach_to(non_null, [key], ["*"], how) for how in ("anti", "semi")
    )
    deduplicated = duplicates.groupBy(key).agg(F.max(F.struct("*")).alias("row"))
    return unique.unionByName(deduplicated.select("row.*"))


def get_consistent_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return ``doc_id`` and a boolean ``label`` for ids whose non-null labels all agree."""
    label = F.col(column).cast("boolean")
    grouped = labels.filter(F.col("doc_id").isNotNull()).groupBy("doc_id")
    label_bounds = grouped.agg(
        F.min(label).alias("label"), F.max(label).alias("highest")
    )
    return label_bounds.filter(F.col("label") == F.col("highest")).drop("highest")


def deterministic_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample at most ``size`` rows reproducibly by hashing ``key``, which must be unique."""
    return df.orderBy(F.xxhash64(key), key).limit(size)


def storage_order_key(df: DataFrame) -> Column:
    """Return a sort key that is constant within a Parquet split and increases in write order.

    Spark numbers the files of a sorted table in order, but reads the largest first. The key is
    null for rows that are not read directly from such files.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return F.lit(None)
    file_number = F.regexp_substr(
        metadata["file_name"], F.lit(r"(?<=part-)\d+")
    ).try_cast("long")
    return F.array(file_number, metadata["file_block_start"])


def unpack_row(df: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct into columns, then overwrite or append the ``results`` columns.

    Nesting the caller's columns in a struct avoids name collisions with an operator's own columns.
    """
    fields = df.schema["row"].dataType.fieldNames()
    names = [name.lower() if name.lower() in results else name for name in fields]
    columns = {
        name: F.col("row")[field] for name, field in zip(names, fields)
    } | results
    return df.select(*(value.alias(name) for name, value in columns.items()))
