"""Spark execution tuning helpers. None of them changes the rows a DataFrame returns."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.settings import SHUFFLE_PARTITIONS, TASK_BYTES

_UNKNOWN_SIZE = 2**63 - 1
_SMALLEST_SPLIT_BYTES = 4 * 1024 * 1024
_SMALLEST_TASK_BYTES = 256 * 1024
_FILE_OPENING_BYTES = 128 * 1024
_LISTING_TASKS_PER_CORE = 4

# Approximate ratio of shuffle size to input file size for a job that explodes rows.
_SHUFFLE_GROWTH = 8
_MAX_TASKS = 100_000

# Spark configs that control task size, with their defaults.
_TASK_SIZES = (
    ("spark.sql.files.maxPartitionBytes", 128 * 1024 * 1024),
    ("spark.sql.adaptive.advisoryPartitionSizeInBytes", 64 * 1024 * 1024),
    ("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1024 * 1024),
)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the planner's size estimate for the input files and local rows, or 0 if unknown."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    size = sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    return size if size < _UNKNOWN_SIZE else 0


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition an expensive-to-process input that is small enough to be read by one task.

    A day's files often fit in one split but take seconds to parse. Larger inputs are unchanged.
    """
    size = estimated_bytes(rows)
    tasks = min(
        size // _SMALLEST_TASK_BYTES, rows.sparkSession.sparkContext.defaultParallelism
    )
    return (
        rows.repartition(tasks) if tasks > 1 and size <= _SMALLEST_SPLIT_BYTES else rows
    )


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter without predicate pushdown, so expensive columns are evaluated only once.

    Spark would push a plain filter below the projections that define those columns, repeating their
    parsing for each reference. It cannot push a filter below the generator it depends on.
    """
    return (
        rows.withColumn("_keep", F.explode(F.array(condition)))
        .filter("_keep")
        .drop("_keep")
    )


def add_codegen_barrier(rows: DataFrame) -> DataFrame:
    """Split whole-stage codegen at this point without changing the rows or their partitioning.

    Spark fuses consecutive projections into one Java method. The JVM does not JIT-compile methods
    over 8,000 bytes, so they run at half speed. Spark does not fuse across a lambda function.
    """
    barrier = F.explode(F.transform(F.array(F.lit(1)), lambda x: x))
    return rows.withColumn("_once", barrier).drop("_once")


def get_conf_bytes(spark: SparkSession, name: str, default: int) -> int:
    """Return the value of a Spark size config, such as ``16m``, in bytes."""
    size = spark.conf.get(name, str(default))
    parser = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return parser.byteStringAsBytes(size.removeprefix("-")) * (
        -1 if size.startswith("-") else 1
    )


@contextmanager
def session_settings(
    spark: SparkSession, overrides: Mapping[str, int]
) -> Iterator[None]:
    """Temporarily override session configs, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def tune_for_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily configure Spark to list and read many small files per task.

    By default Spark starts one listing task per file path and one read task per 32 files.
    """
    listing_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    overrides = {
        "spark.sql.files.openCostInBytes": _FILE_OPENING_BYTES,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_tasks,
    }
    return session_settings(spark, overrides)


def estimate_task_count(source: DataFrame) -> int:
    """Estimate the number of tasks needed to process ``source`` at up to ``TASK_BYTES`` each."""
    shuffle_bytes = _SHUFFLE_GROWTH * estimated_bytes(source)
    return min(shuffle_bytes // TASK_BYTES.get(source.sparkSession) + 1, _MAX_TASKS)


def limit_task_size(source: DataFrame) -> AbstractContextManager[None]:
    """Temporarily cap task size, so a larger ``source`` produces more tasks instead of larger ones.

    Spark sizes a task by its compressed input. Narrow rows that are exploded and then grouped or
    sorted take dozens of times that in memory. Unlike a ``repartition`` by key, this preserves
    map-side aggregation of hot keys. Existing configs that yield smaller tasks are kept.
    """
    spark = source.sparkSession
    limit = TASK_BYTES.get(spark)
    overrides = {
        name: min(get_conf_bytes(spark, name, default), limit)
        for name, default in _TASK_SIZES
    }
    overrides[SHUFFLE_PARTITIONS.name] = max(
        SHUFFLE_PARTITIONS.get(spark), estimate_task_count(source)
    )
    return session_settings(spark, overrides)
