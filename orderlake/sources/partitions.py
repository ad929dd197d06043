"""Read and overwrite whole partitions of tables partitioned by day, month or report."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.sources.batches import empty_frame
from orderlake.sources.filesystem import Folder, escape_glob


def replace_partitions(
    df: DataFrame, path: str, column: str, format: str = "parquet"
) -> None:
    """Overwrite the partitions present in ``df``, leaving the rest of ``path`` untouched.

    Dynamic partition overwrite only replaces partitions that receive rows, so clearing one
    requires a placeholder row.
    """
    writer = df.write.format(format).partitionBy(column).mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").save(path)


def read_partitions(
    spark: SparkSession, path: str, schema: str, format: str = "parquet"
) -> DataFrame:
    """Read all partitions under ``path``, or return an empty DataFrame if none exist yet."""
    if not Folder(spark, path).find("*=*"):
        return empty_frame(spark, schema)
    return spark.read.format(format).schema(schema).load(escape_glob(path))
