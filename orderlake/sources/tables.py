"""The Parquet input tables, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from orderlake import schema

TABLE_SCHEMAS = {
    "landing_files": schema.FILES,
    "landing_lines": schema.LINES,
    "task_ledger": schema.LEDGER,
    "uploads": schema.UPLOADS,
    "upload_lines": schema.UPLOAD_LINES,
    "extracted_orders": schema.EXTRACTED,
    "free_form_orders": schema.EXTRACTED,
    "order_updates": schema.UPDATES,
    "order_facts": schema.ORDERS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
