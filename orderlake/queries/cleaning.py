"""Queries that clean and audit the extracted rows."""

from pyspark.sql import DataFrame, SparkSession

from orderlake import schema
from orderlake.operators import clean, free_dates
from orderlake.operators.frames import decimals_as_doubles
from orderlake.plans.stages import clean_stage
from orderlake.quality import rows as row_audits
from orderlake.queries import inputs
from orderlake.queries.inputs import OPTIONS, RUN_TIME
from orderlake.schema import ID_COLUMNS, ORDER_COLUMNS, SOURCE_COLUMNS
from orderlake.sources.batches import BatchStore
from orderlake.sources.scratch import scratch_path
from orderlake.sources.warehouse import StagedFiles


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the clean stage on the extracted rows and return the staged orders.

    Rows with a missing id are quarantined. Other invalid values are imputed and counted per file.
    """
    warehouse = inputs.create_scratch_warehouse(spark)
    clean_stage(
        StagedFiles.from_rows(inputs.extracted(spark, data_dir)), warehouse, OPTIONS
    )
    staged = warehouse.cleaned.read_rows()
    return decimals_as_doubles(staged.select(*SOURCE_COLUMNS, *ORDER_COLUMNS))


def clean_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove whitespace from the three id columns and flag rows that have all of them.

    Stray spaces would otherwise split one order, customer or product into several.
    """
    cleaned = clean.clean_ids(inputs.extracted(spark, data_dir))
    return cleaned.select(*SOURCE_COLUMNS, *ID_COLUMNS, "complete")


def clean_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse quantity and price, flagging values that were filled with 0.

    The flags distinguish a zero in the source from one that replaces an unparseable value.
    """
    cleaned = decimals_as_doubles(
        clean.clean_numbers(inputs.extracted(spark, data_dir))
    )
    return cleaned.select(
        *SOURCE_COLUMNS, "quantity", "price", "quantity_filled", "price_filled"
    )


def clean_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse order dates, flagging those that were imputed with the run time.

    An imputed date moves its revenue into the month of the run, so the flag should be monitored.
    """
    cleaned = clean.clean_dates(inputs.extracted(spark, data_dir), RUN_TIME)
    return cleaned.select(*SOURCE_COLUMNS, "order_date", "date_imputed")


def parse_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse free-form order dates, inferring the day/month order per file.

    This handles dates that ``clean_dates`` would impute and European dates that it would misparse.
    """
    return free_dates.parse_free_form_dates(inputs.extracted(spark, data_dir), RUN_TIME)


def rejected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows with a missing id and return the quarantined rows.

    Raw values are preserved so that the rows can be corrected and resubmitted.
    """
    quarantine = BatchStore(spark, scratch_path(spark, "rejected"), schema.REJECTED)
    quarantine.add(clean.rejected_orders(inputs.extracted(spark, data_dir)))
    return quarantine.read()


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable and usable values per file and column.

    This identifies which column of a bad file the sender needs to fix.
    """
    return row_audits.column_quality_profile(
        inputs.extracted(spark, data_dir), RUN_TIME
    )


def imputation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the sales affected by zero-filled numbers or imputed dates, per product.

    This indicates how reliable each product's metrics are.
    """
    impact = row_audits.imputation_impact(inputs.extracted(spark, data_dir), RUN_TIME)
    return decimals_as_doubles(impact)
