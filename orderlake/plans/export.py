"""Export the five reports as JSON for downstream consumers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.frames import decimals_as_doubles, union_all
from orderlake.reports.bundle import SECTIONS, map_section
from orderlake.reports.rankings import Report
from orderlake.sources.partitions import read_partitions, replace_partitions


def export_reports(bundle: DataFrame, path: str) -> None:
    """Write each report to its ``report=<name>`` partition as one ``{"records": [...]}`` document.

    Each export overwrites the previous one, even for reports with no records.
    """
    entry = F.struct("position", map_section(_record_to_json).alias("record"))
    entries = decimals_as_doubles(bundle).select("section", entry.alias("entry"))
    sections = bundle.sparkSession.range(1).select(
        F.explode(F.lit([*SECTIONS])).alias("section")
    )
    sorted_entries = F.sort_array(F.collect_list("entry"))
    documents = (
        union_all([entries, sections])
        .groupBy(map_section(lambda report: report.name).alias("report"))
        .agg(
            F.transform(sorted_entries, lambda x: F.parse_json(x["record"])).alias(
                "records"
            )
        )
    )
    replace_partitions(documents, path, "report", "json")


def read_exported_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read each exported ``record`` as JSON text, with its ``position``, ``item`` and ``value``."""
    fields = F.from_json("record", "map<string,string>")
    item = F.coalesce(*(fields[report.dimension] for report in SECTIONS.values()))
    total = F.coalesce(*(fields[report.total_column] for report in SECTIONS.values()))
    return (
        read_partitions(spark, path, "records array<string>, report string", "json")
        .select("report", F.posexplode("records").alias("index", "record"))
        .select(
            "report",
            (F.col("index") + 1).alias("position"),
            "record",
            item.alias("item"),
            total.cast("double").alias("value"),
        )
    )


def _record_to_json(report: Report) -> Column:
    fields = F.struct(
        F.col("item").alias(report.dimension), F.col("value").alias(report.total_column)
    )
    return F.to_json(fields, {"ignoreNullFields": "false"})
