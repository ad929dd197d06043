"""A landing zone for uploads that keeps one file per day, named after its ingest date."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.frames import union_all
from orderlake.operators.lookup import LookupTable
from orderlake.operators.merge import deduplicate_by_key
from orderlake.sources.partitions import read_partitions, replace_partitions

# Ordering columns for deduplication: a later upload replaces an earlier one from the same day.
UPLOAD_ORDER = ("uploaded_at", "upload_id")

_SCHEMA = (
    "file_name string, upload_id bigint, uploaded_at timestamp_ntz, "
    "line_no bigint, line string, ingest_date date"
)


def assign_daily_file_names(uploads_df: DataFrame) -> DataFrame:
    """Give each upload an ``ingest_date`` and a dated ``file_name``, ignoring its original name."""
    day = F.col("uploaded_at").cast("date")
    file_name = F.concat(F.lit("sales_data_"), day.cast("string"), F.lit(".csv"))
    return uploads_df.select(
        *UPLOAD_ORDER, day.alias("ingest_date"), file_name.alias("file_name")
    )


@dataclass(frozen=True)
class DailyLanding:
    """Uploads stored as lines and partitioned by day, so each file can be written in parallel.

    Each partition also has one metadata row with no line. It serves as the file's listing entry
    and lets an empty upload overwrite the partition.
    """

    spark: SparkSession
    path: str

    def land(self, uploads_df: DataFrame, lines_df: DataFrame) -> None:
        """Write the latest upload for each day, unless it or a later one is already stored."""
        existing_df = self._entries().withColumn("is_held", F.lit(True))
        candidates_df = union_all([assign_daily_file_names(uploads_df), existing_df])
        latest_df = deduplicate_by_key(
            candidates_df, ["ingest_date"], [*UPLOAD_ORDER, "is_held"]
        )
        new_uploads = LookupTable(
            latest_df.filter(F.col("is_held").isNull()).drop("is_held"), "uploads"
        )
        content_df = new_uploads.attach_to(lines_df, ["upload_id"], ["line_no"])
        replace_partitions(
            union_all([content_df, new_uploads.rows]), self.path, "ingest_date"
        )

    def read(self) -> DataFrame:
        """Return every raw line with its file name, ingest date and upload ID."""
        lines_df = self._stored().filter(F.col("line_no").isNotNull())
        return lines_df.select(
            "file_name", "ingest_date", "upload_id", "line_no", "line"
        )

    @property
    def files(self) -> DataFrame:
        return self._entries().select(
            "file_name", F.col("uploaded_at").alias("modified_at")
        )

    def lines_of(self, files_df: DataFrame) -> DataFrame:
        """Read only the partitions for the given files. There is at most one file per day."""
        requested_df = self._entries().join(files_df, "file_name", "left_semi")
        dates = [
            row.ingest_date for row in requested_df.select("ingest_date").collect()
        ]
        return (
            self.read()
            .filter(F.col("ingest_date").isin(dates))
            .drop("ingest_date", "upload_id")
        )

    def _entries(self) -> DataFrame:
        return self._stored().filter(F.col("line_no").isNull()).drop("line_no", "line")

    def _stored(self) -> DataFrame:
        return read_partitions(self.spark, self.path, _SCHEMA)
