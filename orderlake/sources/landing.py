"""The landing zone for incoming order files, backed by a folder or by listing and line tables."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import Protocol

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake import schema
from orderlake.operators.frames import union_all
from orderlake.operators.lookup import LookupTable
from orderlake.operators.tuning import tune_for_small_files
from orderlake.sources.batches import empty_frame
from orderlake.sources.filesystem import Folder, escape_glob
from orderlake.sources.scratch import materialize

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_LISTING_SCHEMA = pa.schema({"file_name": pa.string(), "milliseconds": pa.int64()})

# Number of file names processed in Python per chunk.
_LISTING_BATCH_SIZE = 50_000

# Spark's readers skip files with these prefixes, even when given their explicit paths.
_HIDDEN_PREFIXES = ("_", ".")


class Landing(Protocol):
    """Interface for listing order files and reading their lines."""

    @property
    def files(self) -> DataFrame:
        """The ``file_name`` and ``modified_at`` of every order file, including zero-byte files."""

    def lines_of(self, files_df: DataFrame) -> DataFrame:
        """Return ``file_name``, ``line_no`` and ``line`` for at least the given files.

        An unreadable file produces a single row with a null ``line``.
        """


def order_files(listing_df: DataFrame) -> DataFrame:
    """Filter a listing to order files: top-level entries with a lowercase ``.csv`` extension."""
    file_name = F.col("file_name")
    return listing_df.filter(file_name.endswith(".csv") & ~file_name.contains("/"))


@dataclass(frozen=True)
class LandingTables:
    """A landing zone backed by two tables: a file listing and the contents, one row per line."""

    listing: DataFrame
    lines: DataFrame

    @property
    def files(self) -> DataFrame:
        return order_files(self.listing)

    def lines_of(self, files_df: DataFrame) -> DataFrame:
        return LookupTable(files_df.select("file_name"), "wanted-files").narrow(
            self.lines
        )


@dataclass(frozen=True)
class LandingFolder:
    """A folder of CSV files on any file system that Spark can read.

    Producers should write to a name that does not end in ``.csv`` and rename the file once it is
    complete. A file is unreadable if it cannot be opened, or if its name starts with a dot or an
    underscore, since Spark skips hidden files. Unreadable files are reported and remain pending.
    """

    spark: SparkSession
    path: str

    @property
    def files(self) -> DataFrame:
        """The order files, listed directly because Spark's listing is recursive and omits files."""
        chunks = batched(Folder(self.spark, self.path).files(), _LISTING_BATCH_SIZE)
        listing_df = union_all(
            [empty_frame(self.spark, schema.FILES), *map(self._listed, chunks)]
        )
        return order_files(listing_df)

    def lines_of(self, files_df: DataFrame) -> DataFrame:
        """Read the lines of the given files without opening any others."""
        file_names = (
            row.file_name for row in files_df.select("file_name").toLocalIterator()
        )
        chunk_dfs = map(self._lines, batched(file_names, _LISTING_BATCH_SIZE))
        return union_all([empty_frame(self.spark, schema.LINES), *chunk_dfs])

    def watch(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Return a stream with one row per order file Spark detects, in the schema of ``files``."""
        # By default, Spark ignores files modified more than a week before the newest one.
        options = {
            "pathGlobFilter": "*.csv",
            "recursiveFileLookup": "true",
            "maxFileAge": "36500d",
        }
        reader = (
            self.spark.readStream.format("binaryFile")
            .schema(_FILE_SCHEMA)
            .options(**options)
        )
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        file_path = _percent_decode(
            F.parse_url(F.col("_metadata.file_path"), F.lit("PATH"))
        )
        folder_path = Folder(self.spark, self.path).path_from_root().rstrip("/")
        file_stream = reader.load(escape_glob(self.path)).select(
            F.substr(file_path, F.lit(len(folder_path) + 2)).alias("file_name"),
            _modified_at(F.unix_millis("modificationTime")),
        )
        return order_files(file_stream)

    def _listed(self, entries: Sequence[tuple[str, int]]) -> DataFrame:
        df = self.spark.createDataFrame(
            pa.table(list(zip(*entries)), schema=_LISTING_SCHEMA)
        )
        return materialize(
            df.select("file_name", _modified_at(F.col("milliseconds"))), "listing"
        )

    def _lines(self, file_names: Sequence[str]) -> DataFrame:
        """Read files in bulk, emitting a row with a null ``line`` for each unreadable file.

        Files are checked individually only if they returned no lines or the bulk read failed.
        """
        folder = Folder(self.spark, self.path)
        visible = {name for name in file_names if not name.startswith(_HIDDEN_PREFIXES)}
        try:
            lines_df = self._read(visible)
        except (Py4JJavaError, PySparkException):
            readable = set(filter(folder.can_open, visible))
            if readable == visible:
                raise
            lines_df = self._read(readable)
        else:
            non_empty = {
                name for (name,) in lines_df.select("file_name").distinct().collect()
            }
            readable = non_empty.union(filter(folder.can_open, visible - non_empty))
        if unreadable := sorted(set(file_names) - readable):
            unreadable_df = self.spark.createDataFrame(
                pa.table({"file_name": unreadable})
            )
            return union_all([lines_df, unreadable_df])
        return lines_df

    def _read(self, file_names: Iterable[str]) -> DataFrame:
        with tune_for_small_files(self.spark):
            return read_lines(
                self.spark, (f"{self.path}/{name}" for name in sorted(file_names))
            )


def read_lines(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read text files with 1-based line numbers per file, regardless of how the input is split.

    Lines may end in LF, CR or CRLF. They are materialized once with their split offset and a
    monotonically increasing ID, which also isolates later passes from concurrent file rewrites.
    The line number is the position within the split plus the line count of the file's earlier
    splits.

    Read errors are never ignored: Spark retries the task and fails the job if the error persists.
    """
    escaped_paths = [escape_glob(path) for path in paths]
    if not escaped_paths:
        return empty_frame(spark, schema.LINES)
    lines_df = materialize(
        spark.read.text(escaped_paths).select(
            _percent_decode(F.col("_metadata.file_name")).alias("file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("counter"),
            F.col("value").alias("line"),
        ),
        "lines",
    )
    splits_df = lines_df.groupBy("file_name", "split").agg(
        F.max("counter").alias("last"), F.count("*").alias("lines")
    )
    running_total = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets_df = splits_df.select(
        "file_name", "split", (running_total - F.col("last")).alias("shift")
    )
    df = LookupTable(offsets_df, "splits").attach_to(
        lines_df, ["file_name", "split"], ["counter"]
    )
    return df.select(
        "file_name", (F.col("counter") + F.col("shift")).alias("line_no"), "line"
    )


def _modified_at(epoch_millis: Column) -> Column:
    epoch = F.lit("1970").cast("timestamp_ntz")
    return F.timestamp_add("MILLISECOND", epoch_millis, epoch).alias("modified_at")


def _percent_decode(uri_component: Column) -> Column:
    """Percent-decode a URI component. Unlike form decoding, this preserves plus signs."""
    return F.url_decode(F.replace(uri_component, F.lit("+"), F.lit("%2B")))
