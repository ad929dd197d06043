"""Storage for numbered output batches, each committed atomically."""

import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlake.sources.filesystem import Folder, escape_glob

# Options for comma-delimited CSV with a header that round-trips strings exactly. Multiline CSV is
# not splittable (one task reads each file), so the number of records per file is capped.
LOSSLESS_CSV = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": "1000000",
}

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_MARKER_PATH = re.compile(
    r"(?P<path>.*/(?P<number>\d+)(?:-from(?P<first>\d+))?-\w+)/_SUCCESS"
)


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``. Raises if a column is missing."""
    target_schema = StructType.fromDDL(schema)
    return df.selectExpr(*target_schema.names).to(target_schema)


class ConcurrentWriteError(RuntimeError):
    """Raised when a batch number is written twice, violating the single-writer requirement."""


class Batch(NamedTuple):
    """A committed batch covering batch numbers ``first`` through ``number`` (usually equal)."""

    number: int
    first: int
    path: str


@dataclass(frozen=True)
class BatchStore:
    """A single-writer store of numbered batches under ``path``.

    Each attempt writes to a new subdirectory, which is committed once Spark's ``_SUCCESS`` marker
    exists. Partial writes are never visible, and nothing has to be overwritten or deleted. If a
    batch number is committed twice, all reads fail until the conflict is resolved manually.
    """

    spark: SparkSession
    path: str
    schema: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def finished(self, only: int | None = None) -> dict[int, Batch]:
        """Return committed batches by ascending number, optionally filtered to batch ``only``."""
        batches = {}
        dir_pattern = "*" if only is None else f"{only:010d}-*"
        for marker in self._folder.find(f"{dir_pattern}/_SUCCESS"):
            if match := _MARKER_PATH.fullmatch(marker):
                number = int(match["number"])
                if number in batches:
                    raise ConcurrentWriteError(
                        f"Two jobs wrote batch {number} of {self.path}."
                    )
                batches[number] = Batch(
                    number, int(match["first"] or number), match["path"]
                )
        return dict(sorted(batches.items()))

    def add(
        self,
        df: DataFrame,
        number: int | None = None,
        first: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> int:
        """Write a batch under the given number, or the next one, and return that number.

        ``partition_by`` lists integer partition columns that are not part of the store's schema.
        """
        if number is None:
            number = max(self.finished(), default=0) + 1
        elif self.finished(only=number):
            raise ConcurrentWriteError(
                f"Another job has written batch {number} of {self.path}."
            )
        prefix = (
            f"{number:010d}"
            if first in (None, number)
            else f"{number:010d}-from{first}"
        )
        typed = conform_to_schema(
            df, ", ".join([self.schema, *(f"{c} int" for c in partition_by)])
        )
        writer = typed.write.format(self.format).options(
            **self.options, **_SUCCESS_MARKER_OPTIONS
        )
        writer.partitionBy(*partition_by).save(
            f"{self.path}/{prefix}-{uuid.uuid4().hex[:8]}"
        )
        return self.finished(only=number)[number].number

    def add_once(self, df: DataFrame, number: int) -> None:
        """Write a batch idempotently, skipping it if it is already committed."""
        if not self.finished(only=number):
            self.add(df, number)

    def read(self, numbers: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        committed = self.finished()
        requested = list(committed if numbers is None else numbers)
        if missing := [number for number in requested if number not in committed]:
            raise FileNotFoundError(f"{self.path} has no finished batch {missing[0]}.")
        return self.load(committed[number] for number in requested)

    def read_latest(self) -> DataFrame:
        """Read the latest batch, for outputs where each batch supersedes the previous one."""
        return self.load(list(self.finished().values())[-1:])

    def load(self, batches: Iterable[Batch]) -> DataFrame:
        """Read batches already listed by ``finished``."""
        paths = [escape_glob(batch.path) for batch in batches]
        if not paths:
            return empty_frame(self.spark, self.schema)
        reader = self.spark.read.format(self.format).options(**self.options)
        return reader.schema(self.schema).load(paths)

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the next Parquet batch under ``path`` and read it back."""
    store = BatchStore(df.sparkSession, path, df.schema.toNullable().toDDL())
    return store.read([store.add(df)])
