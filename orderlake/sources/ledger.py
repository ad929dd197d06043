"""The task ledger: one completion marker per stage and file, timestamped in UTC.

Files are identified by name only. Overwriting a loaded file does not trigger a reload, but a copy
with a new name is loaded as a new file.
"""

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.periods import timestamp_literal, utc_now


class Stage(Enum):
    """File processing stages. A marker's task name is the stage prefix plus the file name."""

    EXTRACT = "ExtractData_"
    CLEAN = "TransformData_"
    LOAD = "LoadData_"

    @property
    def is_marked(self) -> Column:
        """Whether a ledger row is a completion marker for this stage."""
        return F.col("task_name").startswith(self.value)

    @property
    def file_name(self) -> Column:
        """The file name, parsed from the task name of a marker for this stage."""
        return F.substr("task_name", F.lit(len(self.value) + 1))


def finished_files(
    files_df: DataFrame, ledger_df: DataFrame, stage: Stage
) -> DataFrame:
    """Filter ``files_df`` (one row per file) to files with a completion marker for ``stage``."""
    return files_df.join(marked_files(ledger_df, stage), "file_name", "left_semi")


def unfinished_files(
    files_df: DataFrame, ledger_df: DataFrame, stage: Stage
) -> DataFrame:
    """Filter ``files_df`` to files with no completion marker for ``stage``."""
    return files_df.join(marked_files(ledger_df, stage), "file_name", "left_anti")


def marked_files(ledger_df: DataFrame, stage: Stage) -> DataFrame:
    """Return the ``file_name`` of each completion marker for ``stage``."""
    return ledger_df.filter(stage.is_marked).select(stage.file_name.alias("file_name"))


def new_markers(files_df: DataFrame, *stages: Stage) -> DataFrame:
    """Build a completion marker for each file and stage, stamped with the current UTC time."""
    task_names = F.array(
        *(F.concat(F.lit(stage.value), "file_name") for stage in stages)
    )
    return files_df.select(
        F.explode(task_names).alias("task_name"),
        timestamp_literal(utc_now()).alias("completed_at"),
    )


def markers_by_file(ledger_df: DataFrame) -> DataFrame:
    """Pivot the ledger to one row per file, with ``<stage>_done`` and ``<stage>_at`` columns."""
    file_name = F.coalesce(
        *(F.when(stage.is_marked, stage.file_name) for stage in Stage)
    )
    aggs = []
    for stage in Stage:
        name = stage.name.lower()
        aggs.append(F.bool_or(stage.is_marked).alias(f"{name}_done"))
        aggs.append(
            F.max(F.when(stage.is_marked, F.col("completed_at"))).alias(f"{name}_at")
        )
    return (
        ledger_df.filter(file_name.isNotNull())
        .groupBy(file_name.alias("file_name"))
        .agg(*aggs)
    )
