"""Intermediate results stored in the shared checkpoint folder, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from orderlake.sources.filesystem import TemporaryFolder, escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Maps each checkpoint root this application has used to its own scratch folder under that root.
_owned_folders: dict[str, str] = {}

_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder. Only local sessions fall back to the temp folder."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return f"file:{tempfile.gettempdir()}"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path scoped to the active ``scratch_scope``, or else to the application."""
    return f"{_current_scratch_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so they do not accumulate in streaming jobs."""
    folder = TemporaryFolder(spark, _current_scratch_dir(spark))
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once and truncate its lineage by writing it to a scratch Parquet table.

    Unlike a cached or checkpointed DataFrame, the table supports column pruning and predicate
    pushdown for each downstream read, and uses no executor memory.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def materialize_with_metrics(
    df: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute aggregate metrics over all rows in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return materialize(observed_df, label), observation.get


def _current_scratch_dir(spark: SparkSession) -> str:
    root = checkpoint_root(spark)
    if root not in _owned_folders:
        _owned_folders[root] = TemporaryFolder(spark, root).path
    return _scope_folder.get() or _owned_folders[root]
