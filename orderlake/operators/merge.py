"""Deduplicate and upsert rows by key with last-write-wins semantics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.frames import union_all
from orderlake.operators.key_filter import filter_by_keys, split_by_keys
from orderlake.schema import ARRIVAL_COLUMNS, ORDER_COLUMNS, SOURCE_COLUMNS


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Keep the highest-``precedence`` row per key, adding ``aggregates`` over all the key's rows.

    Partial aggregation runs before the shuffle, so even a key with a third of all rows sends only
    one row per task. Nulls have the lowest precedence.
    """
    value_columns = [c for c in df.columns if c not in (*keys, *precedence)]
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*precedence, *value_columns)).alias("_last"), *agg_exprs
    )
    return latest_df.select(
        *(c if c in keys else f"_last.{c}" for c in df.columns), *aggregates
    )


def latest_per_order(updates_df: DataFrame) -> DataFrame:
    """Return each order's latest row by arrival (not order date), with its ``writes`` count."""
    df = updates_df.select(*ORDER_COLUMNS, *SOURCE_COLUMNS, "arrived_at")
    return deduplicate_by_key(df, ["order_id"], ARRIVAL_COLUMNS, writes=F.count("*"))


def merge_rows(
    stored_df: DataFrame,
    changes_df: DataFrame,
    key: str,
    precedence: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Upsert ``changes_df`` into ``stored_df``, keeping the highest-``precedence`` row per key.

    Only ``changes_df`` may contain duplicate keys. Unmatched stored rows bypass the shuffle, which
    a full outer join would not allow. Bloom filter false positives have no conflicting row, so they
    remain unchanged.

    With ``num_partitions``, candidate rows are repartitioned first and sorted only after the
    shuffle, skipping map-side aggregation. Use it only when the changes have no hot keys.
    """
    maybe_matched_df, unmatched_df = split_by_keys(stored_df, changes_df, key)
    candidates_df = union_all([changes_df, maybe_matched_df])
    if num_partitions:
        candidates_df = candidates_df.repartition(num_partitions, key)
    return union_all(
        [deduplicate_by_key(candidates_df, [key], precedence), unmatched_df]
    )


def signed_changes(
    stored_df: DataFrame, changes_df: DataFrame, key: str, precedence: Sequence[str]
) -> DataFrame:
    """Return the before (``sign`` -1) and after (``sign`` 1) images of each key in ``changes_df``.

    Either input may contain duplicate keys, which are resolved by ``precedence``. Summing a measure
    multiplied by ``sign`` gives the change in its total.
    """
    before_df = filter_by_keys(stored_df, changes_df, key).withColumn(
        "is_old", F.lit(True)
    )
    row = F.struct(*precedence, *(c for c in changes_df.columns if c not in precedence))
    return (
        union_all([changes_df, before_df])
        .groupBy(key)
        .agg(F.max(F.when(F.col("is_old"), row)).alias("old"), F.max(row).alias("new"))
        .select(
            F.stack(F.lit(2), F.lit(-1), "old", F.lit(1), "new").alias("sign", "row")
        )
        .filter(F.col("row").isNotNull())
        .select("sign", "row.*")
    )
