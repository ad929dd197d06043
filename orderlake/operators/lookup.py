"""Skew-tolerant joins to lookup tables that have one row per join key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from orderlake import settings
from orderlake.functions.numbers import sum_or_zero
from orderlake.sources.scratch import materialize, materialize_with_metrics

# Per-row memory overhead in a broadcast hash table.
_ROW_OVERHEAD_BYTES = 48

_SALTS_PER_PARTITION = 8
_MAX_HOT_KEYS = 100_000
_SAMPLES_PER_SALT = 20


class LookupTable:
    """A materialized lookup table that chooses its join strategy based on its size.

    Up to ``settings.BROADCAST_BYTES``, it is broadcast to avoid shuffling the other side. Larger
    tables use a salted join, which shuffles both sides and spreads hot keys across several tasks.
    Any ``aggregates`` are computed along with the size and stored in ``measured``.
    """

    def __init__(self, df: DataFrame, label: str, **aggregates: Column):
        row_bytes = (
            F.octet_length(F.struct(*df.columns).cast("string")) + _ROW_OVERHEAD_BYTES
        )
        self.rows, self.measured = materialize_with_metrics(
            df, label, bytes=sum_or_zero(row_bytes), **aggregates
        )
        self._is_small = self.measured["bytes"] <= settings.BROADCAST_BYTES.get(
            df.sparkSession
        )

    def attach_to(
        self,
        df: DataFrame,
        on: Sequence[str],
        salt_columns: Sequence[str],
        how: str = "inner",
        using: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``df`` to this table.

        ``salt_columns`` are columns of ``df`` that vary within a join key. ``using`` replaces the
        table with a subset of its rows and columns, so the measured size remains an upper bound.
        """
        lookup_df = self.rows if using is None else using
        if self._is_small:
            return df.join(F.broadcast(lookup_df), list(on), how)
        return salted_join(df, lookup_df, on, F.xxhash64(*salt_columns), how)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prefilter ``df`` with a broadcast semi join; a no-op if this table is too large."""
        if not self._is_small:
            return df
        return df.join(F.broadcast(self.rows), self.rows.columns, "left_semi")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_expr: Column,
    how: str = "inner",
) -> DataFrame:
    """Run a shuffle join, salting hot keys of ``df`` so that none exceeds an average partition.

    A hot key gets several salts per partition's worth of rows, and its ``lookup_df`` row is
    replicated for each salt. ``salt_expr`` selects a row's salt. It must be a deterministic
    function of the row, so that a retried task sends every row to the same partition.
    """
    hot_keys_df = F.broadcast(_find_hot_keys(df, on))
    num_salts = F.coalesce("_salts", F.lit(1))
    left_df = df.join(hot_keys_df, list(on), "left").withColumn(
        "_salt", F.pmod(salt_expr, num_salts)
    )
    right_df = lookup_df.join(hot_keys_df, list(on), "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        left_df.drop("_salts")
        .join(right_df.drop("_salts"), [*on, "_salt"], how)
        .drop("_salt")
    )


def _find_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Detect hot keys by sampling and return each with the number of salts it needs.

    A hot key exceeds one bucket's share of the sample, so there are fewer than ``_MAX_HOT_KEYS``.
    """
    spark = df.sparkSession
    min_rows = settings.MIN_SLICE_ROWS.get(spark)
    min_samples = min(_SAMPLES_PER_SALT, min_rows)
    observation = Observation()
    key_counts_df = (
        df.select(*on)
        .sample(min_samples / min_rows, seed=0)
        .groupBy(*on)
        .agg(F.count("*").alias("_samples"))
        .observe(observation, F.sum("_samples").alias("total"))
    )
    frequent_keys_df = materialize(
        key_counts_df.filter(F.col("_samples") > min_samples), "frequent-keys"
    )
    num_buckets = min(
        _SALTS_PER_PARTITION * settings.SHUFFLE_PARTITIONS.get(spark), _MAX_HOT_KEYS
    )
    samples_per_bucket = max((observation.get["total"] or 0) / num_buckets, min_samples)
    num_salts = F.ceil(F.col("_samples") / samples_per_bucket)
    return frequent_keys_df.filter(num_salts > 1).select(*on, num_salts.alias("_salts"))
