"""Skew-tolerant running totals and nearest non-null values within ordered groups.

A standard window sends a whole group to one task, and a single file, order or product may account
for a third of all rows. This module range-partitions large groups into slices. The window runs on
each slice independently, and the result is combined with aggregates of the preceding or following
slices, taken from a summary with one row per slice.

Slice boundaries (cuts) come from a small sample, as in a range sort. They only affect load
balancing: results are exact for any boundaries. As plan literals, they are stable across retries.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from orderlake import settings
from orderlake.sources.scratch import materialize

_SLICES_PER_PARTITION = 8
_MAX_SLICES = 20_000
_SAMPLES_PER_SLICE = 20
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class CumulativeSum:
    """The sum over a group's preceding rows (following rows if ``later``); 0 if there are none."""

    value: Column
    later: bool = False
    sum_type: str = "bigint"

    def over(self, value: Column, window: WindowSpec) -> Column:
        """Evaluate the measure over a window of individual rows or slice summaries."""
        return F.sum(value).over(window).cast(self.sum_type)

    def of_slice(self, sort_key: Column) -> Column:
        """Return the aggregate expression that summarizes one slice."""
        return F.sum(self.value)

    def combine(self, within_slice: Column, cross_slice: Column) -> Column:
        """Merge the partial results from a row's own slice and from the other slices."""
        return F.coalesce(
            within_slice + cross_slice, within_slice, cross_slice, F.lit(0)
        )


@dataclass(frozen=True)
class NearestNonNull:
    """The nearest non-null value in a group's preceding rows (following rows if ``later``)."""

    value: Column
    later: bool = False

    def over(self, value: Column, window: WindowSpec) -> Column:
        return F.last(value, ignorenulls=True).over(window)

    def of_slice(self, sort_key: Column) -> Column:
        agg_func = F.min_by if self.later else F.max_by
        return agg_func(self.value, F.when(self.value.isNotNull(), sort_key))

    def combine(self, within_slice: Column, cross_slice: Column) -> Column:
        return F.coalesce(within_slice, cross_slice)


class OrderedGroups:
    """Rows of ``df`` grouped by ``key`` and sorted ascending by ``order``, which must have no ties.

    Without a key, all rows form one group. Only the key and order columns of ``df`` are read, so
    it can be a cheap proxy for the DataFrames later passed to ``scan``.

    If ``order`` is a single integer column, ``group_stats_df`` can supply each group's row count
    (``rows``) and its ``first`` and ``last`` values. Slice boundaries are then derived from these
    statistics without reading ``df``.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str | None,
        order: Sequence[str],
        group_stats_df: DataFrame | None = None,
    ):
        self._keys = [key] if key else []
        self._order = list(order)
        self._position = F.struct(*self._keys, *order)
        sort_keys_df = df.select(*self._keys, *order)
        large_groups = (
            self._sample_cuts(sort_keys_df)
            if group_stats_df is None
            else self._even_cuts(group_stats_df)
        )
        self._is_cut = None
        self._slice_name = f"_slice_{uuid.uuid4().hex[:8]}"
        self._slice = F.lit(0)
        if large_groups:
            self._is_cut = (
                F.col(key).isin([g[key] for g in large_groups]) if key else F.lit(True)
            )
            boundaries = [boundary for group in large_groups for boundary in group.cuts]
            slice_index = _search_sorted(
                self._position, boundaries, ArrayType(sort_keys_df.schema)
            )
            self._slice = F.when(self._is_cut, slice_index).otherwise(0)

    def computed_once(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize an expensive input if any group is split, as ``scan`` then reads it twice."""
        return df if self._is_cut is None else materialize(df, label)

    def scan(
        self, df: DataFrame, **measures: CumulativeSum | NearestNonNull
    ) -> DataFrame:
        """Add one column per measure, plus a slice index column.

        The slice index lets the result be scanned again without another shuffle.
        """
        if self._slice_name not in df.columns:
            df = df.withColumn(self._slice_name, self._slice)
        slice_keys = [*self._keys, self._slice_name]
        windowed_df = df.withColumns(
            {
                name: measure.over(
                    measure.value,
                    _exclusive_window(slice_keys, self._order, measure.later),
                )
                for name, measure in measures.items()
            }
        )
        cross_slice = {name: F.lit(None) for name in measures}
        if self._is_cut is not None:
            # The summary has at most two rows per boundary, so the broadcast size is bounded.
            windowed_df = windowed_df.join(
                F.broadcast(self._other_slices(df, measures)), slice_keys, "left"
            )
            cross_slice = {name: F.col(f"_far_{name}") for name in measures}
        combined = (
            m.combine(F.col(name), cross_slice[name]).alias(name)
            for name, m in measures.items()
        )
        return windowed_df.select(*df.columns, *combined)

    def _other_slices(
        self, df: DataFrame, measures: dict[str, CumulativeSum | NearestNonNull]
    ) -> DataFrame:
        """For each slice of a split group, compute measures over preceding or following slices."""
        slice_columns = [self._slice_name]
        summary_df = (
            df.filter(self._is_cut)
            .groupBy(*self._keys, *slice_columns)
            .agg(
                *(
                    m.of_slice(self._position).alias(name)
                    for name, m in measures.items()
                )
            )
        )
        cross_slice_exprs = (
            m.over(
                F.col(name), _exclusive_window(self._keys, slice_columns, m.later)
            ).alias(f"_far_{name}")
            for name, m in measures.items()
        )
        return summary_df.select(*self._keys, *slice_columns, *cross_slice_exprs)

    def _sample_cuts(self, sort_keys_df: DataFrame) -> list[Row]:
        """Return the groups larger than one slice, each with sampled slice boundaries as JSON."""
        total_rows = sort_keys_df.count()
        slice_rows = _rows_per_slice(sort_keys_df.sparkSession, total_rows)
        if total_rows <= slice_rows:
            return []
        step = min(_SAMPLES_PER_SLICE, slice_rows)
        sample = F.col("sample")
        indices = F.sequence(F.lit(step), F.array_size(sample) - 1, F.lit(step))
        boundaries = F.transform(
            indices, lambda index: F.to_json(sample[index], _JSON_OPTIONS)
        )
        return (
            sort_keys_df.dropna(subset=self._keys)
            .sample(step / slice_rows, seed=0)
            .groupBy(*self._keys)
            .agg(F.sort_array(F.collect_list(self._position)).alias("sample"))
            .filter(F.array_size(sample) > step)
            .select(*self._keys, boundaries.alias("cuts"))
            .collect()
        )

    def _even_cuts(self, group_stats_df: DataFrame) -> list[Row]:
        """Like ``_sample_cuts``, but assume a uniform distribution over each group's range."""
        slice_rows = _rows_per_slice(
            group_stats_df.sparkSession,
            group_stats_df.agg(F.sum("rows")).first()[0] or 0,
        )
        num_slices = F.ceil(F.col("rows") / slice_rows)
        first = F.col("first")

        def compute_boundary(slice_index: Column) -> Column:
            boundary = first + F.floor(
                (F.col("last") - first) / num_slices * slice_index
            )
            return F.to_json(F.struct(*self._keys, boundary.alias(self._order[0])))

        boundaries = F.transform(
            F.sequence(F.lit(1), num_slices - 1), compute_boundary
        ).alias("cuts")
        return (
            group_stats_df.filter(F.col("rows") > slice_rows)
            .select(*self._keys, boundaries)
            .collect()
        )


def _rows_per_slice(spark: SparkSession, total_rows: int) -> int:
    num_slices = min(
        _SLICES_PER_PARTITION * settings.SHUFFLE_PARTITIONS.get(spark), _MAX_SLICES
    )
    return max(total_rows // num_slices, settings.MIN_SLICE_ROWS.get(spark))


def _exclusive_window(
    keys: Sequence[str], order: Sequence[str], later: bool
) -> WindowSpec:
    """Build a window over the preceding rows (following rows if ``later``), nearest row last."""
    direction = F.desc if later else F.asc
    window = Window.partitionBy(*keys).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _search_sorted(
    sort_key: Column, boundaries: list[str], boundaries_type: ArrayType
) -> Column:
    """Count the boundaries at or before ``sort_key`` by binary search in one literal array."""
    sorted_boundaries = F.sort_array(
        F.from_json(F.lit(f"[{','.join(boundaries)}]"), boundaries_type, _JSON_OPTIONS)
    )
    strides = F.lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])

    def advance(index: Column, stride: Column) -> Column:
        can_advance = F.get(sorted_boundaries, index + stride - 1) <= sort_key
        return F.when(can_advance, index + stride).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)
