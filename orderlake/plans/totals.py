"""Sales totals maintained incrementally from changes to the order table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.numbers import revenue
from orderlake.functions.periods import month_number
from orderlake.operators.key_filter import filter_by_keys
from orderlake.operators.merge import deduplicate_by_key
from orderlake.reports.rankings import RANKED_DIMENSIONS, unpivot_dimensions
from orderlake.sources.keyed_table import KeyedTable
from orderlake.sources.scratch import materialize, scratch_scope

# The counts distinguish a zero total from a group with only null values or no remaining orders.
_SUM_COLUMN_TYPES = {
    "order_count": "bigint",
    "quantity": "decimal(28,4)",
    "quantity_count": "bigint",
    "revenue": "decimal(38,8)",
    "revenue_count": "bigint",
}


class RunningTotals:
    """Per-group totals, stored in a table whose version matches the order version it aggregates.

    A refresh retracts the old contributions of orders written since the last refresh, adds their
    new ones, and upserts only the totals that changed. It tracks table versions rather than loads,
    so it is safe to skip, repeat or interrupt. ``keys`` maps grouping columns to their types, and
    ``with_keys`` transforms orders into rows with those columns.
    """

    def __init__(
        self,
        orders: KeyedTable,
        path: str,
        keys: dict[str, str],
        with_keys: Callable[[DataFrame], DataFrame] = lambda orders: orders,
    ):
        self._orders = orders
        self._keys = list(keys)
        self._with_keys = with_keys
        columns = {
            "group_key": "string",
            "version": "bigint",
            **keys,
            **_SUM_COLUMN_TYPES,
        }
        ddl = ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
        self._totals = KeyedTable(orders.spark, path, ddl, "group_key", ["version"])

    def refresh(self) -> int:
        """Sync with the order table and return its version. Only the first call is a full build."""
        self._orders.create()
        version = self._orders.version
        if not self._totals.exists():
            all_orders = self._orders.read().withColumn("sign", F.lit(1))
            self._store(self._add_up(self._contributions(all_orders)), version)
        elif (last_version := self._totals.version) != version:
            with scratch_scope(self._orders.spark):
                self._store(self._changed_totals(last_version, version), version)
        return version

    def read(self) -> DataFrame:
        """Return ``order_count``, ``quantity`` and ``revenue`` per group; empty sums are null."""
        return self._presented(self._totals.read().filter("order_count > 0"))

    def changed_since(self, version: int) -> DataFrame:
        """Like ``read``, but only for groups changed after ``version``, including emptied ones."""
        changes = self._totals.written_since(version).filter(F.col("version") > version)
        return self._presented(deduplicate_by_key(changes, ["group_key"], ["version"]))

    def _presented(self, totals: DataFrame) -> DataFrame:
        sums = (
            F.when(F.col(f"{c}_count") > 0, F.col(c)).alias(c)
            for c in ("quantity", "revenue")
        )
        return totals.select(*self._keys, "order_count", *sums)

    def _changed_totals(self, from_version: int, to_version: int) -> DataFrame:
        contributions = self._contributions(
            self._orders.changes_between(from_version, to_version)
        )
        has_changed = F.coalesce(
            *(F.when(F.col(name) != 0, True) for name in _SUM_COLUMN_TYPES)
        )
        deltas = materialize(
            self._add_up(contributions).filter(has_changed), "total-steps"
        )
        previous_totals = filter_by_keys(
            self._totals.read(near=deltas), deltas, "group_key"
        )
        return self._add_up(deltas.unionByName(previous_totals.drop("version")))

    def _add_up(self, contributions: DataFrame) -> DataFrame:
        """Sum by group, encoding the nullable keys as JSON because a table key cannot be null."""
        totals = contributions.groupBy(*self._keys).agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMN_TYPES)
        )
        return totals.withColumn("group_key", F.to_json(F.struct(*self._keys)))

    def _store(self, totals: DataFrame, version: int) -> None:
        self._totals.upsert(totals.withColumn("version", F.lit(version)), version)

    def _contributions(self, signed_orders: DataFrame) -> DataFrame:
        sign = F.col("sign")
        columns = {"order_count": sign}
        for name, value in (("quantity", F.col("quantity")), ("revenue", revenue())):
            columns[name] = F.when(sign > 0, value).otherwise(-value)
            columns[f"{name}_count"] = F.when(value.isNotNull(), sign)
        return self._with_keys(signed_orders.withColumns(columns)).select(
            *self._keys, *_SUM_COLUMN_TYPES
        )


def totals_by_customer(orders: KeyedTable, path: str) -> RunningTotals:
    """Return running totals grouped by ``customer_id``."""
    return RunningTotals(orders, path, {"customer_id": "string"})


def totals_by_item(orders: KeyedTable, path: str) -> RunningTotals:
    """Return running totals per customer and per product, keyed by ``dimension`` and ``item``."""
    keys = {"dimension": "string", "item": "string"}
    return RunningTotals(
        orders, path, keys, lambda rows: unpivot_dimensions(rows, RANKED_DIMENSIONS)
    )


def totals_by_month(orders: KeyedTable, path: str) -> RunningTotals:
    """Return running totals grouped by ``month`` number, excluding orders with a null date."""

    def with_month(rows: DataFrame) -> DataFrame:
        return rows.filter(F.col("order_date").isNotNull()).withColumn(
            "month", month_number()
        )

    return RunningTotals(orders, path, {"month": "int"}, with_month)
