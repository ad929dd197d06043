"""Exact top-k rankings, maintained incrementally from changed totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.merge import deduplicate_by_key
from orderlake.plans.totals import RunningTotals
from orderlake.reports.rankings import RANKINGS, top_k_per_report, report_entries
from orderlake.sources.batches import BatchStore
from orderlake.sources.scratch import materialize_with_metrics, scratch_scope

RANKING_SCHEMA = "report string, position int, item string, value decimal(38,8)"


class Leaderboard:
    """The top ``k`` entries of each ranking, stored with up to ``reserve`` runners-up.

    The last stored entry is the *cutoff*. An id that is not stored ranks below it until its total
    changes, so the stored and changed entries at or above the cutoff form the exact top of the new
    ranking. A full recompute is needed only when corrections leave fewer than ``k`` such entries.
    """

    def __init__(
        self,
        spark: SparkSession,
        totals: RunningTotals,
        path: str,
        k: int,
        reserve: int = 100,
    ):
        self._totals = totals
        self._k = k
        self._depth = k + reserve
        self._heads = BatchStore(spark, path, RANKING_SCHEMA)

    def catch_up(self, version: int) -> DataFrame:
        """Return the rankings at ``version``. The totals must have just been refreshed to it."""
        stored_versions = self._heads.finished()
        if version not in stored_versions:
            with scratch_scope(self._heads.spark):
                self._heads.add(
                    self._head_since(max(stored_versions, default=None)), version
                )
        return self._heads.read([version]).filter(F.col("position") <= self._k)

    def _head_since(self, version: int | None) -> DataFrame:
        if version is not None:
            changes = self._totals.changed_since(version)
            top_entries = _merge_top_entries(
                self._heads.read([version]), changes, self._depth
            )
            is_kth = F.col("position") == self._k
            top_entries, metrics = materialize_with_metrics(
                top_entries, "head", full=F.count_if(is_kth)
            )
            if metrics["full"] == len(RANKINGS):
                return top_entries
        return top_k_per_report(
            report_entries(self._totals.read(), RANKINGS), self._depth
        )


def _merge_top_entries(
    previous: DataFrame, changed_totals: DataFrame, depth: int
) -> DataFrame:
    """Merge changed totals into the previous top entries, dropping any below the old cutoff."""
    old = previous.drop("position").withColumns(
        {"order_count": F.lit(1), "is_new": F.lit(False)}
    )
    new = report_entries(changed_totals, RANKINGS).withColumn("is_new", F.lit(True))
    entries = deduplicate_by_key(old.unionByName(new), ["report", "item"], ["is_new"])
    cutoffs = deduplicate_by_key(previous, ["report"], ["position"])
    cutoffs = cutoffs.selectExpr("report", "item AS bar_item", "value AS bar_value")
    # Nulls sort first in struct comparisons, so a null total ranks last and a null id wins ties.
    meets_cutoff = F.expr("struct(value, bar_item) >= struct(bar_value, item)")
    top_entries = top_k_per_report(entries.filter("order_count > 0"), depth)
    return top_entries.join(F.broadcast(cutoffs), "report").filter(meets_cutoff)
