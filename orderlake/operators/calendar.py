"""Gap filling for daily or monthly time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_gaps(
    totals: DataFrame,
    period_col: str,
    measures: Sequence[str],
    keys: Sequence[str] = (),
    through: Column | None = None,
) -> DataFrame:
    """Add rows for missing periods, from each series' first period to its last or to ``through``.

    ``totals`` has one row per key and integer period, so the calendar bounds each window partition.
    Each row is exploded up to the next one, which avoids a calendar table and a join. Measures are
    set to 0 in added rows and where they were null; other columns are forward-filled.
    """
    current_period = F.col(period_col)
    next_period = F.lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col))
    last_period = F.coalesce(
        next_period - 1, current_period if through is None else through
    )
    exploded = totals.withColumn("_last", last_period).withColumn(
        "_period", F.explode(F.sequence(period_col, "_last"))
    )
    filled = {
        m: F.coalesce(F.when(current_period == F.col("_period"), F.col(m)), F.lit(0))
        for m in measures
    }
    return exploded.withColumns({**filled, period_col: F.col("_period")}).select(
        *totals.columns
    )
