"""Curriculum data mixing with source weights that vary over the course of training.

A source's *schedule* is a piecewise-linear weight curve with knots evenly spaced from the start of
training to the end. Its integral determines the source's total word budget, and its running
integral is the cumulative demand for those words. A document is scheduled at the time when that
demand reaches the word offset of its midpoint within the source. Its position is the cumulative
demand of all sources at that time.

Planning shuffles only ids and sizes. Sources stay in a table regardless of cardinality, and the
cumulative sums of a large source are computed in slices. Only built-in Spark expressions are used.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.numbers import sum_or_zero
from orderlake.llm.columns import let, split_words
from orderlake.llm.tables import deduplicate_by_id, unpack_row
from orderlake.operators.lookup import LookupTable
from orderlake.operators.ordered import OrderedGroups, CumulativeSum
from orderlake.sources.scratch import materialize, materialize_with_metrics


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    volume: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and when each document (``doc_id``, ``source``, ``text``) is sampled.

    ``schedules`` has ``source`` and ``weights`` columns; all weight arrays must be the same length.
    A budget of ``volume`` times the corpus word count is allocated to sources in proportion to the
    integrals of their weights. Each source is capped at ``max_epochs`` times its word count, and
    any excess is redistributed to the others.

    Returns ``doc_id``, its ``size`` in words, its source's ``source_size`` and ``target``, the
    words ``taken`` from it including repeats, and the ``positions`` (word offsets) at which it is
    sampled. Documents are never split, and the plan is deterministic for a given ``seed``
    regardless of input partitioning.

    Null is treated as a regular source. Missing schedules and null or negative weights count as
    weight 0, and documents with no words are never sampled. Rows with a null id are dropped, and
    the rest are deduplicated by id, keeping the greatest source, then size.
    """
    size = F.size(split_words(F.col("text"))).cast("long").alias("size")
    sizes = materialize(docs.select("doc_id", _source_key(), size), "document-sizes")
    sizes = deduplicate_by_id(sizes, "doc_id").withColumn(
        "lot", F.xxhash64("doc_id", F.lit(seed))
    )
    sources, n_knots = _compute_source_targets(sizes, schedules, volume, max_epochs)
    offsets = _add_sampling_offsets(sizes, sources)
    total_rates = [F.lit(rate) for rate in sources.measured["rates"]]
    source_rates = [F.col("rates")[knot] for knot in range(n_knots)]

    def compute_position(epoch: Column) -> Column:
        offset = F.when(epoch < F.col("epochs"), F.col("before")).otherwise(
            F.col("before_in_last")
        )
        midpoint = epoch * F.col("source_size") + offset + F.col("size") / 2
        return _cumulative_demand(
            _inverse_cumulative_demand(midpoint, source_rates), total_rates
        )

    in_last_epoch = F.col("before_in_last") + F.col("size") / 2 <= F.col("last_words")
    n_samples = F.when(
        F.col("size") > 0, F.col("epochs") + in_last_epoch.cast("int")
    ).otherwise(0)
    epochs = F.slice(F.lit(list(range(max_epochs))), 1, n_samples.cast("int"))
    return offsets.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (n_samples * F.col("size")).alias("taken"),
        F.transform(epochs, compute_position).alias("positions"),
    )


def order_for_training(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per planned sample, range-sorted by ``position``, then id.

    All columns are preserved, except that an existing ``position`` is overwritten. Documents are
    deduplicated by id, keeping the greatest row.
    """
    rows = deduplicate_by_id(docs, "doc_id").select(
        "doc_id", F.struct("*").alias("row")
    )
    positions = LookupTable(
        plan.filter("taken > 0").select("doc_id", "positions"), "draws"
    )
    sampled = positions.attach_to(rows, ["doc_id"], ["doc_id"])
    return unpack_row(sampled, position=F.explode("positions")).orderBy(
        "position", "doc_id"
    )


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules round-robin to the sources, sorted in code-point order with nulls last."""
    names = docs.select(F.col("source").cast("string")).distinct()
    names = materialize(names.withColumn("is_null", F.isnull("source")), "source-names")
    ranked = OrderedGroups(names, None, ["is_null", "source"]).scan(
        names, rank=CumulativeSum(F.lit(1))
    )
    schedule_array = F.lit(
        [[float(weight) for weight in schedule] for schedule in schedules]
    )
    schedule_idx = (F.col("rank") % len(schedules)).cast("int")
    return ranked.select("source", F.get(schedule_array, schedule_idx).alias("weights"))


def _source_key() -> Column:
    """Encode ``source`` as a non-null key that is safe to join and slice on."""
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    ).alias("key")


def _compute_source_targets(
    doc_sizes: DataFrame, schedules: DataFrame, volume: float, max_epochs: int
) -> tuple[LookupTable, int]:
    """Return a lookup of each source's word target and demand ``rates``, and the knot count."""
    clamped = F.transform(
        "weights", lambda weight: F.greatest(weight.cast("double"), F.lit(0.0))
    )
    curves = schedules.groupBy(_source_key()).agg(F.max(clamped).alias("weights"))
    source_sizes = doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources, metrics = materialize_with_metrics(
        source_sizes.join(curves, "key", "left"),
        "sources",
        words=sum_or_zero(F.col("source_size")),
        fewest=F.min(F.array_size("weights")),
        most=F.max(F.array_size("weights")),
    )
    n_knots = 2 if metrics["most"] is None else metrics["most"]
    if n_knots < 2 or metrics["fewest"] != metrics["most"]:
        raise ValueError(
            "All schedules must have the same number of weights, and at least two."
        )
    weights = [
        F.coalesce(F.col("weights")[knot], F.lit(0.0)) for knot in range(n_knots)
    ]
    sources = sources.withColumns(
        {
            "weight": sum(_segment_integrals(weights)),
            "most": F.col("source_size") * float(max_epochs),
        }
    )
    words_per_weight = _words_per_weight(sources, volume * metrics["words"])
    target = F.least(F.col("weight") * words_per_weight, "most")
    epochs = F.coalesce(F.floor(F.try_divide(target, F.col("source_size"))), F.lit(0))
    scale = F.coalesce(F.try_divide(target, F.col("weight")), F.lit(0.0))
    targets = sources.select(
        "key",
        "source_size",
        target.alias("target"),
        epochs.alias("epochs"),
        (target - epochs * F.col("source_size")).alias("last_words"),
        F.array(*(weight * scale for weight in weights)).alias("rates"),
    )
    # Decimal sums are order-independent, which keeps positions deterministic across runs.
    sums = (
        sum_or_zero(F.col("rates")[knot].cast("decimal(28,6)"))
        for knot in range(n_knots)
    )
    return (
        LookupTable(
            targets, "source-targets", rates=F.array(*sums).cast("array<double>")
        ),
        n_knots,
    )


def _words_per_weight(sources: DataFrame, budget: float) -> float:
    """Find the words per unit weight, redistributing the budget until no new source is capped."""
    weighted = sources.filter("weight > 0")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * words_per_weight >= F.col("most")
        n_capped, capped_words, uncapped_weight = weighted.agg(
            F.count_if(is_capped),
            sum_or_zero(F.when(is_capped, F.col("most"))),
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(38,18)"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = (budget - capped_words) / float(uncapped_weight)
        prev_n_capped = n_capped


def _add_sampling_offsets(sizes: DataFrame, sources: LookupTable) -> DataFrame:
    """Add each document's word offset in its source for full epochs and the final partial epoch.

    Both are ordered by the seeded hash ``lot``. Once the next document would exceed the target, the
    final epoch switches to the shortest remaining documents, so it ends close to the target without
    truncating any.
    """
    running_size = CumulativeSum(F.col("size"))
    offsets = OrderedGroups(sizes, "key", ["lot", "doc_id"]).scan(
        sizes, before=running_size
    )
    offsets = sources.attach_to(
        offsets.select(*sizes.columns, "before"), ["key"], ["doc_id"]
    )
    exceeds_target = F.col("before") + F.col("size") > F.col("last_words")
    offsets = offsets.withColumn(
        "delay", F.when(exceeds_target, F.col("size")).otherwise(0)
    )
    offsets = materialize(offsets, "source-queues")
    last_epoch = OrderedGroups(offsets, "key", ["delay", "lot", "doc_id"])
    return last_epoch.scan(offsets, before_in_last=running_size)


def _segment_integrals(rates: list[Column]) -> list[Column]:
    """Integrate a schedule over each segment between adjacent knots."""
    return [(a + b) / (2 * (len(rates) - 1)) for a, b in zip(rates, rates[1:])]


def _cumulative_demand(progress: Column, rates: list[Column]) -> Column:
    """Integrate a schedule from 0 to ``progress``, the fraction of training completed."""
    n_segments = len(rates) - 1

    def integrate(t: Column) -> Column:
        terms = []
        for segment, (a, b) in enumerate(zip(rates, rates[1:])):
            fraction = F.greatest(
                F.least(t * n_segments - segment, F.lit(1.0)), F.lit(0.0)
            )
            terms.append(fraction * (a + (b - a) * fraction / 2))
        return sum(terms) / n_segments

    return let(progress, integrate)


def _inverse_cumulative_demand(demand: Column, rates: list[Column]) -> Column:
    """Invert ``_cumulative_demand`` by solving a quadratic within each segment."""
    n_segments = len(rates) - 1
    bounds = list(accumulate(_segment_integrals(rates), initial=F.lit(0.0)))
    terms = []
    for a, b, start, end in zip(rates, rates[1:], bounds, bounds[1:]):
        residual = (demand - start) * n_segments
        root = (
            2
            * residual
            / (a + F.sqrt(F.greatest(a * a + 2 * (b - a) * residual, F.lit(0.0))))
        )
        terms.append(
            F.when(demand <= start, 0.0).when(demand >= end, 1.0).otherwise(root)
        )
    return sum(terms) / n_segments
