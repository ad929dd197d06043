"""Recommend new products to each customer based on their affinity for product families.

Consecutive purchases by a customer form the edges of a product graph, one edge per purchase.
Families are communities in that graph, detected by modularity-maximizing label propagation
(Barber and Clark, 2009). The next purchase is modelled by choosing a family in proportion to the
customer's past purchases, smoothed by a catalogue-wide prior, and then a product in proportion to
its momentum (time-decayed popularity).

The ranking within a family is the same for all customers, so a few candidates per purchase are
enough to cover the top results. Cost scales with the number of purchases rather than with
customers times products. Internally, products are keyed by their zero-based momentum ``rank``.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.numbers import sum_or_zero
from orderlake.functions.periods import day_number, day_number_of, start_of_day
from orderlake.operators.frames import union_all
from orderlake.operators.lookup import LookupTable
from orderlake.operators.ordered import NearestNonNull, OrderedGroups, CumulativeSum
from orderlake.operators.tuning import limit_task_size
from orderlake.sources.scratch import materialize, materialize_with_metrics

# A purchase's contribution to product momentum decays to 1/e after this many days.
_MOMENTUM_DAYS = 90

# Weights are scaled to integers so that their sums do not depend on row order.
_WEIGHT_SCALE = 1_000_000

# The whole catalogue acts as an extra family in which every customer has a purchase pseudo-count.
_CATALOGUE_FAMILY_ID = -1
_PRIOR_PURCHASES = 2

# Smoothing term added to a family's momentum to down-weight products in inactive families.
_PRIOR_MOMENTUM = 10 * _WEIGHT_SCALE


def product_recommendations(
    orders: DataFrame, as_of: date, per_customer: int = 5, passes: int = 4
) -> DataFrame:
    """Return the top products each customer had not bought before ``as_of``, by ``position``.

    ``passes`` is the number of label propagation iterations. A customer gets fewer than
    ``per_customer`` products only if the catalogue is exhausted.
    """
    with limit_task_size(orders):
        return _recommend(orders, as_of, per_customer, passes)


def _recommend(
    orders: DataFrame, as_of: date, per_customer: int, passes: int
) -> DataFrame:
    purchases = materialize(
        orders.dropna(subset=["customer_id", "product_id"])
        .filter(F.col("order_date") < start_of_day(as_of))
        .groupBy("customer_id", "product_id")
        .agg((day_number_of(as_of) - F.max(day_number())).alias("age")),
        "purchases",
    )
    products = LookupTable(_rank_products(purchases), "products")
    ranks = products.rows.select("product_id", "rank")
    ranked_purchases = products.attach_to(
        purchases, ["product_id"], ["customer_id"], using=ranks
    )
    by_customer = OrderedGroups(purchases, "customer_id", ["age", "product_id"])
    families = _detect_product_families(
        by_customer.scan(ranked_purchases, next_rank=NearestNonNull(F.col("rank"))),
        passes,
    )
    family_rankings = LookupTable(
        _rank_within_families(products.rows, families), "shelves"
    )
    score_window = Window.partitionBy("customer_id").orderBy(F.desc("score"), "rank")
    exclusions = ranked_purchases.select("customer_id", "rank")
    top_candidates = (
        union_all(
            [
                _generate_candidates(ranked_purchases, family_rankings, per_customer),
                exclusions,
            ]
        )
        .groupBy("customer_id", "rank")
        .agg(
            F.sum("score").alias("score"),
            F.bool_or(F.isnull("score")).alias("is_owned"),
        )
        .filter(~F.col("is_owned"))
        .withColumn("position", F.row_number().over(score_window))
        .filter(F.col("position") <= per_customer)
    )
    recommendations = products.attach_to(
        materialize(top_candidates, "chosen"), ["rank"], ["customer_id"]
    )
    return recommendations.select("customer_id", "position", "product_id")


def _rank_products(purchases: DataFrame) -> DataFrame:
    """Compute each product's ``momentum`` and its ``rank`` by descending momentum."""
    weight = F.floor(_WEIGHT_SCALE * F.exp(-F.col("age") / _MOMENTUM_DAYS))
    totals = purchases.groupBy("product_id").agg(F.sum(weight).alias("momentum"))
    totals = materialize(totals, "product-momentum")
    ranking = OrderedGroups(totals, None, ["momentum", "product_id"])
    return ranking.scan(totals, rank=CumulativeSum(F.lit(1), later=True)).select(
        *totals.columns, "rank"
    )


def _detect_product_families(sequences: DataFrame, passes: int) -> DataFrame:
    """Assign a ``family`` to each product with at least one edge, using label propagation.

    Each iteration moves a product to the family with the highest modularity gain. The first only
    allows moves to a more popular product's family, to stop pairs of products swapping labels.
    """
    both_directions = F.stack(F.lit(2), "rank", "next_rank", "next_rank", "rank").alias(
        "source", "rank"
    )
    edges = (
        sequences.dropna(subset="next_rank")
        .select(both_directions)
        .groupBy("source", "rank")
        .count()
    )
    edges, metrics = materialize_with_metrics(edges, "links", ends=sum_or_zero("count"))
    degrees = edges.groupBy("rank").agg(F.sum("count").alias("degree"))
    members = degrees.withColumn("family", F.col("rank"))
    family = F.col("family")
    current_family = F.col("own_family")
    for iteration in range(passes):
        volumes = LookupTable(
            members.groupBy("family").agg(F.sum("degree").alias("volume")), "volumes"
        )
        family_lookup = LookupTable(
            volumes.attach_to(members, ["family"], ["rank"]), "families"
        )
        sources = family_lookup.rows.selectExpr(
            "rank AS source", "degree", "family AS own_family"
        )
        candidates = family_lookup.attach_to(
            edges, ["rank"], ["source"], using=family_lookup.rows.drop("degree")
        )
        candidates = candidates.groupBy("source", "family", "volume").agg(
            F.sum("count").alias("links")
        )
        volume_excl_self = F.col("volume") - F.when(
            family == current_family, F.col("degree")
        ).otherwise(0)
        gain = F.col("links") - volume_excl_self / metrics["ends"] * F.col("degree")
        is_eligible = (gain > 0) & (F.lit(iteration > 0) | (family < current_family))
        best_family = F.min(F.when(is_eligible, F.struct(-gain, family)))["family"]
        members = materialize(
            family_lookup.attach_to(candidates, ["source"], ["family"], using=sources)
            .groupBy(F.col("source").alias("rank"), "degree")
            .agg(F.coalesce(best_family, F.min(current_family)).alias("family")),
            "members",
        )
    return members.select("rank", "family")


def _rank_within_families(products: DataFrame, families: DataFrame) -> DataFrame:
    """Compute each product's ``place`` and momentum ``share`` in its family and the catalogue."""
    family_ids = F.explode(
        F.array(F.coalesce("family", "rank"), F.lit(_CATALOGUE_FAMILY_ID))
    ).alias("family")
    entries = products.join(families, "rank", "left").select(
        "rank", "momentum", family_ids
    )
    entries = materialize(entries, "shelf-entries")
    momentum = F.col("momentum")
    ranked = OrderedGroups(entries, "family", ["rank"]).scan(
        entries,
        place=CumulativeSum(F.lit(1)),
        above=CumulativeSum(momentum),
        below=CumulativeSum(momentum, later=True),
    )
    share = momentum / (F.col("above") + momentum + F.col("below") + _PRIOR_MOMENTUM)
    return ranked.select("family", "place", "rank", share.alias("share"))


def _generate_candidates(
    purchases: DataFrame, family_rankings: LookupTable, per_customer: int
) -> DataFrame:
    """Generate candidate products, with a ``score``, from each family a customer has bought from.

    A customer with n products in a family gets its top n + ``per_customer`` as candidates, which is
    enough even if all n are among them. The first purchase emits the top ``per_customer`` + 1
    candidates and each further purchase emits one more.
    """
    families = family_rankings.rows.select("rank", "family")
    family_purchases = family_rankings.attach_to(
        purchases, ["rank"], ["customer_id"], using=families
    )
    group_key = F.concat_ws(" ", F.col("family").cast("string"), "customer_id").alias(
        "taste"
    )
    family_purchases = materialize(
        family_purchases.select("customer_id", "family", "rank", group_key), "owned"
    )
    with_counts = OrderedGroups(family_purchases, "taste", ["rank"]).scan(
        family_purchases,
        earlier=CumulativeSum(F.lit(1)),
        later=CumulativeSum(F.lit(1), later=True),
    )
    preceding_count = F.col("earlier")
    last_position = preceding_count + per_customer
    affinity = F.when(F.col("family") == _CATALOGUE_FAMILY_ID, _PRIOR_PURCHASES)
    candidate_positions = with_counts.select(
        "customer_id",
        "family",
        affinity.otherwise(preceding_count + 1 + F.col("later")).alias("liking"),
        F.explode(
            F.sequence(
                F.when(preceding_count == 0, 0).otherwise(last_position), last_position
            )
        ).alias("place"),
    )
    candidates = family_rankings.attach_to(
        candidate_positions, ["family", "place"], ["customer_id"]
    )
    return candidates.select(
        "customer_id", "rank", (F.col("liking") * F.col("share")).alias("score")
    )
