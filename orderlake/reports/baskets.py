"""Market basket analysis: product pairs purchased by the same customers.

Generating every pair per customer is too expensive for a reseller who buys most of the catalogue.
Prefix filtering avoids this while keeping the result exact. A pair needs ``n`` shared customers,
so at least one of them is outside the top ``n - 1`` buyers of each product by basket size. Those
top buyers are therefore excluded from candidate generation and only checked during verification.
"""

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from orderlake.operators.frames import union_all
from orderlake.operators.lookup import LookupTable, salted_join
from orderlake.operators.tuning import limit_task_size
from orderlake.sources.scratch import materialize


def products_bought_together(
    orders: DataFrame, min_customers: int = 3, tile_size: int = 128
) -> DataFrame:
    """Return product pairs with at least ``min_customers`` shared customers, and their ``lift``.

    Baskets with more than ``tile_size`` products are treated as large, which only affects
    performance.
    """
    with limit_task_size(orders):
        return _frequent_pairs(orders, min_customers, tile_size)


def _frequent_pairs(orders: DataFrame, min_customers: int, tile_size: int) -> DataFrame:
    purchases = materialize(
        orders.select("customer_id", "product_id").dropna().distinct(), "bought"
    )
    observation = Observation()
    basket_sizes = purchases.groupBy("customer_id").agg(F.count("*").alias("basket"))
    observed_sizes = basket_sizes.observe(observation, F.count("*").alias("customers"))
    large_baskets = LookupTable(
        observed_sizes.filter(F.col("basket") > tile_size), "large-baskets"
    )
    purchases_with_size = large_baskets.attach_to(
        purchases, ["customer_id"], ["product_id"], "left"
    )
    large_purchases = purchases_with_size.filter(F.col("basket").isNotNull())
    products = LookupTable(
        _frequent_products(purchases, large_purchases, min_customers), "products"
    )

    prefix_purchases = products.attach_to(
        purchases_with_size, ["product_id"], ["customer_id"]
    ).filter(~F.array_contains("set_aside", F.col("customer_id")))
    pairs = materialize(_count_pairs(prefix_purchases, tile_size), "pairs")
    for side, other_key in (("a", "product_b"), ("b", "product_a")):
        product_stats = products.rows.toDF(
            f"product_{side}", f"buyers_{side}", f"set_aside_{side}"
        )
        pairs = products.attach_to(
            pairs, [f"product_{side}"], [other_key], using=product_stats
        )

    shared_customers = F.col("shared_customers")
    buyer_count_product = F.col("buyers_a").cast("double") * F.col("buyers_b")
    lift = (
        shared_customers.cast("double")
        * observation.get["customers"]
        / buyer_count_product
    )
    return (
        _add_excluded_buyers(pairs, large_purchases, min_customers)
        .filter(shared_customers >= min_customers)
        .select("product_a", "product_b", shared_customers, lift.alias("lift"))
    )


def _frequent_products(
    purchases: DataFrame, large_purchases: DataFrame, min_customers: int
) -> DataFrame:
    """Return products with at least ``min_customers`` buyers.

    ``set_aside`` lists the top large-basket buyers to exclude from candidate generation.
    """
    by_basket_size = Window.partitionBy("product_id").orderBy(
        F.desc("basket"), "customer_id"
    )
    top_buyers = large_purchases.withColumn(
        "place", F.row_number().over(by_basket_size)
    ).filter(F.col("place") < min_customers)
    dfs = [
        purchases.groupBy("product_id").count(),
        top_buyers.select("product_id", "customer_id"),
    ]
    return (
        union_all(dfs)
        .groupBy("product_id")
        .agg(
            F.sum("count").alias("buyers"),
            F.sort_array(F.collect_list("customer_id")).alias("set_aside"),
        )
        .filter(F.col("buyers") >= min_customers)
    )


def _count_pairs(purchases: DataFrame, tile_size: int) -> DataFrame:
    """Generate candidate product pairs and count the customers for each.

    The remaining products of a large basket are hashed into chunks of about ``tile_size``, with
    one tile per pair of chunks. No single task has to hold the basket or generate all its pairs.
    """
    num_chunks = F.coalesce(F.ceil(F.col("basket") / tile_size), F.lit(1))
    chunk = F.col("own")
    other_chunk = F.col("partner")
    product = F.col("product_id")
    tiles = (
        purchases.withColumn("own", F.pmod(F.xxhash64(product), num_chunks))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_chunks - 1)))
        .groupBy(
            "customer_id", F.least(chunk, other_chunk), F.greatest(chunk, other_chunk)
        )
        .agg(
            F.collect_list(F.when(chunk <= other_chunk, product)).alias("lower"),
            F.collect_list(F.when(chunk > other_chunk, product)).alias("upper"),
            F.bool_or(chunk == other_chunk).alias("is_one_chunk"),
        )
    )
    preceding_products = F.slice("lower", 1, F.col("place"))
    paired_products = F.when(F.col("is_one_chunk"), preceding_products).otherwise(
        F.col("upper")
    )
    return (
        tiles.select("*", F.posexplode("lower").alias("place", "one"))
        .select("one", F.explode(paired_products).alias("other"))
        .groupBy(
            F.least("one", "other").alias("product_a"),
            F.greatest("one", "other").alias("product_b"),
        )
        .agg(F.count("*").alias("proposed"))
    )


def _add_excluded_buyers(
    pairs: DataFrame, large_purchases: DataFrame, min_customers: int
) -> DataFrame:
    """Add the shared customers excluded by prefix filtering back into each pair's count.

    A buyer excluded for both products is known to have bought both. A buyer excluded for only one
    is checked against the other product's buyers. That join is salted to handle skew, since best
    sellers appear in many pairs.
    """
    excluded_a = F.col("set_aside_a")
    excluded_b = F.col("set_aside_b")

    def build_lookup_keys(customers: Column, product: Column) -> Column:
        return F.transform(
            customers,
            lambda c: F.struct(c.alias("customer_id"), product.alias("product_id")),
        )

    pair_cols = ["product_a", "product_b", "buyers_a", "buyers_b"]
    join_keys = ["customer_id", "product_id"]
    prefix_count = F.col("proposed")
    resolved_pairs = pairs.filter(excluded_a == excluded_b).select(
        *pair_cols, (prefix_count + F.array_size(excluded_a)).alias("shared_customers")
    )
    lookup_keys = F.concat(
        build_lookup_keys(F.array_except(excluded_a, excluded_b), F.col("product_b")),
        build_lookup_keys(F.array_except(excluded_b, excluded_a), F.col("product_a")),
    )
    lower_bound = prefix_count + F.array_size(F.array_intersect(excluded_a, excluded_b))
    upper_bound = prefix_count + F.array_size(F.array_union(excluded_a, excluded_b))
    unresolved_pairs = pairs.filter(
        (excluded_a != excluded_b) & (upper_bound >= min_customers)
    )
    lookups = unresolved_pairs.select(
        *pair_cols, lower_bound.alias("certain"), F.inline(lookup_keys)
    )
    salt = F.xxhash64("product_a", "product_b")
    verified_pairs = (
        salted_join(
            materialize(lookups, "questions"), large_purchases, join_keys, salt, "left"
        )
        .groupBy(*pair_cols)
        .agg((F.max("certain") + F.count("basket")).alias("shared_customers"))
    )
    return resolved_pairs.unionByName(materialize(verified_pairs, "checked-pairs"))
