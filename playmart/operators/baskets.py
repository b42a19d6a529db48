"""Exact frequent pair and itemset mining for baskets of any size.

The input has one row per distinct `item` in each basket; `basket_keys` names the columns that identify a basket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import skew_join, union_all
from playmart.operators.ranking import with_row_index, top_k
from playmart.runtime import materialize

# Baskets with more items than this are excluded from pair generation where possible, and otherwise split into tiles.
LARGE_BASKET_THRESHOLD = 128
_MAX_DEFERRED_BASKETS = 8


def frequent_pairs(
    basket_items: DataFrame,
    basket_keys: Sequence[str],
    min_count: int,
    long_basket: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return the pairs in at least `min_count` baskets, as (item_a, item_b, n_both, n_a, n_b) with item_a < item_b.

    Pair generation is quadratic in basket size, so this uses prefix filtering: each item defers fewer than
    `min_count` of its largest baskets. Every frequent pair is still generated from its smallest common basket, and
    the deferred baskets are then checked only for candidate pairs. A single huge basket generates no pairs.
    """
    sizes = (
        basket_items.groupBy(*basket_keys)
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > long_basket)
    )
    large_basket_items = materialize(
        skew_join(basket_items, sizes, basket_keys), "long-baskets"
    )
    deferred = top_k(
        large_basket_items,
        ["item"],
        [F.desc("size"), *basket_keys],
        min(min_count - 1, _MAX_DEFERRED_BASKETS),
    )
    frequent_items = (
        union_all(
            [
                basket_items.select("item"),
                deferred.select("item", F.struct(*basket_keys).alias("aside")),
            ]
        )
        .groupBy("item")
        .agg(
            F.count_if(F.isnull("aside")).alias("n"),
            F.collect_list("aside").alias("aside"),
        )
        .filter(F.col("n") >= min_count)
    )
    frequent_items = materialize(frequent_items, "frequent-items")

    to_pair = skew_join(basket_items, frequent_items, ["item"]).filter(
        ~F.array_contains("aside", F.struct(*basket_keys))
    )
    to_pair = to_pair.select(
        *basket_keys, "item", F.size("aside").alias("n_aside")
    ).join(large_basket_items, [*basket_keys, "item"], "left")
    candidates = _count_cooccurrences(to_pair, basket_keys, long_basket).filter(
        F.expr("n_met + n_aside_a + n_aside_b") >= min_count
    )
    for side in "ab":
        candidates = skew_join(
            candidates,
            frequent_items.toDF(f"item_{side}", f"n_{side}", f"aside_{side}"),
            [f"item_{side}"],
        )
    return _add_deferred_counts(candidates, large_basket_items, basket_keys).filter(
        F.col("n_both") >= min_count
    )


def _count_cooccurrences(
    basket_items: DataFrame, basket_keys: Sequence[str], tile_size: int
) -> DataFrame:
    """Count the baskets in which each item pair co-occurs. The self-join is salted by tile to split large baskets."""
    n_tiles = F.coalesce(F.ceil(F.col("size") / tile_size), F.lit(1))

    def build_join_side(suffix: str, tile: Column) -> DataFrame:
        renamed_cols = [
            F.col(column).alias(f"{column}_{suffix}") for column in ("item", "n_aside")
        ]
        return basket_items.select(*basket_keys, *renamed_cols, tile.alias("tile"))

    item_tile = F.pmod(F.xxhash64("item"), n_tiles)
    all_tiles = F.explode(F.sequence(F.lit(0), n_tiles - 1))
    return (
        build_join_side("a", item_tile)
        .join(build_join_side("b", all_tiles), [*basket_keys, "tile"])
        .filter("item_a < item_b")
        .groupBy("item_a", "item_b", "n_aside_a", "n_aside_b")
        .agg(F.count("*").alias("n_met"))
    )


def _add_deferred_counts(
    candidates: DataFrame, large_basket_items: DataFrame, basket_keys: Sequence[str]
) -> DataFrame:
    """Add to each pair's count the baskets that were deferred by either item and contain both."""
    other_item = F.when(
        F.array_contains("aside_a", F.col("aside")), F.col("item_b")
    ).otherwise(F.col("item_a"))
    pair_cols = ["item_a", "item_b", "n_a", "n_b", "n_met"]
    lookups = candidates.withColumn(
        "aside", F.explode_outer(F.array_union("aside_a", "aside_b"))
    )
    lookups = lookups.select(*pair_cols, "aside.*", other_item.alias("item"))
    return (
        skew_join(lookups, large_basket_items, [*basket_keys, "item"], "left")
        .groupBy(*pair_cols)
        .agg((F.col("n_met") + F.count("size")).alias("n_both"))
        .select("item_a", "item_b", "n_both", "n_a", "n_b")
    )


def frequent_itemsets(
    basket_items: DataFrame,
    basket_keys: Sequence[str],
    min_count: int,
    long_basket: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return all itemsets of two or more items in at least `min_count` baskets, as (sorted `items`, n_baskets).

    Starts from frequent pairs and extends itemsets level by level, using only items that formed a frequent itemset
    with the same prefix. Items per row are bounded by the larger of `long_basket` and an item's frequent pair count.
    """
    item_counts = (
        basket_items.groupBy("item").count().filter(F.col("count") >= min_count)
    )
    # Encode items by ascending frequency, so rare items come first and popular items have few candidate extensions.
    item_codes = with_row_index(item_counts, ["count", "item"], "code").select(
        "item", "code"
    )
    encoded = skew_join(basket_items, item_codes, ["item"]).select(
        *basket_keys, F.col("code").alias("item")
    )
    encoded = materialize(encoded, "coded-baskets")

    pairs = frequent_pairs(encoded, basket_keys, min_count, long_basket)
    level = pairs.select(F.array("item_a"), "item_b", "n_both").toDF(
        "prefix", "last", "count"
    )
    levels = [materialize(level, "itemsets")]
    projections = _initial_projections(encoded, basket_keys, levels[0], long_basket)
    while not (extensions := _extendable_prefixes(levels[-1])).isEmpty():
        pruned = skew_join(projections, extensions, ["prefix"]).withColumn(
            "rest", F.array_intersect("rest", "lasts")
        )
        projections = materialize(_extend_prefixes(pruned), "itemset-occurrences")
        level = (
            projections.select("prefix", F.explode("rest").alias("last"))
            .groupBy("prefix", "last")
            .count()
        )
        levels.append(
            materialize(level.filter(F.col("count") >= min_count), "itemsets")
        )

    exploded = union_all(levels).withColumn(
        "code", F.explode(F.array_append("prefix", F.col("last")))
    )
    return (
        skew_join(exploded, item_codes, ["code"])
        .groupBy("prefix", "last", F.col("count").alias("n_baskets"))
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .select("items", "n_baskets")
    )


def _initial_projections(
    basket_items: DataFrame,
    basket_keys: Sequence[str],
    pairs: DataFrame,
    long_basket: int,
) -> DataFrame:
    """Project each basket on each of its items, as a one-item `prefix` with its candidate extensions in `rest`.

    Large baskets are never collected into a single array. Their items are joined to the frequent `pairs` instead, so
    each basket produces at most one row per frequent pair rather than a number quadratic in its size.
    """
    large_baskets = (
        basket_items.groupBy(*basket_keys)
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > long_basket)
    )
    sorted_items = F.sort_array(F.collect_list("item")).alias("rest")
    small_baskets = (
        skew_join(basket_items, large_baskets, basket_keys, "left_anti")
        .groupBy(*basket_keys)
        .agg(sorted_items)
    )

    large_basket_items = skew_join(
        basket_items, large_baskets, basket_keys, "left_semi"
    )
    extensions = pairs.select("prefix", F.col("last").alias("item"))
    candidates = skew_join(
        large_basket_items.select(*basket_keys, F.array("item").alias("prefix")),
        extensions,
        ["prefix"],
    )
    matched = (
        skew_join(candidates, large_basket_items, [*basket_keys, "item"], "left_semi")
        .groupBy(*basket_keys, "prefix")
        .agg(sorted_items)
    )
    return _extend_prefixes(
        small_baskets.withColumn("prefix", F.array().cast("array<bigint>"))
    ).union(matched.select("prefix", "rest"))


def _extendable_prefixes(level: DataFrame) -> DataFrame:
    """Return the prefixes shared by at least two frequent itemsets. Only these can produce a larger itemset."""
    return (
        level.groupBy("prefix")
        .agg(F.collect_list("last").alias("lasts"))
        .filter(F.size("lasts") > 1)
    )


def _extend_prefixes(projections: DataFrame) -> DataFrame:
    """Emit a row for each non-final item in `rest`, appending it to `prefix` and keeping the later items as `rest`."""
    exploded = projections.select(
        "prefix", "rest", F.posexplode("rest").alias("position", "pick")
    )
    return exploded.filter(F.col("position") + 1 < F.size("rest")).select(
        F.array_append("prefix", F.col("pick")).alias("prefix"),
        F.slice("rest", F.col("position") + 2, F.size("rest")).alias("rest"),
    )
