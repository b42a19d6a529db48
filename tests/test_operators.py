"""Tests that compare each operator with a brute-force implementation on small random inputs."""

import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from playmart.operators.baskets import frequent_itemsets, frequent_pairs
from playmart.operators.graphs import connected_components, page_rank
from playmart.operators.joins import skew_join
from playmart.operators.nearest import top_inner_products
from playmart.operators.ranking import with_row_index
from playmart.operators.sequences import (
    steps,
    with_next,
    with_previous,
    with_running_total,
)
from playmart.operators.similarity import edit_distance_join
from playmart.runtime import literal_rows
from tests.compare import (
    assert_rows_equal,
    edit_distance,
    get_executed_plan,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def sequence(spark):
    rng = random.Random(0)
    rows = {
        (
            rng.choice([1, 1, 1, 2, 3]),
            rng.randint(-60, 60),
            rng.choice(["a", "b", None]),
        )
        for _ in range(250)
    }
    return literal_rows(
        spark, [*rows, (4, 0, None)], key="int", at="bigint", tag="string"
    )


@pytest.mark.parametrize("slice_width", [1, 7, 1_000])
def test_sliced_windows_match_native_window_functions(sequence, slice_width):
    window = Window.partitionBy("key").orderBy("at", "tag")
    for sliced_fn, native_fn in ((with_next, F.lead), (with_previous, F.lag)):
        expected = sequence.withColumn(
            "other", native_fn(F.struct("at", "tag")).over(window)
        )
        assert collect_sorted_rows(
            sliced_fn(sequence, ["key"], ["at", "tag"], slice_width)
        ) == collect_sorted_rows(expected)
    for keys in (["key"], []):
        expected = sequence.withColumn(
            "total", F.sum("at").over(Window.partitionBy(*keys).orderBy("at"))
        )
        assert collect_sorted_rows(
            with_running_total(sequence, keys, "at", F.col("at"), "total", slice_width)
        ) == collect_sorted_rows(expected)


@pytest.mark.parametrize(
    ("slice_width", "small_slice"), [(1, 1_000), (7, 1_000), (1_000, 1_000), (1_000, 3)]
)
def test_steps_deduplicates_rows_regardless_of_slicing(
    sequence, monkeypatch, slice_width, small_slice
):
    monkeypatch.setattr("playmart.operators.sequences.SMALL_SLICE_ROWS", small_slice)
    duplicated_df = sequence.union(sequence.filter("at % 2 = 0")).union(
        sequence.filter("at % 3 = 0")
    )
    next_row = F.lead(F.struct("at", "tag")).over(
        Window.partitionBy("key").orderBy("at", "tag")
    )
    actual = steps(duplicated_df, ["key"], ["at", "tag"], slice_width)
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        sequence.withColumn("next", next_row)
    )


def test_hot_key_with_single_timestamp_is_split_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(400_000).selectExpr("1 AS key", "0 AS at", "id")
    transitions = steps(skewed_df, ["key"], ["at", "id"])
    partition_counts = (
        transitions.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.expr("next.id = id + 1")).alias("n"))
        .collect()
    )
    assert (
        sum(row.n for row in partition_counts) == 399_999
        and max(row.n for row in partition_counts) < 200_000
    )


@pytest.mark.parametrize("n_ranges", [1, 13])
def test_row_index_is_independent_of_partition_count(spark, settings, n_ranges):
    settings(
        {
            "spark.sql.shuffle.partitions": n_ranges,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    unsorted_df = spark.range(5_000, numPartitions=5).select(
        F.lit(0).alias("same"), (F.col("id") * 7 % 5_000).alias("n")
    )
    assert_rows_equal(
        with_row_index(unsorted_df, ["same", "n"], "number"),
        [(n, 0, n) for n in range(5_000)],
    )


def test_skew_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="bigint on one side and int"):
        skew_join(
            spark.range(1), spark.range(1).select(F.col("id").cast("int")), ["id"]
        )


@pytest.mark.parametrize("max_edits", [1, 2])
def test_edit_distance_join_matches_brute_force(spark, max_edits):
    rng = random.Random(0)
    texts = sorted(
        {
            "".join(rng.choices("aaéè\U0001f3b5", k=rng.randint(0, 9)))
            for _ in range(350)
        }
    )
    probes = literal_rows(spark, [(text,) for text in texts], probe="string")
    actual = edit_distance_join(
        probes, probes.toDF("target"), [], "probe", "target", max_edits
    )
    distances = [(a, b, edit_distance(a, b)) for a, b in product(texts, texts)]
    assert_rows_equal(
        actual.distinct(), [pair for pair in distances if pair[2] <= max_edits]
    )


def generate_random_baskets():
    rng = random.Random(0)
    items = "abcdefghijkl"
    return [
        sorted(rng.sample(items, rng.choice([1, 2, 3, 3, 5, 8]))) for _ in range(30)
    ] + [list(items + "x")] * 2


def create_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return literal_rows(spark, rows, basket="int", item="string")


@pytest.mark.parametrize(
    ("min_count", "long_basket"), [(3, 100), (3, 2), (7, 4), (1, 4)]
)
def test_frequent_pairs_are_exact_regardless_of_basket_size_threshold(
    spark, min_count, long_basket
):
    baskets = generate_random_baskets()
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= min_count
    ]
    assert_rows_equal(
        frequent_pairs(
            create_basket_items_df(spark, baskets), ["basket"], min_count, long_basket
        ),
        expected,
    )


def test_frequent_pairs_counts_large_baskets_without_pair_expansion(spark):
    large_baskets = spark.range(400_000).selectExpr(
        "CAST(id % 2 - 2 AS int) AS basket", "CAST(id div 2 AS string) AS item"
    )
    basket_items = large_baskets.union(
        create_basket_items_df(spark, [["1", "2"], ["2", "3"], ["4"]])
    )
    assert_rows_equal(
        frequent_pairs(basket_items, ["basket"], 3),
        [("1", "2", 3, 3, 4), ("2", "3", 3, 4, 3)],
    )


def test_frequent_itemsets_of_every_size_are_found(spark):
    baskets = generate_random_baskets()
    counts = Counter(
        items
        for basket in baskets
        for size in range(2, 14)
        for items in combinations(basket, size)
    )
    expected = [(list(items), count) for items, count in counts.items() if count >= 5]
    assert max(len(items) for items, _ in expected) >= 4
    assert_rows_equal(
        frequent_itemsets(
            create_basket_items_df(spark, baskets), ["basket"], 5, long_basket=6
        ),
        expected,
    )


def test_frequent_itemsets_avoids_suffix_expansion_for_large_baskets(spark):
    large_basket = spark.range(100_000).selectExpr(
        "-1 AS basket", "CAST(id AS string) AS item"
    )
    singleton_baskets = spark.range(200_000).selectExpr(
        "CAST(id + 10 AS int) AS basket", "CAST(id div 2 AS string) AS item"
    )
    basket_items = large_basket.union(singleton_baskets).union(
        create_basket_items_df(spark, [["1", "2", "3"]] * 2)
    )
    expected = [
        (list(items), 3) for size in (2, 3) for items in combinations("123", size)
    ]
    assert_rows_equal(frequent_itemsets(basket_items, ["basket"], 3), expected)


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(0).sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
        (801, 800),
        (800, 801),
    ]
    expected = [
        *((node, 0) for node in range(1, 150)),
        *((node, 500) for node in [*range(501, 600), 999]),
        (801, 800),
    ]
    assert_rows_equal(
        connected_components(literal_rows(spark, edges, a="int", b="int")), expected
    )


@pytest.mark.parametrize(
    "edges",
    [[("", "b", 2), ("", "c", 1), ("b", "", 1), ("d", "c", 5), ("d", "e", 1)], []],
)
def test_page_rank_matches_power_iteration(spark, edges):
    names = ["", "b", "c", "d", "e", "alone"]
    weights = np.zeros((len(names), len(names)))
    for source, target, weight in edges:
        weights[names.index(source), names.index(target)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(len(names), 1 / len(names))
    for _ in range(7):
        scores = 0.15 / len(names) + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    nodes = literal_rows(spark, [(name,) for name in names], node="string")
    actual = page_rank(
        nodes,
        literal_rows(spark, edges, source="string", target="string", weight="bigint"),
        7,
    )
    assert_rows_equal(actual, list(zip(names, scores.tolist())))


@pytest.mark.parametrize("block_size", [2, 16, 1_000])
def test_top_inner_products_are_exact(spark, block_size):
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(20, 4))
    items = rng.normal(size=(90, 4)) * rng.lognormal(size=(90, 1))
    excluded = {
        (query, item)
        for query in range(20)
        for item in range(90)
        if rng.random() < query / 19
    }
    expected = []
    for query, scores in enumerate(queries @ items.T):
        candidates = [
            int(item) for item in np.argsort(-scores) if (query, item) not in excluded
        ]
        expected += [
            (query, item, float(scores[item]), rank)
            for rank, item in enumerate(candidates[:5], 1)
        ]
    actual = top_inner_products(
        literal_rows(
            spark,
            list(enumerate(queries.tolist())),
            query="int",
            vector="array<double>",
        ),
        literal_rows(
            spark, list(enumerate(items.tolist())), item="int", vector="array<double>"
        ),
        literal_rows(spark, list(excluded), query="int", item="int"),
        5,
        block_size,
    )
    assert_rows_equal(actual, expected)


def test_first_block_is_scored_in_parallel_without_cross_join(spark, monkeypatch):
    materialize_calls = []

    def materialize_spy(df, label):
        materialize_calls.append(
            (
                get_executed_plan(df),
                df.select(F.spark_partition_id()).distinct().count(),
            )
        )
        return df

    monkeypatch.setattr("playmart.operators.nearest.materialize", materialize_spy)
    monkeypatch.setattr("playmart.operators.nearest.QUERIES_PER_SHARD", 10)
    vectors = spark.range(100).selectExpr("CAST(id AS int)", "array(1D, 0D) AS vector")
    excluded = literal_rows(spark, [], query="int", item="int")
    actual = top_inner_products(
        vectors.toDF("query", "vector"), vectors.toDF("item", "vector"), excluded, 2
    )
    ((plan, n_partitions),) = materialize_calls
    assert n_partitions > 2 and "NestedLoop" not in plan and "Cartesian" not in plan
    assert collect_sorted_rows(actual.groupBy("item", "place").count()) == [
        (0, 1, 100),
        (1, 2, 100),
    ]
