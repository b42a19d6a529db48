import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.llm import jobs, search
from tests.compare import assert_rows_equal
from tests.llm.corpus import assert_job_matches_sql


def make_vectors_df(spark, rows, element_type="bigint"):
    return spark.createDataFrame(
        rows, f"vec_id bigint, embedding array<{element_type}>"
    )


def brute_force_top_k(queries, items, k):
    neighbours = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, item)), vec_id)
            for vec_id, item in items
            if vec_id != query_id
        ]
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return neighbours


def make_clustered_vectors(n, seed=0):
    rng = np.random.default_rng(seed)
    return list(
        enumerate(
            (
                10 * np.eye(8)[rng.integers(8, size=n)] + rng.normal(0, 0.3, (n, 8))
            ).tolist()
        )
    )


def test_nearest_embeddings_job_matches_reference_sql(spark, any_corpus):
    assert_job_matches_sql(spark, jobs.nearest_embeddings, any_corpus)


def test_tiled_search_is_exact_with_ties_duplicates_and_ragged_vectors(spark):
    rng = np.random.default_rng(1)
    items = [
        (vec_id, rng.integers(-2, 3, rng.integers(0, 4)).tolist())
        for vec_id in range(120)
    ]
    items += [(200 + i, [1, 1, 1]) for i in range(60)] + items[:9]
    queries = items[:180:4]
    neighbours_df = search.find_nearest_neighbours(
        make_vectors_df(spark, queries * 2 + [(None, [1])]),
        make_vectors_df(
            spark, items + [(None, [9, 9, 9]), (500, None), (501, [9, None])]
        ),
        k=4,
        queries_per_tile=5,
        components_per_tile=150,
    )
    assert_rows_equal(neighbours_df, brute_force_top_k(queries, items, 4))


def test_integer_scores_are_exact_beyond_double_precision(spark):
    items = [(0, [2**30, 1]), (1, [2**30, 0]), (2, [2**30, 1]), (3, [-(2**30), 5])]
    neighbours_df = search.find_nearest_neighbours(
        make_vectors_df(spark, items[:1]), make_vectors_df(spark, items), k=5
    )
    assert_rows_equal(neighbours_df, brute_force_top_k(items[:1], items, 5))


@pytest.mark.parametrize("n_pivots", [1, 8, 30])
def test_pruned_search_matches_brute_force(spark, n_pivots):
    items = [
        (vec_id, [x * (1 + vec_id % 3) for x in vector])
        for vec_id, vector in make_clustered_vectors(400)
    ]
    queries = items[::10] + [(-1, [-1.0] * 8)]
    input_dfs = [make_vectors_df(spark, rows, "double") for rows in (queries, items)]
    neighbours_df = search.find_nearest_neighbours(
        *input_dfs, k=3, n_pivots=n_pivots, queries_per_tile=12
    )
    assert_rows_equal(neighbours_df, brute_force_top_k(queries, items, 3))


def test_clustered_items_replicate_to_at_most_one_group_on_average(spark):
    items = make_vectors_df(spark, make_clustered_vectors(800), "double").toDF(
        "id", "vector"
    )
    queries = items.filter("id % 5 = 0")
    _, cells = search.summarise_cells(
        queries, items, search.choose_pivots(queries, 8, width=8), k=3
    )
    replicas = search.replicate_items(
        items, cells, cells.groups(max_queries=1), n_lanes=2
    )
    assert (
        replicas.select("group").distinct().count() == 8
        and replicas.agg(F.sum(F.size("ids"))).first()[0] <= 800
    )
