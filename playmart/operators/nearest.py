"""Exact top-k maximum inner product search without scoring every query against every item.

Items are split into blocks by decreasing L2 norm, and each query scores the first block up front. An inner product
cannot exceed the product of the two norms, so the query's k-th score there is a threshold for pruning later blocks.
The remaining blocks are grouped into spans, so a query is replicated once per span rather than once per block.
See Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix Product", SIGMOD 2015.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.numbers import truncating_div
from playmart.functions.vectors import l2_norm
from playmart.operators.joins import skew_join
from playmart.operators.ranking import with_row_index, top_k
from playmart.runtime import materialize

ITEMS_PER_BLOCK = 2_048
QUERIES_PER_SHARD = 4_096
BLOCKS_PER_SPAN = 128
MAX_QUERIES_PER_TILE = 131_072

_QUERY_BATCH_SIZE = 1_024
_TILE_KEYS = ("span", "shard")
_RESULT_SCHEMA = "query int, item int, score double"
# Floating-point error can push a score slightly above the product of the two norms.
_TOLERANCE_FACTOR = 1 + 1e-9


def top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    excluded: DataFrame,
    k: int,
    block_size: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Find the top `k` (item, vector) rows for each (query, vector) row, skipping `excluded` (query, item) pairs.

    Ids are integers. Returns (query, item, score, place).
    """
    sc = queries.sparkSession.sparkContext
    items = with_row_index(
        items.withColumn("length", l2_norm("vector")),
        [F.desc("length"), "item"],
        "position",
    )
    items = items.withColumn("block", truncating_div("position", block_size))
    # Span 0 contains only the first block.
    items = items.withColumn(
        "span",
        truncating_div(F.col("block") + BLOCKS_PER_SPAN - 1, BLOCKS_PER_SPAN).cast(
            "int"
        ),
    )
    exclusions = skew_join(excluded, items.select("item", "span"), ["item"])
    exclusions = exclusions.groupBy("query", "span").agg(
        F.collect_list("item").alias("barred")
    )
    n_shards = math.ceil(queries.count() / QUERIES_PER_SHARD) or 1

    # Every query is scored against the first block, which is small enough to broadcast.
    blocks = items.select("span", "block", "item", F.col("vector").alias("item_vector"))
    search_tile = _make_tile_search(k)
    first_block = blocks.where("span = 0")
    first_block_bc = sc.broadcast(first_block.toArrow().to_pandas())
    initial_exclusions = excluded.join(F.broadcast(first_block.select("item")), "item")
    initial_exclusions = initial_exclusions.groupBy("query").agg(
        F.collect_list("item").alias("barred")
    )
    initial_probes = queries.withColumns(
        {"floor": F.lit(-math.inf), "shard": F.pmod(F.xxhash64("query"), n_shards)}
    )
    by_shard = (
        initial_probes.join(initial_exclusions, "query", "left")
        .repartition(n_shards, "shard")
        .groupBy("shard")
    )
    candidates = materialize(
        by_shard.applyInPandas(
            lambda pdf: search_tile(pdf, first_block_bc.value), _RESULT_SCHEMA
        ),
        "first-block",
    )
    kth_scores = candidates.groupBy("query").agg(
        F.when(F.count("*") == k, F.min("score")).alias("floor")
    )

    # Collect one value per remaining span: its maximum item norm.
    max_norms = [
        norm
        for _, norm in sorted(
            items.where("span > 0").groupBy("span").agg(F.max("length")).collect()
        )
    ]
    if max_norms:
        pending = queries.join(kth_scores, "query", "left").fillna({"floor": -math.inf})
        n_spans = F.size(
            F.filter(
                F.lit(max_norms),
                lambda norm: F.col("length") * norm * _TOLERANCE_FACTOR
                > F.col("floor"),
            )
        )
        pending = pending.withColumn("length", l2_norm("vector")).select(
            *pending.columns, n_spans.alias("reach")
        )
        pending = materialize(pending.where("reach > 0"), "open-queries")
        probes = pending.withColumn(
            "span", F.explode(F.sequence(F.lit(1), "reach"))
        ).drop("reach")

        # Replicate each span only as its query count requires, using the largest tiles that keep all cores busy.
        probe_counts = dict(probes.groupBy("span").count().collect())
        probes_per_core = sum(probe_counts.values()) / sc.defaultParallelism
        tile_size = min(max(probes_per_core, QUERIES_PER_SHARD), MAX_QUERIES_PER_TILE)
        tile_counts = [
            math.ceil(probe_counts.get(span, 0) / tile_size)
            for span in range(len(max_norms) + 1)
        ]
        n_tiles = F.get(F.lit(tile_counts), F.col("span"))
        probes = probes.join(exclusions, ["query", "span"], "left")
        probes = probes.withColumn(
            "shard", F.pmod(F.xxhash64("query"), n_tiles).cast("int")
        )
        replicated = blocks.where(n_tiles > 0).withColumn(
            "shard", F.explode(F.sequence(F.lit(0), n_tiles - 1))
        )
        tiles = probes.groupBy(*_TILE_KEYS).cogroup(
            replicated.toDF(*replicated.columns).groupBy(*_TILE_KEYS)
        )
        candidates = candidates.unionByName(
            tiles.applyInPandas(search_tile, _RESULT_SCHEMA)
        )
    return top_k(candidates, ["query"], [F.desc("score"), "item"], k)


def _make_tile_search(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Build a function that searches one span of items for each query's top `k` scores above its `floor` threshold."""

    # Nested so that they are serialized with the task and executors don't need the package installed.
    def iter_top_scores(scores: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the column indices and values of each row's top `k` scores. Ties go to the smallest item id."""
        rows = np.arange(len(scores))
        for _ in range(k):
            top_cols = scores.argmax(axis=1)
            yield top_cols, scores[rows, top_cols]
            scores[rows, top_cols] = -np.inf

    def search_batch(
        queries: pd.DataFrame, item_ids: pd.Index, blocks: list[np.ndarray]
    ) -> pd.DataFrame:
        vectors = np.stack(queries["vector"]).astype(float)
        thresholds = queries["floor"].to_numpy()
        norms = np.linalg.norm(vectors, axis=1) * _TOLERANCE_FACTOR
        excluded = queries["barred"].explode().dropna()
        excluded_rows = excluded.index.to_numpy()
        excluded_cols = item_ids.get_indexer(excluded.to_numpy(item_ids.dtype))
        top_scores = np.full((len(queries), k), -np.inf)
        top_items = np.zeros((len(queries), k), item_ids.dtype)
        active_rows, end = np.arange(len(queries)), 0
        for block in blocks:
            start, end = end, end + len(block)
            upper_bounds = norms[active_rows] * np.linalg.norm(block, axis=1).max()
            active_rows = active_rows[
                (upper_bounds > thresholds[active_rows])
                & (upper_bounds >= top_scores[active_rows, -1])
            ]
            if not len(active_rows):
                break
            scores = vectors[active_rows] @ block.T
            in_block = np.flatnonzero((excluded_cols >= start) & (excluded_cols < end))
            in_block = in_block[np.isin(excluded_rows[in_block], active_rows)]
            scores[
                active_rows.searchsorted(excluded_rows[in_block]),
                excluded_cols[in_block] - start,
            ] = -np.inf
            max_scores = scores.max(axis=1)
            can_improve = (max_scores > thresholds[active_rows]) & (
                max_scores >= top_scores[active_rows, -1]
            )
            update_rows, (cols, values) = active_rows[can_improve], zip(
                *iter_top_scores(scores[can_improve])
            )
            all_scores = np.column_stack([top_scores[update_rows], *values])
            all_items = np.column_stack(
                [
                    top_items[update_rows],
                    item_ids.to_numpy()[start + np.column_stack(cols)],
                ]
            )
            # Break ties by item id, as in the final ranking.
            order = np.lexsort((all_items, -all_scores))[:, :k]
            top_scores[update_rows] = np.take_along_axis(all_scores, order, axis=1)
            top_items[update_rows] = np.take_along_axis(all_items, order, axis=1)
        above_threshold = (top_scores > thresholds[:, None]).nonzero()
        query_ids = queries["query"].to_numpy()[above_threshold[0]]
        return pd.DataFrame(
            {
                "query": query_ids,
                "item": top_items[above_threshold],
                "score": top_scores[above_threshold],
            }
        )

    def search_tile(queries: pd.DataFrame, span: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or span.empty:
            return pd.DataFrame()
        span = span.sort_values(["block", "item"], ignore_index=True)
        item_ids = pd.Index(span["item"])
        vectors = np.stack(span["item_vector"]).astype(float)
        blocks = np.split(vectors, np.flatnonzero(np.diff(span["block"])) + 1)
        batches = (
            queries[start : start + _QUERY_BATCH_SIZE]
            for start in range(0, len(queries), _QUERY_BATCH_SIZE)
        )
        return pd.concat(
            [
                search_batch(batch.reset_index(drop=True), item_ids, blocks)
                for batch in batches
            ]
        )

    return search_tile
