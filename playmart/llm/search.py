"""Exact top-k inner product search as a join over Voronoi cells.

Queries and items are assigned to the cell of the nearest pivot by angle. Each cell is summarised by its top items,
the angular radius of its queries and a lower bound on their k-th scores. Items that cannot reach that bound are
pruned for the cell. Neighbouring cells are grouped, an item is replicated once to each group it is a candidate for,
and each cell is then searched independently. This follows Lu, Shen, Chen and Ooi, "Efficient Processing of k
Nearest Neighbor Joins using MapReduce", VLDB 2012, using angular distance.

Unclustered vectors allow no pruning; the search then compares all queries with all items, in tiles of bounded size.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from playmart.llm.arrays import (
    as_structs,
    chunk_slices,
    list_sizes,
    parent_indices,
    ranges,
)
from playmart.llm.texts import batched_udf, share
from playmart.operators.ranking import top_k
from playmart.runtime import materialize

MAX_PIVOTS = 1_024
QUERIES_PER_TILE = 32_768
COMPONENTS_PER_TILE = 1 << 22

_TILE_KEYS = ("group", "part", "lane")
_SAMPLES_PER_PIVOT = 16
_SCORES_PER_MATMUL = 1 << 21
_ITEMS_PER_BUNDLE = 2_048
# Relaxes every pruning bound by far more than any floating-point rounding error.
_TOLERANCE = 1e-6


def find_nearest_neighbours(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    n_pivots: int | None = None,
    queries_per_tile: int = QUERIES_PER_TILE,
    components_per_tile: int = COMPONENTS_PER_TILE,
) -> DataFrame:
    """Return the top `k` items by inner product for each query, as (query_id, rank, vec_id, score).

    Both inputs are (vec_id, embedding) rows; other columns are ignored. Items with the query's own id are excluded,
    and ties are broken by the smaller id. Integer vectors give exact integer scores, which saturate at 64 bits.

    Rows are dropped if their id or vector is null, or a component is null or not finite. Short vectors are
    zero-padded. Duplicate items are all candidates; queries are deduplicated by id and vector.
    """
    component_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, items)
    ]
    number_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in component_types)
        else "double"
    )
    queries, items = materialize(
        _filter_valid_vectors(queries, number_type).distinct(), "queries"
    ), _filter_valid_vectors(items, number_type)
    (n_queries, query_width), (n_items, item_width) = (
        df.agg(F.count("*"), F.max(F.size("vector"))).first() for df in (queries, items)
    )
    if not n_queries or not n_items:
        return items.sparkSession.createDataFrame(
            [], f"query_id bigint, rank int, vec_id bigint, score {number_type}"
        )

    width = max(1, query_width, item_width)
    pivots = choose_pivots(
        queries, n_pivots or min(MAX_PIVOTS, max(4, math.isqrt(n_queries) // 2)), width
    )
    assigned_queries, cells = summarise_cells(queries, items, pivots, k)

    # Salt the queries of large groups (`part`) and hash-bucket all items (`lane`) so that each tile fits in one task.
    groups = cells.groups(queries_per_tile)
    n_parts = F.lit(
        np.ceil(np.bincount(groups, cells.n_queries) / queries_per_tile)
        .astype(int)
        .tolist()
    )
    n_parts = n_parts[F.col("group")]
    spark = items.sparkSession
    n_lanes = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_items * width / components_per_tile),
    )
    tiled_queries = (
        assigned_queries.withColumn("group", F.lit(groups.tolist())[F.col("cell")])
        .withColumn("part", F.pmod(F.hash("query"), n_parts))
        .withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(n_lanes - 1))))
    )
    tiled_items = replicate_items(items, cells, groups, n_lanes).withColumn(
        "part", F.explode(F.sequence(F.lit(0), n_parts - 1))
    )
    tiles = tiled_queries.groupBy(*_TILE_KEYS).cogroup(tiled_items.groupBy(*_TILE_KEYS))
    broadcast_cells = share(spark, cells)
    candidates = tiles.applyInArrow(
        lambda query_table, bundles: _search_tile(
            query_table, bundles, broadcast_cells.value, k
        ),
        f"query bigint, query_id bigint, vec_id bigint, score {number_type}",
    )
    neighbours = top_k(candidates, ["query"], [F.desc("score"), "vec_id"], k)
    return neighbours.select(
        "query_id", F.col("place").alias("rank"), "vec_id", "score"
    )


@dataclass(frozen=True)
class CellStats:
    """Per-cell query count, maximum angle from the pivot, and lower bound on the k-th score of normalised queries."""

    pivots: np.ndarray
    n_queries: np.ndarray
    radius: np.ndarray
    floor: np.ndarray

    def needing(
        self, vectors: np.ndarray, cells: Iterable[int]
    ) -> Iterator[np.ndarray]:
        """Yield a mask per cell of the items that could be in the top k for one of its queries."""
        norms = _lengths(vectors)
        unit_vectors = _normalise_vectors(vectors)
        for cell in cells:
            angles = np.arccos((unit_vectors @ self.pivots[cell]).clip(-1, 1))
            min_angle = np.maximum(angles - self.radius[cell] - _TOLERANCE, 0)
            yield norms * (np.cos(min_angle) + _TOLERANCE) >= self.floor[cell]

    def groups(self, max_queries: int) -> np.ndarray:
        """Assign group ids by greedily merging the largest remaining cell with its neighbours, up to `max_queries`."""
        groups = np.full(len(self.pivots), -1)
        while len(unassigned := np.flatnonzero(groups < 0)):
            seed = unassigned[self.n_queries[unassigned].argmax()]
            nearest = unassigned[
                np.lexsort(
                    (-self.pivots[unassigned] @ self.pivots[seed], unassigned != seed)
                )
            ]
            n_within_limit = np.count_nonzero(
                self.n_queries[nearest].cumsum() <= max_queries
            )
            groups[nearest[: max(1, n_within_limit)]] = groups.max() + 1
        return groups


def choose_pivots(queries: DataFrame, n_pivots: int, width: int) -> np.ndarray:
    """Return normalised cluster centres of a small sample of (id, vector) rows. Pivots affect only search cost."""
    sample = (
        queries.orderBy(F.xxhash64("id", "vector"))
        .limit(n_pivots * _SAMPLES_PER_PIVOT)
        .toArrow()
    )
    points = _normalise_vectors(_to_matrix(sample["vector"].combine_chunks(), width))
    seed_indices = []
    max_similarity = np.full(len(points), -np.inf)
    for _ in range(min(n_pivots, len(points))):
        seed_indices.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, points @ points[seed_indices[-1]])
        max_similarity[seed_indices[-1]] = np.inf
    pivots = points[seed_indices]
    for _ in range(3):
        np.add.at(pivots, (points @ pivots.T).argmax(1), points)
        pivots = _normalise_vectors(pivots)
    return pivots


def summarise_cells(
    queries: DataFrame, items: DataFrame, pivots: np.ndarray, k: int
) -> tuple[DataFrame, CellStats]:
    """Materialise the queries with their `cell` and a unique `query` key, and compute per-cell statistics.

    The top k + 1 items of each cell, by projection onto its pivot, form a reference set: a query's k-th score within
    that set is a lower bound on its true k-th score.
    """
    spark, width = items.sparkSession, pivots.shape[1]
    broadcast_pivots = share(spark, pivots)

    def assign_item_cells(vectors: pa.Array) -> pa.Array:
        projections = _to_matrix(vectors, width) @ broadcast_pivots.value.T
        return as_structs(cell=projections.argmax(1), reach=projections.max(1))

    assigned_items = items.withColumn(
        "at", batched_udf(assign_item_cells, "cell bigint, reach double")("vector")
    )
    top_items = top_k(
        assigned_items.select("id", "vector", "at.*"),
        ["cell"],
        [F.desc("reach"), "id"],
        k + 1,
    ).toArrow()
    broadcast_refs = share(
        spark,
        (
            top_items["id"].to_numpy(),
            _to_matrix(top_items["vector"].combine_chunks(), width),
        ),
    )

    def assign_query_cells(vectors: pa.Array, ids: pa.Array) -> pa.Array:
        vectors, (ref_ids, ref_vectors) = (
            _to_matrix(vectors, width),
            broadcast_refs.value,
        )
        angles = np.arccos(
            (_normalise_vectors(vectors) @ broadcast_pivots.value.T).clip(-1, 1)
        )
        scores = _normalise_vectors(vectors) @ ref_vectors.T - _TOLERANCE * _lengths(
            ref_vectors
        )
        scores[ids.to_numpy()[:, None] == ref_ids] = -np.inf
        lower_bound = (
            np.partition(scores, -k)[:, -k]
            if len(ref_vectors) >= k
            else np.full(len(ids), -np.inf)
        )
        return as_structs(
            cell=angles.argmin(1).astype(np.int32),
            angle=angles.min(1),
            floor=lower_bound,
        )

    assignment = batched_udf(
        assign_query_cells, "cell int, angle double, floor double"
    )("vector", "id").alias("at")
    assigned_queries = queries.select("id", "vector", assignment).select(
        "id", "vector", "at.*"
    )
    assigned_queries = materialize(
        assigned_queries.withColumn("query", F.monotonically_increasing_id()),
        "placed-queries",
    )
    cells = CellStats(
        pivots,
        np.zeros(len(pivots), int),
        np.zeros(len(pivots)),
        np.full(len(pivots), np.inf),
    )
    for cell, *summary in (
        assigned_queries.groupBy("cell")
        .agg(F.count("*"), F.max("angle"), F.min("floor"))
        .collect()
    ):
        cells.n_queries[cell], cells.radius[cell], cells.floor[cell] = summary
    return assigned_queries.drop("angle", "floor"), cells


def replicate_items(
    items: DataFrame, cells: CellStats, groups: np.ndarray, n_lanes: int
) -> DataFrame:
    """Return each group's candidate items as (group, lane, ids, vectors) bundles, with vectors downcast losslessly.

    An item's hash bucket (`lane`) doesn't depend on row order, so it is stable across task retries.
    """
    broadcast_cells = share(items.sparkSession, cells)

    def bundle_chunk(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids = chunk["id"].to_numpy()
        vectors = _to_matrix(chunk["vector"], broadcast_cells.value.pivots.shape[1])
        cell_masks = np.array(
            list(broadcast_cells.value.needing(vectors, range(len(groups))))
        )
        vectors = _downcast_lossless(vectors)
        for group in np.unique(groups[cell_masks.any(1)]).astype(np.int32):
            is_candidate = cell_masks[groups == group].any(0)
            buffer = io.BytesIO()
            np.save(buffer, vectors[is_candidate])
            columns = [
                [group],
                chunk["lane"][:1],
                [ids[is_candidate]],
                [buffer.getvalue()],
            ]
            yield pa.record_batch(columns, ["group", "lane", "ids", "vectors"])

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lane_starts = np.flatnonzero(np.diff(batch["lane"].to_numpy())) + 1
            boundaries = sorted(
                {
                    *range(0, len(batch), _ITEMS_PER_BUNDLE),
                    *lane_starts.tolist(),
                    len(batch),
                }
            )
            for start, end in zip(boundaries, boundaries[1:]):
                yield from bundle_chunk(batch[start:end])

    bucketed_items = items.withColumn(
        "lane", F.pmod(F.hash("id", F.spark_partition_id()), F.lit(n_lanes))
    )
    bucketed_items = bucketed_items.repartition("lane").sortWithinPartitions("lane")
    return bucketed_items.mapInArrow(
        bundle_partition, "group int, lane int, ids array<bigint>, vectors binary"
    )


def _search_tile(
    queries: pa.Table, bundles: pa.Table, cells: CellStats, k: int
) -> pa.Table:
    """Return the top `k` items within a tile for each query, scoring only the candidates for its cell."""
    query_vectors = _to_matrix(
        queries["vector"].combine_chunks(), cells.pivots.shape[1]
    )
    query_keys, query_ids, query_cells = (
        queries[name].to_numpy() for name in ("query", "id", "cell")
    )
    ids = bundles["ids"].combine_chunks().flatten().to_numpy()
    results = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0, query_vectors.dtype))]
    if len(ids):
        vectors = np.concatenate(
            [np.load(io.BytesIO(payload)) for payload in bundles["vectors"].to_pylist()]
        )
        vectors = vectors[ids.argsort()]
        ids = np.sort(ids)
        tile_cells = np.unique(query_cells)
        for cell, is_candidate in zip(tile_cells, cells.needing(vectors, tile_cells)):
            rows, columns = np.flatnonzero(query_cells == cell), np.flatnonzero(
                is_candidate
            )
            top_matches = _top_k_inner_products(
                query_vectors[rows], query_ids[rows], vectors[columns], ids[columns], k
            )
            results += [
                (rows[row], columns[column], score)
                for row, column, score in top_matches
            ]
    row, column, score = map(np.concatenate, zip(*results))
    return pa.table(
        {
            "query": query_keys[row],
            "query_id": query_ids[row],
            "vec_id": ids[column],
            "score": score,
        }
    )


def _top_k_inner_products(
    queries: np.ndarray,
    query_ids: np.ndarray,
    items: np.ndarray,
    item_ids: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (query index, item index, score) arrays for each query's top `k` products, breaking ties by item order.

    Integers are multiplied as doubles when that is exact, and with arbitrary precision otherwise.
    """
    fits_double = (
        queries.dtype.kind == "f"
        or _lengths(queries).max() * _lengths(items).max(initial=0) < 2**52
    )
    exact_type, limit = (
        (float, np.inf) if fits_double else (object, np.iinfo(np.int64).max)
    )
    items = items.astype(exact_type)
    for chunk in chunk_slices(np.full(len(queries), len(items)), _SCORES_PER_MATMUL):
        products = queries[chunk].astype(exact_type) @ items.T
        products[query_ids[chunk, None] == item_ids] = -np.inf
        rows = np.arange(len(products))
        for _ in range(min(k, len(items))):
            columns = products.argmax(1)
            scores = products[rows, columns]
            products[rows, columns] = -np.inf
            is_valid = scores > -np.inf
            yield chunk.start + rows[is_valid], columns[is_valid], scores[
                is_valid
            ].clip(-limit, limit).astype(queries.dtype)


def _filter_valid_vectors(df: DataFrame, number_type: str) -> DataFrame:
    df = df.selectExpr(
        "CAST(vec_id AS bigint) AS id",
        f"CAST(embedding AS array<{number_type}>) AS vector",
    )
    return df.filter(
        F.col("id").isNotNull()
        & F.forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    )


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    values = vectors.flatten().to_numpy()
    sizes = list_sizes(vectors)
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[parent_indices(sizes), ranges(0, sizes)] = values
    return matrix


def _downcast_lossless(vectors: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        downcasts = map(
            vectors.astype,
            (
                (np.float32,)
                if vectors.dtype.kind == "f"
                else (np.int8, np.int16, np.int32)
            ),
        )
        return next(
            (
                candidate
                for candidate in downcasts
                if np.array_equal(candidate, vectors)
            ),
            vectors,
        )


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(float), axis=1)


def _normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length. Zero vectors stay zero, so they are orthogonal to every vector."""
    norms = _lengths(vectors)
    return vectors / np.where(norms > 0, norms, 1)[:, None]
