"""Near-duplicate clustering: LSH banding of weighted signatures finds candidates, which are then verified.

Identical texts collapse into one node. To avoid generating all pairs within a bucket:

1. Compare each member with the bucket's hub only. This resolves a duplicate group of any size in linear time.
2. A bucket is unresolved if its other members still span several clusters. Prune members that overlap too little with
   all other clusters combined to match any of them. This resolves buckets caused only by shared boilerplate.
3. Compare the remaining members exhaustively, in bounded-size tiles that emit only the edges that merge clusters.

The resulting clusters are the same as those from comparing every pair in every bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import as_lists
from playmart.llm.shingles import ShingleSimilarity
from playmart.llm.texts import batched_udf, whole_text
from playmart.operators.graphs import connected_components
from playmart.operators.joins import skew_join
from playmart.runtime import materialize

DEFAULT_SIMILARITY = ShingleSimilarity()
# Approximate number of shingles per block. Each text is weighted at no less than 1/1000 of this.
TARGET_BLOCK_WEIGHT = 1 << 18


def find_duplicate_clusters(
    docs: DataFrame,
    similarity: ShingleSimilarity = DEFAULT_SIMILARITY,
    block_weight: int = TARGET_BLOCK_WEIGHT,
) -> DataFrame:
    """Assign each (doc_id, text) row to a cluster and return (doc_id, class_id, class_size, kept).

    A cluster is a connected component of near-duplicate pairs. `class_id` is its smallest doc_id (nulls last), and
    exactly one row with that id is marked `kept`. Texts are not truncated. All texts without words, including nulls,
    form one cluster. Duplicate rows each produce an output row in the same cluster. Other columns are ignored.
    """
    return _assign_clusters(docs, similarity, block_weight).select(
        "doc_id", "class_id", "class_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: ShingleSimilarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return the full rows that `find_duplicate_clusters` keeps. Ties on id and text are broken arbitrarily."""

    def dedup_key(digest: Column) -> Column:
        return F.concat(
            digest, F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")
        ).alias("identity")

    kept_keys = (
        _assign_clusters(docs, similarity, TARGET_BLOCK_WEIGHT)
        .filter("kept")
        .select(dedup_key(F.col("digest")))
    )
    rows = docs.select(
        F.struct("*").alias("row"), dedup_key(_text_digest())
    ).dropDuplicates(["identity"])
    return rows.join(kept_keys, "identity", "left_semi").select("row.*")


def _assign_clusters(
    docs: DataFrame, similarity: ShingleSimilarity, block_weight: int
) -> DataFrame:
    signature = batched_udf(similarity.sign, "mass bigint, buckets array<bigint>")(
        whole_text()
    ).alias("signature")
    signatures = docs.select("doc_id", _text_digest(), signature).select(
        "doc_id", "digest", "signature.*"
    )
    signatures = materialize(
        signatures.withColumn("row", F.monotonically_increasing_id()), "signatures"
    )
    rows = skew_join(
        signatures,
        signatures.groupBy("digest").agg(F.min("row").alias("node")),
        ["digest"],
    )

    members = _build_bucket_members(rows.filter("row = node"))
    candidates = signatures.select("digest", F.col("row").alias("node")).join(
        members.select("node").distinct(), "node"
    )
    texts = skew_join(
        docs.select(_text_digest(), whole_text().alias("text")), candidates, ["digest"]
    )
    texts = materialize(texts.select("node", "text").distinct(), "candidates")

    roots = connected_components(_find_hub_edges(members, texts, similarity))
    unresolved = _filter_unresolved_buckets(
        _with_root(members.filter("node <> hub"), roots)
    )
    if not unresolved.isEmpty():
        unresolved = _filter_unresolved_buckets(
            _prune_by_similarity_bound(unresolved, texts, similarity)
        )
    if not unresolved.isEmpty():
        roots = connected_components(
            roots.union(_tile_links(unresolved, texts, similarity, block_weight))
        )

    rows = _with_root(rows.select("doc_id", "digest", "row", "node"), roots)
    representative = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row")).alias("first")
    clusters = rows.groupBy("root").agg(
        representative, F.count("*").alias("class_size")
    )
    return skew_join(rows, clusters, ["root"]).withColumns(
        {"class_id": F.col("first.doc_id"), "kept": F.col("row") == F.col("first.row")}
    )


def _build_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return (bucket, size, hub, hub_mass, node, mass) for buckets with more than one member.

    The hub is the member whose buckets have the largest total size. It tends to be the original that the others were
    copied from, and to be chosen in every band, so each duplicate is verified only once.
    """
    entries = nodes.select("node", "mass", F.explode("buckets").alias("bucket"))
    bucket_sizes = (
        entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    collisions = materialize(skew_join(entries, bucket_sizes, ["bucket"]), "buckets")
    node_stats = collisions.groupBy("node", "mass").agg(
        F.sum("size").alias("met"), F.collect_list("bucket").alias("buckets")
    )
    hub_priority = F.struct(
        "met",
        -F.col("node"),
        F.col("node").alias("hub"),
        F.col("mass").alias("hub_mass"),
    )
    hubs = (
        node_stats.withColumn("bucket", F.explode("buckets"))
        .groupBy("bucket")
        .agg(F.max(hub_priority).alias("best"))
    )
    return materialize(
        skew_join(
            collisions, hubs.select("bucket", "best.hub", "best.hub_mass"), ["bucket"]
        ),
        "members",
    )


def _find_hub_edges(
    members: DataFrame, texts: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    passes_size_filter = (
        F.least("mass", "hub_mass") / F.greatest("mass", "hub_mass")
        >= similarity.threshold
    )
    pairs = (
        members.filter("node <> hub")
        .filter(passes_size_filter)
        .select("node", "hub")
        .distinct()
    )
    pairs = skew_join(pairs.join(texts, "node"), texts.toDF("hub", "hub_text"), ["hub"])
    return pairs.filter(
        batched_udf(similarity.are_alike, "boolean")("text", "hub_text")
    ).select("node", "hub")


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    unresolved = (
        members.groupBy("bucket")
        .agg((F.min("root") < F.max("root")).alias("is_mixed"))
        .filter("is_mixed")
    )
    return materialize(
        skew_join(members, unresolved, ["bucket"], "left_semi"), "open-buckets"
    )


def _prune_by_similarity_bound(
    members: DataFrame, texts: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Drop members whose similarity upper bound rules out a match with another cluster in their bucket.

    A cross-cluster pair's intersection is at most `shared`, the number of the member's shingles found in any other
    cluster. The other member adds to the union at least its shingles in excess of that number, and at least those
    that occur only in its own cluster.
    """
    shingles_udf = batched_udf(
        lambda batch: as_lists(*similarity.occurrences(batch)), "array<bigint>"
    )
    nodes = members.groupBy("node").agg(F.min("root").alias("root"))
    shingles = nodes.join(texts, "node").select(
        "node", "root", F.explode(shingles_udf("text")).alias("shingle")
    )
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg((F.min("root") < F.max("root")).alias("is_shared"))
        .filter("is_shared")
    )
    shared_counts = (
        skew_join(shingles, shared_shingles, ["shingle"], "left_semi")
        .groupBy("node")
        .agg(F.count("*").alias("shared"))
    )

    candidates = members.join(shared_counts, "node").filter(
        F.expr("shared / mass") >= similarity.threshold
    )
    candidates = materialize(candidates, "shared-shingles")
    bucket_minimums = candidates.groupBy("bucket").agg(
        F.expr("min(mass) AS least_mass"), F.expr("min(mass - shared) AS least_own")
    )
    upper_bound = F.expr("shared / (mass + greatest(least_mass - shared, least_own))")
    return (
        skew_join(candidates, bucket_minimums, ["bucket"])
        .filter(upper_bound >= similarity.threshold)
        .select(members.columns)
    )


def _tile_links(
    members: DataFrame,
    texts: DataFrame,
    similarity: ShingleSimilarity,
    block_weight: int,
) -> DataFrame:
    """Find edges between roots by comparing block pairs (tiles) in which different clusters share a bucket."""
    blocks = _assign_blocks(members, block_weight)
    bucket_blocks = (
        members.join(blocks.drop("root"), "node")
        .groupBy("bucket", "block")
        .agg(F.min("root"), F.max("root"))
    )
    block_pairs = skew_join(
        bucket_blocks.toDF("bucket", "left", "low", "high"),
        bucket_blocks.toDF("bucket", "right", "other_low", "other_high"),
        ["bucket"],
    )
    tiles = block_pairs.filter(
        "left <= right AND least(low, other_low) < greatest(high, other_high)"
    )
    tile_blocks = F.explode(F.array_distinct(F.array("left", "right")))
    tiles = tiles.select("left", "right").distinct().withColumn("block", tile_blocks)

    def find_merge_edges(tile: pa.Table) -> pa.Table:
        block_ids = tile["block"].to_numpy()
        is_left = block_ids == tile["left"].to_numpy()
        is_right = block_ids == tile["right"].to_numpy()
        roots, root_idx = np.unique(tile["root"].to_numpy(), return_inverse=True)
        left_idx, right_idx = np.nonzero(
            similarity.alike_pairs(tile["text"].combine_chunks(), is_left, is_right)
        )
        new_roots = roots[
            _find_connected_components(
                root_idx[is_left][left_idx], root_idx[is_right][right_idx], len(roots)
            )
        ]
        return pa.table(
            {"node": roots[roots != new_roots], "root": new_roots[roots != new_roots]}
        )

    tile_texts = skew_join(blocks.join(texts, "node"), tiles, ["block"])
    return tile_texts.groupBy("left", "right").applyInArrow(
        find_merge_edges, "node bigint, root bigint"
    )


def _assign_blocks(members: DataFrame, block_weight: int) -> DataFrame:
    """Hash-partition nodes into blocks and return (node, root, block).

    A large cluster gets dedicated blocks, which need not be compared with each other. Other nodes are grouped by the
    hub of their largest bucket, so that each bucket spans few blocks.
    """
    nodes = members.groupBy(
        "node", "root", F.greatest("mass", F.lit(block_weight // 1_000)).alias("load")
    )
    nodes = nodes.agg(F.max(F.struct("size", "hub"))["hub"].alias("hub"))
    nodes = skew_join(
        nodes,
        nodes.groupBy("root").agg((F.sum("load") > block_weight).alias("is_large")),
        ["root"],
    )
    nodes = nodes.withColumn(
        "family", F.xxhash64("is_large", F.expr("IF(is_large, root, hub)"))
    )
    block_counts = nodes.groupBy("family").agg(
        F.ceil(F.sum("load") / block_weight).alias("n_blocks")
    )
    block_id = F.xxhash64("family", F.pmod(F.xxhash64("node"), "n_blocks")).alias(
        "block"
    )
    return materialize(
        skew_join(nodes, block_counts, ["family"]).select("node", "root", block_id),
        "blocks",
    )


def _find_connected_components(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label each node with the smallest node id in its component, given a small graph of (src, dst) edges."""
    labels = np.arange(n_nodes)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        np.minimum.at(labels, dst, labels[src])
        labels = labels[labels]
    return labels


def _with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return skew_join(rows, roots, ["node"], "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _text_digest() -> Column:
    return F.substring(F.unhex(F.sha2(whole_text(), 256)), 1, 16).alias("digest")
