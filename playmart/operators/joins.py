"""Join and union helpers. A join side is broadcast only when its measured size is small enough."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.runtime import materialize

# Eight bytes per hash: 32 MB, excluding hash table overhead.
MAX_BROADCAST_HASHES = 4_000_000


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join `df` to `lookup` so that a hot key in `df` can be split across tasks.

    Adaptive query execution splits a skewed partition only if no other operator shares the join's shuffles. It
    silently skips this when an input or the result is aggregated by the join key, which is typical for a lookup.
    Adding a hash of the keys to the join condition prevents shuffle sharing and lets the sort compare numbers
    instead of strings. The hash is truncated to two bytes because hashes don't compress.
    """
    _require_same_types(df, lookup, keys)
    key_hash = F.xxhash64(*keys).bitwiseAND(0xFFFF).alias("_key_hash")
    return (
        df.select("*", key_hash)
        .join(lookup.select("*", key_hash), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def distinct_anti_join(
    df: DataFrame,
    existing: DataFrame,
    repartition: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the distinct rows of `df` that are not in `existing`, using null-safe equality on the columns of `df`.

    A single aggregation replaces the two shuffles of a distinct and an anti-join, and partial aggregation collapses
    duplicates before the shuffle. Alternatively, `repartition` performs that shuffle so the result is partitioned
    for the next step; it may add columns derived from the others.
    """
    combined = union_all(
        [df, existing.select(*df.columns, F.lit(True).alias("_known"))]
    )
    combined = repartition(combined) if repartition else combined
    flagged = combined.groupBy(combined.drop("_known").columns).agg(
        F.max("_known").alias("_known")
    )
    return flagged.filter("_known IS NULL").select(df.columns)


def prefilter_match_candidates(
    existing: DataFrame, batch: DataFrame, n_rows: int
) -> DataFrame:
    """Filter `existing` to the rows that may match a row of `batch`, if possible without shuffling it.

    Comparing a batch with a table shuffles the table regardless of the batch size. For a small batch, the row hashes
    are broadcast to filter the table during its scan. For a larger one, the hashes of both sides are intersected
    first. If the intersection is also too large to broadcast, `existing` is returned unfiltered.
    """
    _require_same_types(batch, existing, batch.columns)
    row_hash = F.xxhash64(*batch.columns)
    hashes = batch.select(row_hash.alias("_hash"))
    if n_rows > MAX_BROADCAST_HASHES:
        hashes = materialize(
            hashes.intersect(existing.select(row_hash.alias("_hash"))), "shared-hashes"
        )
        if hashes.count() > MAX_BROADCAST_HASHES:
            return existing
    return existing.join(F.broadcast(hashes), row_hash == F.col("_hash"), "left_semi")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _require_same_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    """Raise TypeError if the join key types differ, since equal values of different types hash differently."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"join key {key} is {left_types[key]} on one side and {right_types[key]} on the other"
            )
