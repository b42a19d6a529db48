"""Weighted rendezvous hashing: each (key, shard) pair is hashed to a distance, and the key goes to the nearest shard.

A shard's distance is independent of the other shards, so adding a shard or raising its weight only moves records into
it, and removing one only moves its own. See Schindelhauer and Schomaker, "Weighted Distributed Hash Tables", SPAA 2005.
The implementation uses only built-in Spark functions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.numbering import number_rows_by_group, unpack_row

# Either a count of equally weighted shards, numbered from 0, or a mapping of shard id to weight.
ShardSpec = int | Mapping[int, float]

_RANDOM_BITS = 52


def shard_for_key(key: Column | str, shards: ShardSpec) -> Column:
    """Return the shard for a key, with probability proportional to shard weight. Ties go to the smaller shard id.

    Keys are hashed as strings, so widening an id's type doesn't change its shard. Null is a valid key.
    """
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be at least one shard, and all weights must be positive"
        )
    shards_sql = ", ".join(
        f"struct({shard:d} AS shard, {float(weight)}D AS weight)"
        for shard, weight in weights.items()
    )

    def score_shard(key_hash: Column, candidate: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(
                F.xxhash64(key_hash, candidate["shard"]), 64 - _RANDOM_BITS
            )
            + 0.5
        ) / 2.0**_RANDOM_BITS
        return F.struct(
            (-F.log(uniform) / candidate["weight"]).alias("distance"),
            candidate["shard"].alias("shard"),
        )

    scores = F.zip_with(
        F.array_repeat(_key_hash(key), len(weights)),
        F.expr(f"array({shards_sql})"),
        score_shard,
    )
    return F.array_min(scores)["shard"]


def assign_shards(
    df: DataFrame, key: Column | str, shards: ShardSpec, ties: tuple[str, ...] = ()
) -> DataFrame:
    """Add each row's `shard` and `slot`, a contiguous zero-based index within the shard.

    Slots are ordered by key hash, giving each shard a reproducible pseudorandom order. Rows with the same key,
    including null, share a shard and get consecutive slots ordered by the tie-breaker columns `ties`. No task has to
    hold all rows of a shard or key.
    """
    numbered = number_rows_by_group(
        df, shard_for_key(key, shards), [_key_hash(key), *map(F.col, ties)]
    )
    return unpack_row(numbered, shard=F.col("group"), slot=F.col("number"))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` as Parquet, partitioned by shard. `path` must not already exist."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_reassigned_rows(
    df: DataFrame, key: Column | str, before: ShardSpec, after: ShardSpec
) -> DataFrame:
    """Return the rows that move when the shards or weights change, with their `old_shard` and `new_shard`."""
    assignments = df.withColumns(
        {
            "old_shard": shard_for_key(key, before),
            "new_shard": shard_for_key(key, after),
        }
    )
    return assignments.filter("old_shard <> new_shard")


def _key_hash(key: Column | str) -> Column:
    return F.xxhash64((F.col(key) if isinstance(key, str) else key).cast("string"))
