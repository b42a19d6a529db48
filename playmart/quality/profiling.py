"""Exact and approximate source statistics, for sizing a build and detecting data quality issues."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.aggregates import distinct_sketch, total
from playmart.functions.events import is_play, track_join_keys
from playmart.functions.text import is_too_long
from playmart.operators.joins import union_all
from playmart.plans.star import TRACK_COLUMNS
from playmart.runtime import literal_rows

# Maps each SQL type to the struct field that holds its values after unpivoting.
_VALUE_FIELDS = {
    "string": "text",
    "int": "integer",
    "bigint": "integer",
    "double": "fraction",
}
_FIELD_TYPES = {"text": "string", "integer": "bigint", "fraction": "double"}
# Number of buckets that input partitions are grouped into when merging their frequent-items sketches.
_SUMMARY_BUCKETS = 128


def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Compute null and exact distinct counts per column, plus empty and oversized counts and max size for strings.

    Unpivots a single scan and counts by (column, value) to avoid a separate distinct count for every column.
    """
    unpivoted_df = df.select(
        F.inline(
            F.array(
                *(_column_value_struct(name, sql_type) for name, sql_type in df.dtypes)
            )
        )
    )
    column_names_df = literal_rows(
        df.sparkSession, [(name,) for name in df.columns], column_name="string"
    )
    value_counts_df = union_all(
        [unpivoted_df.groupBy("column_name", *_FIELD_TYPES).count(), column_names_df]
    )
    has_value = F.expr(" OR ".join(f"`{field}` IS NOT NULL" for field in _FIELD_TYPES))
    is_string = F.col("column_name").isin(
        [name for name, sql_type in df.dtypes if sql_type == "string"]
    )
    return value_counts_df.groupBy(
        F.lit(table_name).alias("table_name"), "column_name"
    ).agg(
        total("count").alias("n_rows"),
        total("count", where=~has_value).alias("n_null"),
        F.count_if(has_value).alias("n_distinct"),
        F.when(is_string, total("count", where=F.col("text") == "")).alias("n_empty"),
        F.when(is_string, total("count", where=is_too_long("text"))).alias(
            "n_too_long"
        ),
        F.max(F.octet_length("text")).alias("max_bytes"),
    )


def _column_value_struct(name: str, sql_type: str) -> Column:
    value_field = _VALUE_FIELDS[sql_type]
    fields = [
        f"CAST({f'`{name}`' if field == value_field else 'NULL'} AS {field_type}) AS `{field}`"
        for field, field_type in _FIELD_TYPES.items()
    ]
    return F.expr(f"struct('{name}' AS column_name, {', '.join(fields)})")


def estimate_key_cardinality(
    df: DataFrame, keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the row count and approximate distinct count for each named key, excluding rows with null key columns."""
    estimates = []
    for key_name, columns in keys.items():
        is_complete = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))
        sketch = distinct_sketch(F.when(is_complete, F.xxhash64(*columns)))
        estimates.append(
            F.struct(
                F.lit(key_name).alias("key_name"),
                F.count_if(is_complete).alias("n_rows"),
                F.hll_sketch_estimate(sketch).alias("n_distinct"),
            )
        )
    return df.agg(F.array(*estimates).alias("keys")).select(F.inline("keys"))


def play_length_quantiles(
    events_df: DataFrame, percents: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Compute play length percentiles per level. Each is an observed value with a rank error of at most about 0.01%."""
    quantiles = F.percentile_approx(
        "length", [percent / 100 for percent in percents], 10_000
    )
    level_stats_df = (
        events_df.filter(is_play() & F.col("length").isNotNull())
        .groupBy("level")
        .agg(
            F.count("*").alias("n_events"),
            quantiles.alias("seconds"),
            F.lit(list(percents)).alias("pct"),
        )
    )
    exploded_df = level_stats_df.select(
        "level", "n_events", F.inline(F.arrays_zip("pct", "seconds"))
    )
    return exploded_df.select("level", "pct", "n_events", "seconds")


def find_heavy_hitter_tracks(
    events_df: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return exact play counts for the tracks with at least `min_share` of all staged plays.

    Frequent-items sketches select candidates with no false negatives. Only the candidates are counted individually,
    so the long tail of tracks is never shuffled.
    """
    plays_df = (
        events_df.filter(is_play())
        .select(track_join_keys())
        .dropna()
        .withColumn("track", F.xxhash64(*TRACK_COLUMNS))
    )
    candidates_df = _heavy_hitter_candidates(plays_df, min_share)
    flagged_df = plays_df.join(
        F.broadcast(candidates_df), F.col("track") == F.col("suspect"), "left"
    )
    counts_df = flagged_df.groupBy(
        F.when(F.col("suspect").isNotNull(), F.struct(*TRACK_COLUMNS)).alias("track")
    ).count()
    candidate_struct = F.when(
        F.col("track").isNotNull(),
        F.struct("track.*", F.col("count").alias("n_events")),
    )
    return (
        counts_df.agg(
            F.collect_list(candidate_struct).alias("suspects"),
            F.sum("count").alias("n_plays"),
        )
        .select(F.inline("suspects"), "n_plays")
        .filter(F.col("n_events") / F.col("n_plays") >= min_share)
        .drop("n_plays")
    )


def _heavy_hitter_candidates(plays_df: DataFrame, min_share: float) -> DataFrame:
    """Return a superset of the `track` values that reach `min_share` of the rows, up to 2 / `min_share` per bucket.

    A track that reaches this share overall must reach it in some bucket, so no task has to merge the sketches of all
    buckets. The sketches are sized to keep the estimation error below `min_share` / 2.
    """
    top_k = math.ceil(2 / min_share)
    buckets_df = plays_df.groupBy(F.spark_partition_id() % _SUMMARY_BUCKETS).agg(
        F.count("*").alias("n_rows"),
        F.expr(f"approx_top_k(track, {top_k}, {4 * top_k}) AS leaders"),
    )
    candidates_df = buckets_df.select("n_rows", F.inline("leaders")).filter(
        F.col("count") / F.col("n_rows") >= min_share / 2
    )
    return candidates_df.select(F.col("item").alias("suspect")).distinct()
