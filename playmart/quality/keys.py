"""Checks on primary, foreign and distribution keys. Each pre-aggregates by key, reducing a hot key to a single row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.aggregates import total
from playmart.functions.calendar import to_epoch_seconds
from playmart.functions.numbers import as_column
from playmart.operators.joins import union_all
from playmart.runtime import literal_rows
from playmart.warehouse import TableSpec
from playmart.warehouse.schema import TIME


def key_statistics(df: DataFrame, key: str) -> DataFrame:
    """Return a single row with counts of total rows, null-key rows, distinct keys and duplicate keys."""
    has_key = F.col(key).isNotNull()
    return (
        df.groupBy(key)
        .count()
        .agg(
            total("count").alias("n_rows"),
            total("count", where=~has_key).alias("n_null_keys"),
            F.count(key).alias("n_keys"),
            F.count_if(has_key & (F.col("count") > 1)).alias("n_duplicate_keys"),
        )
    )


def check_primary_keys(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Check whether each table's declared primary key is unique and non-null."""
    passed = (F.col("n_null_keys") == 0) & (F.col("n_duplicate_keys") == 0)
    return union_all(
        key_statistics(df, spec.primary_key).select(
            _table_name_column(spec), "*", passed.alias("passed")
        )
        for spec, df in tables.items()
    )


def distribution_skew(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Return the most frequent distribution key value and its share of rows for each non-empty table."""
    key_counts = union_all(
        df.groupBy(spec.dist_key)
        .count()
        .select(
            _table_name_column(spec),
            F.lit(spec.dist_key).alias("dist_key"),
            _key_value_column(spec.dist_key),
            "count",
        )
        for spec, df in tables.items()
    )
    return key_counts.groupBy("table_name", "dist_key").agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_values"),
        F.min(F.struct(-F.col("count"), "key_value"))["key_value"].alias("top_value"),
        F.max("count").alias("top_rows"),
        (F.max("count") / F.sum("count")).alias("top_share"),
    )


def check_join_coverage(
    songplays: DataFrame, dimensions: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Count distinct keys, unreferenced keys, orphaned songplays and inner join output rows for each dimension.

    Join cardinality is computed by summing fact rows times dimension rows per key, without running the join.
    """

    def key_columns(spec: TableSpec) -> list[Column]:
        # Casting a number to string is several times cheaper than formatting a timestamp.
        value = (
            to_epoch_seconds(spec.primary_key)
            if spec.name == TIME.name
            else spec.primary_key
        )
        return [_table_name_column(spec), _key_value_column(value)]

    foreign_keys = F.array(*(F.struct(*key_columns(spec)) for spec in dimensions))
    key_occurrences = [
        songplays.select(F.inline(foreign_keys), F.lit(1).alias("in_fact")),
        *(
            df.select(*key_columns(spec), F.lit(1).alias("in_dimension"))
            for spec, df in dimensions.items()
        ),
        literal_rows(
            songplays.sparkSession,
            [(spec.name,) for spec in dimensions],
            table_name="string",
        ),
    ]
    key_counts = (
        union_all(key_occurrences)
        .groupBy("table_name", "key_value")
        .agg(
            F.count("in_fact").alias("facts"), F.count("in_dimension").alias("versions")
        )
    )
    fact_count = F.col("facts")
    dim_count = F.col("versions")
    return key_counts.groupBy("table_name").agg(
        F.count_if(dim_count > 0).alias("n_keys"),
        F.count_if((dim_count > 0) & (fact_count == 0)).alias("n_unused"),
        total(fact_count, where=dim_count == 0).alias("n_orphans"),
        total(fact_count * dim_count).alias("n_joined"),
    )


def find_dimension_conflicts(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Find staged attributes with multiple values for the same dimension key. Null counts as a distinct value."""
    artist_attributes = [
        "artist_name",
        "artist_location",
        "artist_latitude",
        "artist_longitude",
    ]
    return union_all(
        [
            _find_attribute_conflicts(
                "users", events, "userid", ["firstname", "lastname", "gender", "level"]
            ),
            _find_attribute_conflicts(
                "songs", songs, "song_id", ["title", "artist_id", "year", "duration"]
            ),
            _find_attribute_conflicts("artists", songs, "artist_id", artist_attributes),
        ]
    )


def _find_attribute_conflicts(
    table_name: str, df: DataFrame, key: str, attributes: list[str]
) -> DataFrame:
    distinct_df = df.filter(F.col(key).isNotNull()).select(key, *attributes).distinct()
    string_df = distinct_df.select(
        _key_value_column(key), *(F.col(name).cast("string") for name in attributes)
    )
    return (
        string_df.unpivot("key_value", attributes, "column_name", "value")
        .distinct()
        .groupBy(F.lit(table_name).alias("table_name"), "key_value", "column_name")
        .agg(F.count("*").alias("n_values"))
        .filter(F.col("n_values") > 1)
    )


def _table_name_column(spec: TableSpec) -> Column:
    return F.lit(spec.name).alias("table_name")


def _key_value_column(key: Column | str) -> Column:
    return as_column(key).cast("string").alias("key_value")
