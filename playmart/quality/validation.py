"""Read-only validation of the warehouse tables: row counts, duplicate keys and completeness."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.aggregates import total
from playmart.functions.text import digest
from playmart.operators.joins import union_all
from playmart.plans.star import Star
from playmart.quality.keys import key_statistics
from playmart.runtime import materialize
from playmart.warehouse import TableSpec, Warehouse
from playmart.warehouse.admin import row_counts
from playmart.warehouse.schema import ALL_TABLES, STAR_TABLES

log = logging.getLogger(__name__)


class DuplicateKeyReport(NamedTuple):
    """The top duplicate keys as (table_name, key_name, place, key_value, cnt), and the number of affected tables."""

    worst_keys: DataFrame
    n_tables: int


def count_table_rows(
    warehouse: Warehouse, specs: Sequence[TableSpec] = ALL_TABLES
) -> DataFrame:
    """Return the row count of each table as (table_no, table_name, n_rows)."""
    return row_counts({spec.name: warehouse.read(spec) for spec in specs})


def find_duplicate_keys(warehouse: Warehouse, limit: int = 5) -> DuplicateKeyReport:
    """Find each star table's most duplicated primary keys, which cause join fan-out. Ties sort by ascending key."""
    duplicates_df = union_all(
        _top_duplicate_keys(spec, warehouse.read(spec), limit) for spec in STAR_TABLES
    )
    top_keys_df = materialize(duplicates_df, "duplicate-keys")
    n_tables = len({name for (name,) in top_keys_df.select("table_name").collect()})
    if n_tables:
        log.warning(
            "%d of %d star tables have duplicate keys", n_tables, len(STAR_TABLES)
        )
    return DuplicateKeyReport(top_keys_df, n_tables)


def summary(warehouse: Warehouse) -> DataFrame:
    """Return row and duplicate key counts (null for staging) per table, and the number of tables with duplicates."""
    counts_df = union_all(
        _count_rows(spec, warehouse.read(spec)).select(
            F.lit(table_no).alias("table_no"), _table_name_column(spec), "*"
        )
        for table_no, spec in enumerate(ALL_TABLES, 1)
    )
    n_tables_with_duplicates = (
        F.count_if(F.col("n_duplicate_keys") > 0)
        .cast("int")
        .alias("tables_with_duplicates")
    )
    table_stats = F.sort_array(F.collect_list(F.struct(*counts_df.columns))).alias(
        "tables"
    )
    return counts_df.agg(table_stats, n_tables_with_duplicates).select(
        F.inline("tables"), "tables_with_duplicates"
    )


def audit(warehouse: Warehouse, expected: Star) -> DataFrame:
    """Reconcile each stored star table row by row against a rebuild from `expected`, ignoring generated IDs.

    `n_missing` counts rows only in the rebuild, `n_unexpected` rows only in the table, and `n_repeated` extra
    copies of stored rows, so `n_stored` equals `n_expected - n_missing + n_unexpected + n_repeated`.
    """
    return union_all(
        _compare_with_expected(
            spec, warehouse.read(spec), expected.valid_candidates(spec)
        )
        for spec in STAR_TABLES
    )


def _table_name_column(spec: TableSpec) -> Column:
    return F.lit(spec.name).alias("table_name")


def _count_rows(spec: TableSpec, df: DataFrame) -> DataFrame:
    if spec.primary_key:
        return key_statistics(df, spec.primary_key).select("n_rows", "n_duplicate_keys")
    return df.agg(F.count("*").alias("n_rows"))


def _top_duplicate_keys(spec: TableSpec, df: DataFrame, limit: int) -> DataFrame:
    duplicates_df = (
        df.groupBy(F.col(spec.primary_key).alias("key"))
        .count()
        .filter(F.col("count") > 1)
    )
    top_keys_df = duplicates_df.orderBy(F.desc("count"), "key").limit(limit)
    ranked_df = top_keys_df.agg(
        F.sort_array(F.collect_list(F.struct(-F.col("count"), "key", "count"))).alias(
            "leaders"
        )
    )
    return ranked_df.select(F.posexplode("leaders").alias("position", "leader")).select(
        _table_name_column(spec),
        F.lit(spec.primary_key).alias("key_name"),
        (F.col("position") + 1).alias("place"),
        F.col("leader.key").cast("string").alias("key_value"),
        F.col("leader.count").alias("cnt"),
    )


def _compare_with_expected(
    spec: TableSpec, stored_df: DataFrame, expected_df: DataFrame
) -> DataFrame:
    combined_df = union_all(
        [
            stored_df.withColumn("stored", F.lit(1)),
            expected_df.withColumn("expected", F.lit(1)),
        ]
    )
    group_keys = list(spec.inputs)
    if "string" in spec.inputs.values():
        # Only counts are reported, so shuffle a row hash instead of the full string columns.
        group_keys = [
            digest(
                F.to_json(F.array(*(F.col(name).cast("string") for name in group_keys)))
            )
        ]
    counts_df = combined_df.groupBy(*group_keys).agg(
        F.count("stored").alias("copies"), F.count("expected").alias("wanted")
    )
    n_copies = F.col("copies")
    return counts_df.agg(
        _table_name_column(spec),
        total(n_copies).alias("n_stored"),
        F.count_if(F.col("wanted") > 0).alias("n_expected"),
        F.count_if(n_copies == 0).alias("n_missing"),
        F.count_if(F.col("wanted") == 0).alias("n_unexpected"),
        total(n_copies - 1, where=n_copies > 1).alias("n_repeated"),
    )
