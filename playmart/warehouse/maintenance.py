"""Storage reporting, small-file compaction and deduplication for tables that receive many appends."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.aggregates import total
from playmart.operators.joins import union_all
from playmart.runtime import run_concurrently, literal_rows, materialize
from playmart.warehouse.admin import row_counts
from playmart.warehouse.catalog import Warehouse
from playmart.warehouse.schema import STAR_TABLES, TableSpec
from playmart.warehouse.table import Table

SMALL_FILE_BYTES = 16 * 1024 * 1024


def storage_report(warehouse: Warehouse) -> DataFrame:
    """Report each table's row count, file counts and file sizes, including files with no rows."""
    tables = warehouse.tables()
    placeholder_rows = [(table.spec.name, None, None) for table in tables]
    dfs = [
        literal_rows(
            warehouse.spark,
            placeholder_rows,
            table_name="string",
            length="bigint",
            is_row="int",
        )
    ]
    for table in tables:
        name = F.lit(table.spec.name).alias("table_name")
        dfs += [
            table.file_sizes().select(name, "length"),
            table.read_files().select(name, F.lit(1).alias("is_row")),
        ]
    file_size = F.col("length")
    by_table = union_all(dfs).groupBy("table_name")
    return by_table.agg(
        F.count("is_row").alias("n_rows"),
        F.count(file_size).alias("n_files"),
        F.count_if(file_size < SMALL_FILE_BYTES).alias("n_small_files"),
        total(file_size).alias("n_bytes"),
        F.max(file_size).alias("largest_file_bytes"),
    )


def vacuum(warehouse: Warehouse, specs: Sequence[TableSpec] = STAR_TABLES) -> DataFrame:
    """Compact and deduplicate tables, preserving their layout, and return (table_name, rows_before, rows_after).

    When fact rows differ only by ID, the row with the lowest ID is kept.
    """

    def count_rows(output_column: str) -> DataFrame:
        counts_df = row_counts({spec.name: warehouse.read(spec) for spec in specs})
        return counts_df.select("table_name", F.col("n_rows").alias(output_column))

    before_df = materialize(count_rows("rows_before"), "sizes")
    run_concurrently(
        warehouse.spark, (partial(_compact_table, warehouse, spec) for spec in specs)
    )
    return before_df.join(count_rows("rows_after"), "table_name")


def _compact_table(warehouse: Warehouse, spec: TableSpec) -> None:
    table = warehouse.open(spec)
    warehouse.replace(table.spec, table.read_files(), Table.append_distinct)
