"""Create, reset and describe the warehouse's seven staging and star schema tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import union_all
from playmart.runtime import run_concurrently, literal_rows, sql_string_literal
from playmart.warehouse.catalog import Warehouse
from playmart.warehouse.schema import (
    ALL_TABLES,
    DIMENSIONS,
    SONGPLAYS,
    STAGING_TABLES,
    TableSpec,
)
from playmart.warehouse.table import Table


def create_tables(warehouse: Warehouse, fact_spec: TableSpec = SONGPLAYS) -> None:
    """Create the staging and star tables. Staging tables may already exist; an existing star table raises an error."""
    staging_tasks = (partial(warehouse.table, spec) for spec in STAGING_TABLES)
    star_tasks = (partial(warehouse.create, spec) for spec in (fact_spec, *DIMENSIONS))
    run_concurrently(warehouse.spark, [*staging_tasks, *star_tasks])


def reset(warehouse: Warehouse, fact_spec: TableSpec = SONGPLAYS) -> None:
    """Drop the seven staging and star tables if they exist and recreate them empty. Other tables are unaffected."""
    for spec in ALL_TABLES:
        warehouse.drop(spec)
    create_tables(warehouse, fact_spec)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return (table_no, table_name, n_rows) for each table, numbered from 1.

    All tables are counted in a single job without reading any columns.
    """
    spark = next(iter(tables.values())).sparkSession
    names_df = literal_rows(
        spark, list(enumerate(tables, 1)), table_no="int", table_name="string"
    )
    tagged_dfs = (
        df.selectExpr(f"{sql_string_literal(name)} AS table_name", "1 AS is_row")
        for name, df in tables.items()
    )
    counts_df = (
        union_all([names_df, *tagged_dfs])
        .groupBy("table_name")
        .agg(F.max("table_no").alias("table_no"), F.count("is_row").alias("n_rows"))
    )
    return counts_df.select("table_no", "table_name", "n_rows")


def describe(warehouse: Warehouse) -> DataFrame:
    """Return each staging and star table's row count and catalog metadata: column count, declared key and layout."""
    tables = [warehouse.open(spec) for spec in ALL_TABLES]
    columns = {
        "table_name": "string",
        "n_columns": "int",
        **dict.fromkeys(SONGPLAYS.properties, "string"),
    }
    metadata_df = literal_rows(
        warehouse.spark, list(map(_table_metadata, tables)), **columns
    )
    counts_df = row_counts({table.spec.name: table.read() for table in tables})
    return metadata_df.join(counts_df, "table_name").drop("table_no")


def _table_metadata(table: Table) -> tuple:
    properties = dict(table.spark.sql(f"SHOW TBLPROPERTIES {table.name}").collect())
    return (
        table.spec.name,
        len(table.spark.table(table.name).columns),
        *map(properties.get, table.spec.properties),
    )
