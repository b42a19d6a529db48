"""Checks for NOT NULL constraints, which Parquet tables do not enforce."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.warehouse.schema import TableSpec


def filter_valid_rows(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Return the rows in which all required columns are non-null."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in spec.required))


def find_not_null_violations(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Return the rows with a null in a required column. `violated` names it, or is 'both' if several are null."""
    null_columns = F.array_compact(
        F.array(*(F.when(F.col(name).isNull(), name) for name in spec.required))
    )
    invalid_df = df.filter(" OR ".join(f"{name} IS NULL" for name in spec.required))
    return invalid_df.withColumn(
        "violated",
        F.when(F.size(null_columns) == 1, F.get(null_columns, 0)).otherwise("both"),
    )
