"""Parquet tables with declared schemas, stored under one directory and registered in the Spark catalog."""

from playmart.warehouse.catalog import Warehouse
from playmart.warehouse.schema import TableSpec
from playmart.warehouse.table import Table

__all__ = ["Table", "TableSpec", "Warehouse"]
