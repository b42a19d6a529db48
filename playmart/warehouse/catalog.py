"""Create, look up, replace and drop warehouse tables."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from playmart.paths import SharedPath
from playmart.runtime import to_ddl, scratch_folder, sql_string_literal
from playmart.warehouse.ledger import Ledger
from playmart.warehouse.schema import TableSpec
from playmart.warehouse.table import Table
from playmart.warehouse.versions import TableVersions


class Warehouse:
    """Manages the tables stored under `location`. Each table supports one writer at a time.

    Tables are registered as external tables in the catalog database `self.database`, so they can be queried with SQL.
    A session without a persistent metastore re-registers them from their folders. If no location is given, a temporary
    warehouse is created in scratch space. `buckets` applies to newly created tables and defaults to one per core.

    Dropping or replacing a table never deletes data from earlier runs; `unused_folders` lists what can be cleaned up.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        buckets: int | None = None,
    ):
        if buckets is not None and buckets < 2:
            raise ValueError("a distributed table needs at least 2 buckets")
        self.spark = spark
        self.folder = (
            SharedPath(spark, location).absolute()
            if location
            else scratch_folder(spark, "warehouse")
        )
        self.database = (
            "playmart_" + hashlib.sha256(self.folder.uri.encode()).hexdigest()[:16]
        )
        self._buckets = buckets
        self._versions: dict[str, TableVersions] = {}
        self._opened: dict[str, Table] = {}
        database_path = self.folder / "_catalog"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {sql_string_literal(database_path.uri)}"
        )

    def exists(self, spec: TableSpec) -> bool:
        return self._versions_of(spec.name).current() is not None

    def create(self, spec: TableSpec) -> Table:
        """Create an empty table. Raise `FileExistsError` if it already exists."""
        if self.exists(spec):
            raise FileExistsError(
                f"table {spec.name} already exists in {self.folder.uri}"
            )
        versions = self._versions_of(spec.name)
        draft = versions.draft()
        _rows_folder(spec, draft).make_folder()
        versions.switch_to(draft, self._declare(spec, draft))
        return self.open(spec)

    def open(self, spec: TableSpec) -> Table:
        """Open an existing table using the layout it was created with."""
        table = self._find(spec.name)
        if table is None:
            raise FileNotFoundError(
                f"there is no table {spec.name} in {self.folder.uri}"
            )
        return table

    def table(self, spec: TableSpec) -> Table:
        """Return the table, creating it if it does not exist."""
        return self._find(spec.name) or self.create(spec)

    def companions(self, owner: TableSpec, *specs: TableSpec) -> list[Table]:
        """Get or create the state tables for `owner`. They are reset if the owner is dropped and recreated."""
        ledger = self.table(owner).ledger
        for spec in specs:
            if f"{spec.name}.adopted" not in ledger:
                self.drop(spec)
                ledger.record(f"{spec.name}.adopted")
        return [self.table(spec) for spec in specs]

    def tables(self) -> list[Table]:
        """Return all stored tables, regardless of which job wrote them."""
        return [table for name in self._table_names() if (table := self._find(name))]

    def read(self, spec: TableSpec) -> DataFrame:
        return self.open(spec).read()

    def replace(
        self,
        spec: TableSpec,
        rows: DataFrame,
        write_fn: Callable[[Table, DataFrame], None] | None = None,
    ) -> Table:
        """Atomically replace the table's contents with `rows`, which may be derived from the table itself.

        If given, `write_fn` populates the new version instead of `Table.append`.
        """
        versions = self._versions_of(spec.name)
        draft = versions.draft()
        metadata = self._declare(spec, draft, self._find(spec.name))
        new_table = self._table_in(
            draft, metadata, f"{spec.name}_{draft.name.replace('-', '_')}"
        )
        try:
            new_table.folder.make_folder()
            self._register(new_table)
            (write_fn or Table.append)(new_table, rows)
        except Exception:
            draft.remove()
            raise
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {new_table.name}")
        versions.switch_to(draft, metadata)
        return self.open(spec)

    def drop(self, spec: TableSpec) -> None:
        """Drop the table if it exists."""
        self._versions_of(spec.name).drop()
        self.spark.sql(f"DROP TABLE IF EXISTS {self.database}.`{spec.name}`")

    def sql(self, query: str) -> DataFrame:
        """Run a query that names the tables plainly, as in `SELECT count(*) FROM songplays`."""
        for table in self.tables():
            self.spark.catalog.refreshTable(table.name)
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(query)
        finally:
            self.spark.catalog.setCurrentDatabase(previous_database)

    def remove_replaced(self) -> None:
        """Immediately delete the versions this instance both wrote and replaced. No query may still be reading them."""
        for versions in self._versions.values():
            versions.remove_own(keep=1)

    def unused_folders(self) -> list[str]:
        """List the folders no longer used by any table. They are safe to delete while no job is running."""
        return [
            version.uri
            for name in self._table_names()
            for version in self._versions_of(name).unused()
        ]

    def _table_names(self) -> list[str]:
        return [
            name
            for name in self.folder.names()
            if name.isidentifier() and not name.startswith("_")
        ]

    def _versions_of(self, name: str) -> TableVersions:
        return self._versions.setdefault(name, TableVersions(self.folder / name))

    def _declare(
        self, spec: TableSpec, version: SharedPath, old_table: Table | None = None
    ) -> dict:
        """Build a version's metadata. A replacement inherits the ledger and, unless overridden, the bucket count."""
        buckets = (
            old_table.buckets
            if old_table
            else max(2, self.spark.sparkContext.defaultParallelism)
        )
        ledger_name = old_table.ledger.folder.name if old_table else version.name
        return {
            "spec": asdict(spec),
            "buckets": self._buckets or buckets,
            "ledger": ledger_name,
        }

    def _table_in(self, version: SharedPath, metadata: dict, sql_name: str) -> Table:
        spec = TableSpec(**metadata["spec"])
        return Table(
            spec=spec,
            name=f"{self.database}.`{sql_name}`",
            version=version.name,
            folder=_rows_folder(spec, version),
            buckets=metadata["buckets"],
            ledger=Ledger(self.folder / spec.name / "_ledgers" / metadata["ledger"]),
        )

    def _find(self, name: str) -> Table | None:
        """Return the table's current version, if any, registering it if its catalog entry is missing or stale."""
        versions = self._versions_of(name)
        version = versions.current()
        if version is None:
            return None
        if name not in self._opened or self._opened[name].version != version.name:
            table = self._table_in(version, versions.declaration(version), name)
            self._register(table)
            table.find_partitions()
            self._opened[name] = table
        return self._opened[name]

    def _register(self, table: Table) -> None:
        if self.spark.catalog.tableExists(table.name):
            if self.spark.catalog.getTable(table.name).description == table.version:
                return
            self.spark.sql(f"DROP TABLE {table.name}")
        self.spark.sql(_create_statement(table))


def _rows_folder(spec: TableSpec, version: SharedPath) -> SharedPath:
    return version / (f"rows/{spec.shown_part}" if spec.shown_part else "rows")


def _create_statement(table: Table) -> str:
    spec = table.spec
    clauses = [
        f"CREATE TABLE IF NOT EXISTS {table.name} ({to_ddl(spec.columns)}) USING {spec.file_format}"
    ]
    if spec.partition_by:
        clauses.append(
            f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({', '.join(spec.partition_by)})"
        )
    if spec.bucket_by:
        sort_clause = f"SORTED BY ({spec.sort_by})" if spec.sort_by else ""
        clauses.append(
            f"CLUSTERED BY ({spec.bucket_by}) {sort_clause} INTO {table.buckets} BUCKETS"
        )
    if properties := [
        f"'{key}' = '{value}'" for key, value in spec.properties.items() if value
    ]:
        clauses.append(f"TBLPROPERTIES ({', '.join(properties)})")
    return " ".join(
        [
            *clauses,
            f"LOCATION {sql_string_literal(table.folder.uri)} COMMENT '{table.version}'",
        ]
    )
