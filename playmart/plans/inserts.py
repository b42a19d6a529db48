"""Inserts into the star schema tables, enforcing their not-null constraints."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from playmart.errors import RejectedRowsError
from playmart.plans.star import Star
from playmart.runtime import run_concurrently
from playmart.warehouse import Table, TableSpec, Warehouse
from playmart.warehouse.schema import (
    ALL_TABLES,
    QUARANTINE_TABLES,
    STAGING_EVENTS,
    STAGING_SONGS,
)

WriteFn = Callable[[Table, DataFrame], None]


def insert(
    warehouse: Warehouse,
    star: Star,
    spec: TableSpec,
    strict: bool = False,
    write_fn: WriteFn | None = None,
) -> Table:
    """Insert rows into a star schema table, using `write_fn` if given and creating the table if it doesn't exist.

    Rows that violate a not-null constraint are quarantined. With `strict` they raise an error and nothing is written.
    """
    write_fn, df = (
        (write_fn, star.rows(spec))
        if write_fn
        else (Table.append_distinct, star.valid_candidates(spec))
    )
    return _validate_and_write(
        warehouse, star, spec, strict, lambda table: write_fn(table, df)
    )


def insert_new(
    warehouse: Warehouse, star: Star, spec: TableSpec, strict: bool = False
) -> Table:
    """Like `insert`, but append only rows not already in the table. Existing rows and their ids are unchanged."""
    return _validate_and_write(
        warehouse,
        star,
        spec,
        strict,
        lambda table: table.append_new(star.valid_candidates(spec)),
    )


def quarantine(warehouse: Warehouse, star: Star, spec: TableSpec) -> Table:
    """Append a table's distinct rejected rows to its quarantine table, skipping those already quarantined."""
    quarantine_table = warehouse.table(QUARANTINE_TABLES[spec.name])
    quarantine_table.append_new(star.rejects(spec))
    return quarantine_table


def require_valid(star: Star, spec: TableSpec) -> None:
    """Raise RejectedRowsError if any row violates the table's not-null constraints."""
    if spec.name in QUARANTINE_TABLES and (rejected_row := star.rejects(spec).first()):
        missing = (
            " and no ".join(spec.required)
            if rejected_row.violated == "both"
            else rejected_row.violated
        )
        raise RejectedRowsError(f"a row for {spec.name} has no {missing}")


def load_history(
    warehouse: Warehouse, history: Star, specs: Sequence[TableSpec] = ALL_TABLES
) -> None:
    """Append to the staging and star schema tables from already typed events and songs."""
    staging_dfs = {STAGING_EVENTS: history.events, STAGING_SONGS: history.songs}

    def load_table(spec: TableSpec) -> None:
        if spec in staging_dfs:
            warehouse.table(spec).append(staging_dfs[spec])
        else:
            insert(warehouse, history, spec)

    run_concurrently(warehouse.spark, (partial(load_table, spec) for spec in specs))


def _validate_and_write(
    warehouse: Warehouse,
    star: Star,
    spec: TableSpec,
    strict: bool,
    write_fn: Callable[[Table], None],
) -> Table:
    table = warehouse.table(spec)
    actions = [partial(write_fn, table)]
    if strict:
        require_valid(star, spec)
    elif spec.name in QUARANTINE_TABLES:
        actions.append(partial(quarantine, warehouse, star, spec))
    run_concurrently(warehouse.spark, actions)
    return table
