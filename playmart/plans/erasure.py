"""Account erasure across all warehouse tables that contain user ids."""

from __future__ import annotations

import datetime as dt
import re
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.ingest.staging import LOAD_ERRORS
from playmart.operators.joins import MAX_BROADCAST_HASHES, skew_join, union_all
from playmart.runtime import run_concurrently, literal_rows, materialize
from playmart.streaming.runner import REPLAYS
from playmart.warehouse import Table, Warehouse


def find_dormant_users(events: DataFrame, since: dt.date) -> DataFrame:
    """Return the `user_id` of each account with no events delivered on or after `since`."""
    last_seen = (
        events.dropna(subset="userid")
        .groupBy("userid")
        .agg(F.max("log_day").alias("last_day"))
    )
    return last_seen.filter(F.col("last_day") < since).select(
        F.col("userid").alias("user_id")
    )


def erase_accounts(
    warehouse: Warehouse, accounts: DataFrame, user_key: str = "userId"
) -> DataFrame:
    """Delete all rows for any number of `user_id`s and return (table_name, user_id, rows_before, rows_after).

    Covers staging, star schema and quarantine tables, as well as those of other jobs. A rejected raw record is
    attributed to the first id found under `user_key`. Other rows, including those without a user, keep their values,
    ids and layout. Each table is replaced atomically and only if needed, so an interrupted erasure is safe to rerun.
    Complete interrupted loads first. `find_residual_copies` lists folders from earlier runs that must also be deleted.
    """
    accounts = materialize(
        accounts.select(F.col("user_id").cast("bigint").alias("_user")).distinct(),
        "accounts",
    )
    user_cols = {
        table: user_col
        for table in warehouse.tables()
        if (user_col := _user_id_column(table, user_key)) is not None
    }
    can_broadcast = accounts.count() <= MAX_BROADCAST_HASHES

    def count_rows(output_col: str) -> DataFrame:
        empty_df = literal_rows(
            warehouse.spark, [], table_name="string", _user="bigint"
        )
        dfs = (
            warehouse.open(table.spec)
            .read_files()
            .select(F.lit(table.spec.name).alias("table_name"), user_col)
            for table, user_col in user_cols.items()
        )
        return materialize(
            union_all([empty_df, *dfs])
            .groupBy(empty_df.columns)
            .agg(F.count("*").alias(output_col)),
            output_col,
        )

    def rewrite_table(table: Table) -> None:
        df = table.read_files().select("*", user_cols[table])
        if can_broadcast:
            # A broadcast join avoids a shuffle, so the remaining rows keep their partitions and buckets.
            warehouse.replace(
                table.spec,
                df.join(F.broadcast(accounts), "_user", "left_anti"),
                Table.append_placed,
            )
        else:
            warehouse.replace(
                table.spec, skew_join(df, accounts, ["_user"], "left_anti")
            )

    counts_before = count_rows("rows_before")
    affected = {
        name
        for (name,) in counts_before.join(accounts, "_user")
        .select("table_name")
        .distinct()
        .collect()
    }
    # A staging table also stores the raw text of the records that its loads rejected.
    tables_to_rewrite = [
        table
        for table in user_cols
        if table.spec.name in affected or _has_hidden_partitions(table)
    ]
    run_concurrently(
        warehouse.spark, (partial(rewrite_table, table) for table in tables_to_rewrite)
    )
    warehouse.remove_replaced()

    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("rows_before", "rows_after")
    ]
    return (
        union_all([counts_before, count_rows("rows_after")])
        .groupBy("table_name", F.col("_user").alias("user_id"))
        .agg(*totals)
    )


def find_residual_copies(warehouse: Warehouse) -> list[str]:
    """List folders outside the tables that may still contain erased accounts: old versions, stream replays and models.

    The library never deletes the output of an earlier run, so erasure is complete only once you have removed them.
    """
    artifact_folders = (warehouse.folder / name for name in (REPLAYS, "models"))
    return [
        *warehouse.unused_folders(),
        *(folder.uri for folder in artifact_folders if folder.exists()),
    ]


def _user_id_column(table: Table, user_key: str) -> Column | None:
    """Return an expression for each row's user id, or None if the table has no user ids."""
    if table.spec.name == LOAD_ERRORS.name:
        raw_user_id = F.regexp_extract(
            "raw_text", rf'(?i)"{re.escape(user_key)}"\s*:[\s"]*([+-]?[0-9]+)', 1
        )
        return raw_user_id.try_cast("bigint").alias("_user")
    id_cols = [name for name in ("user_id", "userid") if name in table.spec.columns]
    return F.col(id_cols[0]).cast("bigint").alias("_user") if id_cols else None


def _has_hidden_partitions(table: Table) -> bool:
    return any(
        "=" in name and name != table.spec.shown_part
        for name in table.folder.parent.names()
    )
