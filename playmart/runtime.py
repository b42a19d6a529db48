"""Helpers for multi-step jobs: scratch space, reuse of intermediate results and concurrent writes."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from playmart.paths import SharedPath, WorkFolder

T = TypeVar("T")


def scratch_folder(spark: SparkSession, label: str) -> WorkFolder:
    """A new folder under `spark.checkpoint.dir` that lasts as long as the application."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="playmart-"))
        checkpoint_dir = sc.getCheckpointDir()
    folder = WorkFolder(SharedPath(spark, checkpoint_dir), f"playmart-{label}")
    folder.remove_at_exit()
    return folder


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to scratch space as Parquet and read them back.

    The result survives executor loss, has no lineage, and gives Spark accurate size statistics for join planning.
    """
    target = scratch_folder(rows.sparkSession, label) / "rows"
    rows.write.parquet(target.uri)
    return rows.sparkSession.read.schema(rows.schema).parquet(target.uri)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def setting_at_most(spark: SparkSession, name: str, limit: int) -> Iterator[None]:
    """Temporarily cap a numeric session config value at `limit`."""
    original_value = int(spark.conf.get(name))
    if original_value <= limit:
        yield
        return
    spark.conf.set(name, limit)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def repartition_if_needed(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` if there are at most half as many partitions as cores. Use before costly per-row work."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.rdd.getNumPartitions() * 2 > parallelism
        else rows.repartition(parallelism, *keys)
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently to make use of otherwise idle cores.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


def sql_string_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literal_rows(
    spark: SparkSession, rows: Sequence[tuple], **columns: str
) -> DataFrame:
    """Create a small DataFrame of constants, such as report labels. The rows are embedded in the query plan."""
    values = {name: [row[index] for row in rows] for index, name in enumerate(columns)}
    return spark.createDataFrame(pa.table(values), to_ddl(columns))
