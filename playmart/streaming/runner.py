"""Run streaming jobs that read tables from a data directory and write to a warehouse."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playmart.errors import SourceError
from playmart.paths import SharedPath
from playmart.runtime import materialize, setting_at_most
from playmart.sources.dataset import SCHEMAS, Dataset
from playmart.sources.files import file_stream
from playmart.warehouse import Table, Warehouse
from playmart.warehouse.ledger import Ledger

# Split a backlog across several micro-batches so that an interruption does not lose all progress.
CATCH_UP_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
# Warehouse subdirectory for copies of single-file sources.
REPLAYS = "_replays"

_POLL_SECONDS = 2


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and its micro-batch handler.

    The checkpoint is stored under `name` with the `target` table, so dropping that table resets the stream.
    `apply_batch` also receives a batch label that is stable across retries. Streams with little state should set
    `state_partitions`; otherwise each batch writes a state file per shuffle partition.
    """

    target: Table
    name: str
    stream: DataFrame
    apply_batch: Callable[[DataFrame, str], None]
    output_mode: str = "append"
    state_partitions: int | None = None

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. '5 minutes'), or with `availableNow` if it is unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation",
                (self.target.ledger.folder / f"checkpoints/{self.name}").uri,
            )
            .foreachBatch(
                lambda batch_df, batch_id: self.apply_batch(
                    batch_df, f"{self.name}-{batch_id}"
                )
            )
            .trigger(**trigger)
        )
        if self.state_partitions is None:
            return writer.start()
        # A query copies the session config at startup, so a temporary override is enough.
        with setting_at_most(
            self.stream.sparkSession,
            "spark.sql.shuffle.partitions",
            self.state_partitions,
        ):
            return writer.start()


def run_jobs(jobs: Sequence[StreamJob], every: str | None = None) -> None:
    """Run jobs concurrently from their checkpoints. If one fails, stop them all."""
    queries = []
    try:
        queries.extend(job.start(every) for job in jobs)
        active_queries = queries
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


class StreamRunner:
    """Streams from a data directory until the backlog is processed or, if `every` is set, until stopped."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        warehouse_dir: str | None = None,
        every: str | None = None,
    ):
        self.dataset = Dataset(spark, data_dir)
        self.warehouse = Warehouse(spark, warehouse_dir)
        self.every = every

    def stream(self, table_name: str, columns: Sequence[str] = ()) -> DataFrame:
        """Read a table as a file stream. Pass the required `columns`, since `foreachBatch` cannot prune the scan."""
        df = self.dataset.table(table_name).selectExpr(
            *dict.fromkeys(columns or SCHEMAS[table_name])
        )
        source_path = SharedPath(
            self.dataset.spark, self.dataset.location(table_name)
        ).absolute()
        is_folder = source_path.is_folder()
        if self.every and not is_folder:
            raise SourceError(
                f"{source_path.uri} is a single file; only a folder can be followed at an interval"
            )
        self._stay_with(table_name, uri=source_path.uri, is_folder=is_folder)
        input_dir = (
            source_path if is_folder else self._in_pieces(table_name, source_path, df)
        )
        backlog_batch_size = min(
            math.ceil(input_dir.count_files() / CATCH_UP_BATCHES), MAX_FILES_PER_BATCH
        )
        files_per_batch = (
            MAX_FILES_PER_BATCH if self.every else max(backlog_batch_size, 1)
        )
        return file_stream(self.dataset.spark, df.schema, files_per_batch).parquet(
            input_dir.uri
        )

    def run(self, *jobs: StreamJob) -> None:
        run_jobs(jobs, self.every)

    def _stay_with(self, table_name: str, **source_metadata) -> None:
        """Register a table's source on first use and raise if it later changes.

        Checkpoints are tied to one source. Switching sources would mix rows from both in the target tables.
        """
        source_ledger = Ledger(self.warehouse.folder / "_sources")
        if table_name not in source_ledger:
            source_ledger.record(table_name, **source_metadata)
        elif source_ledger[table_name] != source_metadata:
            kind = "folder" if source_ledger[table_name]["is_folder"] else "file"
            raise SourceError(
                f"this warehouse follows the {kind} {source_ledger[table_name]['uri']}; use a new one for others"
            )

    def _in_pieces(
        self, table_name: str, source_path: SharedPath, df: DataFrame
    ) -> SharedPath:
        """Copy a single-file table into part files and return their directory.

        A file stream cannot split one file across batches. If the source has changed since the last copy, its new
        rows are appended as additional part files.
        """
        schema_hash = hashlib.sha256(df.schema.json().encode()).hexdigest()[:8]
        copy_ledger = Ledger(
            self.warehouse.folder / f"{REPLAYS}/{table_name}-{schema_hash}"
        )
        parts_dir = copy_ledger.folder / "rows"
        file_stats = {
            "size": source_path.size(),
            "modified_ms": source_path.modified_ms(),
        }
        if copy_ledger.latest() == file_stats:
            return parts_dir
        if parts_dir.exists():
            copied_df = df.sparkSession.read.schema(df.schema).parquet(parts_dir.uri)
            if not copied_df.exceptAll(df).isEmpty():
                raise SourceError(
                    f"{source_path.uri} has lost rows that were streamed already; use a new warehouse"
                )
            df = materialize(df.exceptAll(copied_df), "gained-rows")
        n_files = CATCH_UP_BATCHES * df.sparkSession.sparkContext.defaultParallelism
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_files)).parquet(
            parts_dir.uri, mode="append"
        )
        copy_ledger.record_next(**file_stats)
        return parts_dir
