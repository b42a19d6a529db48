"""Load raw JSON into the staging tables, then populate the star schema from staging."""

from __future__ import annotations

import logging
import time
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.ingest.staging import (
    LOAD_ERRORS,
    REFUSED_FILES,
    load_records,
    load_songs,
    new_load_id,
)
from playmart.plans.inserts import insert
from playmart.plans.star import Star
from playmart.quality.validation import summary, count_table_rows
from playmart.runtime import run_concurrently, literal_rows
from playmart.sources.delivery import Delivery
from playmart.warehouse import Table, TableSpec, Warehouse
from playmart.warehouse.admin import reset
from playmart.warehouse.ledger import Ledger
from playmart.warehouse.schema import (
    QUARANTINE_TABLES,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
)

log = logging.getLogger(__name__)

STAGING_STEPS = (STAGING_EVENTS, STAGING_SONGS)
STEPS = (*STAGING_STEPS, *STAR_TABLES)


class LoadPipeline:
    """A resumable seven-step load in which each step appends to one table and commits independently.

    Star tables are built from all staged data without deduplicating against existing rows, so a second load without
    a reset creates duplicates. Rerunning with the same `load_id` is idempotent: it runs only the pending steps and
    leaves the tables unchanged once all have committed. With `strict`, a rejected row fails the load at that step.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        delivery: Delivery,
        load_id: str | None = None,
        strict: bool = False,
    ):
        self.warehouse = warehouse
        self.load_id = load_id or new_load_id()
        self.strict = strict
        self._delivery = delivery
        self._done = f"{self.load_id}.done"

    def run(self, in_order: bool = False) -> None:
        """Run one load attempt. Star tables are written concurrently unless `in_order` or `strict` is set."""
        attempt = self._begin_attempt()
        log.info("%s: attempt %d", self.load_id, attempt)
        serial_steps = STEPS if in_order or self.strict else STAGING_STEPS
        for spec in serial_steps:
            self._run_step(spec, attempt)
        run_concurrently(
            self.warehouse.spark,
            (
                partial(self._run_step, spec, attempt)
                for spec in STEPS[len(serial_steps) :]
            ),
        )

    def progress(self) -> DataFrame:
        """Return each step with the attempt that committed it (null if pending) and its table's row count."""
        attempts = [
            (spec.name, self._committing_attempt(self.warehouse.table(spec)))
            for spec in STEPS
        ]
        attempts_df = literal_rows(
            self.warehouse.spark, attempts, table_name="string", attempt="int"
        )
        steps_df = count_table_rows(self.warehouse, STEPS).join(
            attempts_df, "table_name"
        )
        return steps_df.select(
            F.col("table_no").alias("step_no"), "table_name", "attempt", "n_rows"
        )

    def _begin_attempt(self) -> int:
        attempt_ledger = Ledger(self.warehouse.folder / "_attempts")
        attempt = 1
        while f"{self.load_id}.{attempt}" in attempt_ledger:
            attempt += 1
        attempt_ledger.record(f"{self.load_id}.{attempt}")
        return attempt

    def _committing_attempt(self, table: Table) -> int | None:
        return (
            table.ledger[self._done]["attempt"] if self._done in table.ledger else None
        )

    def _run_step(self, spec: TableSpec, attempt: int) -> None:
        table = self.warehouse.table(spec)
        if self._done in table.ledger:
            return
        start_time = time.monotonic()
        if spec is STAGING_EVENTS:
            load_records(self.warehouse, self._delivery.logs, self.strict, self.load_id)
        elif spec is STAGING_SONGS:
            load_songs(
                self.warehouse, self._delivery.song_files, self.strict, self.load_id
            )
        else:
            insert(
                self.warehouse,
                Star.of_staging(self.warehouse),
                spec,
                self.strict,
                self._write,
            )
        table.ledger.record(self._done, attempt=attempt)
        log.info(
            "%s: wrote %s in %.1f s",
            self.load_id,
            spec.name,
            time.monotonic() - start_time,
        )

    def _write(self, table: Table, df: DataFrame) -> None:
        table.append_once(df, self.load_id)


def refresh(
    warehouse: Warehouse, delivery: Delivery, strict: bool = False
) -> DataFrame:
    """Reset the warehouse, load the delivery and return the validation summary. A failed stage aborts the refresh.

    Also drops the error and quarantine tables from earlier loads. The fact table keeps its existing layout.
    """
    for spec in (LOAD_ERRORS, REFUSED_FILES, *QUARANTINE_TABLES.values()):
        warehouse.drop(spec)
    reset(
        warehouse,
        warehouse.open(SONGPLAYS).spec if warehouse.exists(SONGPLAYS) else SONGPLAYS,
    )
    LoadPipeline(warehouse, delivery, strict=strict).run()
    return summary(warehouse)
