"""Rewrite selected partitions of a table from their existing rows, for example during a backfill.

An overwrite that fails mid-commit loses data, so the new rows are first staged alongside the table and then
copied in. If the copy is interrupted, the next writer retries it before doing anything else.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame

from playmart.paths import WorkFolder
from playmart.runtime import to_ddl
from playmart.warehouse.table import Table


class PartitionRewriter:
    """Rewrites table partitions. On construction, it completes any revision left unfinished by an earlier run."""

    def __init__(self, table: Table):
        self.table = table
        self._drafts = table.ledger.folder / "drafts"
        for draft_name in self._drafts.names():
            label = draft_name.rpartition("-")[0]
            if f"{label}.drafted" in table.ledger and not self.has_revision(label):
                self._publish(label)

    def has_revision(self, label: str) -> bool:
        return f"{label}.published" in self.table.ledger

    def revise(
        self, df: DataFrame, partitions: Collection = (), label: str | None = None
    ) -> None:
        """Overwrite the partitions present in `df` with its rows.

        If `partitions` is given, those that receive no rows are truncated, and rows outside them raise `ValueError`.
        A revision with a `label` is applied at most once, which makes additive merges idempotent.
        """
        label = label or uuid.uuid4().hex
        if self.has_revision(label):
            return
        spec = self.table.spec
        draft = WorkFolder(self._drafts, label)
        df.select(*spec.inputs).write.parquet((draft / "rows").uri)
        staged_partitions = self._partitions_in(draft.name) if partitions else set()
        if unexpected := staged_partitions.difference(partitions):
            raise ValueError(
                f"the revision would overwrite partition {min(unexpected)} of {spec.name} unasked"
            )
        empty_partitions = sorted(
            str(value) for value in partitions if value not in staged_partitions
        )
        self.table.ledger.record(
            f"{label}.drafted", draft=draft.name, emptied=empty_partitions
        )
        self._publish(label)
        draft.remove()

    def _publish(self, label: str) -> None:
        revision = self.table.ledger[f"{label}.drafted"]
        self.table.overwrite(self._read_draft(revision["draft"]))
        for value in revision["emptied"]:
            self.table.empty_partition(value)
        self.table.ledger.record(f"{label}.published")

    def _partitions_in(self, draft_name: str) -> set:
        spec = self.table.spec
        partitions_df = (
            spec.with_derived(self._read_draft(draft_name))
            .select(spec.partition_by[0])
            .distinct()
        )
        return {value for (value,) in partitions_df.collect()}

    def _read_draft(self, name: str) -> DataFrame:
        return self.table.spark.read.schema(to_ddl(self.table.spec.inputs)).parquet(
            (self._drafts / name / "rows").uri
        )
