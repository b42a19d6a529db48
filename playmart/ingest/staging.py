"""Staging table loaders. Depending on the loader and mode, an invalid record rejects the record, file or whole load."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.errors import RejectedRowsError
from playmart.operators.joins import skew_join, union_all
from playmart.runtime import materialize
from playmart.sources.delivery import SongFiles
from playmart.sources.records import (
    REJECTED,
    SKIPPED,
    Source,
    accepted,
    hidden_file_errors,
)
from playmart.warehouse import Table, TableSpec, Warehouse
from playmart.warehouse.schema import STAGING_SONGS

LOAD_ERRORS = TableSpec(
    "load_errors",
    {
        "dataset": "string",
        "file_path": "string",
        "line_no": "bigint",
        "column_name": "string",
        "reason": "string",
        "raw_text": "string",
    },
)

REFUSED_FILES = TableSpec(
    "refused_files",
    {
        "file_path": "string",
        "n_records": "bigint",
        "n_rejected": "bigint",
        "first_bad_line": "bigint",
    },
)


def parse_and_validate(
    warehouse: Warehouse, source: Source, strict: bool = False
) -> DataFrame:
    """Parse a source once and return its valid rows.

    Rejected records are written to the error table. In `strict` mode, raise before any table is written instead.
    """
    parsed = materialize(source.parse(), f"parsed-{source.dataset}")
    _quarantine(warehouse, source.errors(parsed), strict)
    return accepted(parsed)


def parse_and_validate_songs(
    warehouse: Warehouse, files: SongFiles, strict: bool = False
) -> DataFrame:
    """Run `parse_and_validate` on a catalogue delivery, listing and parsing one part at a time."""
    return union_all(
        [
            parse_and_validate(warehouse, files.source(part), strict)
            for part in files.parts()
        ]
    )


def load_records(
    warehouse: Warehouse,
    source: Source,
    strict: bool = False,
    load_id: str | None = None,
) -> Table:
    """Append a source's valid records, including duplicates, to its staging table and quarantine the invalid ones.

    Normally each record is read, parsed and written once, without caching or shuffling log lines. A strict load,
    or one that resumes a `load_id`, must scan all records before writing, so it materializes them first.
    """
    table = warehouse.table(source.spec)
    load_id = load_id or new_load_id()
    if strict or table.has_begun(load_id):
        table.append_once(parse_and_validate(warehouse, source, strict), load_id)
    else:
        parsed = table.append_parts(source.parse(), load_id)
        warehouse.table(LOAD_ERRORS).append_new(source.errors(parsed))
    return table


def load_songs(
    warehouse: Warehouse,
    files: SongFiles,
    strict: bool = False,
    load_id: str | None = None,
) -> Table:
    """Load a catalogue delivery as `load_records` does, listing and committing its parts sequentially.

    The parts are saved in the ledger, so a resumed `load_id` reuses the same split and skips completed parts.
    """
    table, load_id = warehouse.table(STAGING_SONGS), load_id or new_load_id()
    if f"{load_id}.parts" not in table.ledger:
        table.ledger.record(
            f"{load_id}.parts",
            **{f"{load_id}.{n}": part for n, part in enumerate(files.parts())},
        )
    parts = table.ledger[f"{load_id}.parts"]
    pending_ids = [
        part_id for part_id in parts if f"{part_id}.staged" not in table.ledger
    ]
    validated = {
        part_id: parse_and_validate(warehouse, files.source(parts[part_id]), strict)
        for part_id in pending_ids
        if strict
    }
    for part_id in pending_ids:
        if strict:
            table.append_once(validated[part_id], part_id)
        else:
            load_records(warehouse, files.source(parts[part_id]), load_id=part_id)
        table.ledger.record(f"{part_id}.staged")
    return table


def new_load_id() -> str:
    return f"load-{uuid.uuid4().hex[:12]}"


def load_valid_files(warehouse: Warehouse, source: Source) -> DataFrame:
    """Load only fully valid files, record the rejected ones for redelivery, and return a per-file report.

    The Parquet files store row lineage in two extra columns that are not in the declared schema. These let a
    rerun skip lines that are already loaded, and let the report count the rows actually written.
    """
    table = warehouse.table(source.spec)
    parsed = materialize(source.parse(), f"parsed-{source.dataset}")
    lines = source.raw.locate(parsed, parsed)
    file_summary = materialize(_summarise_file_validation(lines), "file-verdicts")
    rejected_files = file_summary.filter(~F.col("committed"))
    warehouse.table(REFUSED_FILES).append_new(rejected_files)
    report_hidden_files(warehouse, source.dataset, source.raw.hidden_files)

    valid_df = skew_join(
        accepted(lines), rejected_files.select("file_path"), ["file_path"], "left_anti"
    )
    if table.has_files():
        valid_df = valid_df.join(
            _read_row_lineage(table), ["file_path", "line_no"], "left_anti"
        )
    valid_df.select(*source.spec.columns, "file_path", "line_no").write.parquet(
        table.folder.uri, mode="append"
    )
    loaded_counts = (
        _read_row_lineage(table)
        .groupBy("file_path")
        .agg(F.count("*").alias("rows_loaded"))
    )
    return file_summary.join(loaded_counts, "file_path", "left").fillna(
        {"rows_loaded": 0}
    )


def load_bundles(
    warehouse: Warehouse, source: Source, strict: bool = False
) -> DataFrame:
    """Load the fully valid files of a `bundled` source. In `strict` mode, any rejected file aborts the load.

    Returns the loaded rows with their file path and `object_no`. The error table stores that number as `line_no`.
    """
    parsed = materialize(source.parse(), "parsed-bundles")
    join_keys = ["file_path", "file_key"]
    _quarantine(warehouse, source.errors(parsed), strict)
    rejected_files = (
        parsed.filter(F.col("verdict") == REJECTED).select(join_keys).distinct()
    )
    valid_df = skew_join(accepted(parsed), rejected_files, join_keys, "left_anti")
    warehouse.table(source.spec).append(valid_df)
    return valid_df.select(
        "file_path", F.col("line_no").alias("object_no"), *source.spec.columns
    )


def report_hidden_files(
    warehouse: Warehouse, dataset: str, paths: Sequence[str]
) -> None:
    """Record hidden files, which a load skips because of their names, in the error table."""
    if paths:
        errors = hidden_file_errors(warehouse.spark, paths).withColumn(
            "dataset", F.lit(dataset)
        )
        warehouse.table(LOAD_ERRORS).append_new(errors)


def _quarantine(warehouse: Warehouse, errors: DataFrame, strict: bool) -> None:
    if not strict:
        warehouse.table(LOAD_ERRORS).append_new(errors)
    elif error := errors.orderBy("file_path", "line_no").first():
        column_suffix = f" in {error.column_name}" if error.column_name else ""
        raise RejectedRowsError(
            f"{error.file_path}, line {error.line_no}: {error.reason}{column_suffix}"
        )


def _summarise_file_validation(lines: DataFrame) -> DataFrame:
    is_rejected = F.col("verdict") == REJECTED
    return lines.groupBy("file_path").agg(
        F.count_if(F.col("verdict") != SKIPPED).alias("n_records"),
        F.count_if(is_rejected).alias("n_rejected"),
        F.min(F.when(is_rejected, F.col("line_no"))).alias("first_bad_line"),
        (F.count_if(is_rejected) == 0).alias("committed"),
    )


def _read_row_lineage(table: Table) -> DataFrame:
    return table.spark.read.schema("file_path string, line_no bigint").parquet(
        table.folder.uri
    )
