"""Compact single-record files into a few JSON Lines files, so later loads avoid opening millions of small files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from playmart.functions.aggregates import total
from playmart.functions.json_text import (
    JSON_OBJECT_SCHEMA,
    extract_string_fields,
    with_json_object,
)
from playmart.functions.text import is_blank
from playmart.runtime import cached
from playmart.sources.files import RawRecords
from playmart.sources.packed import encode_compacted_line, parse_compacted_records
from playmart.warehouse import TableSpec, Warehouse

TARGET_FILE_BYTES = 256 * 1024 * 1024
MIN_RECORDS_PER_FILE = 1_000

COMPACTED_SONGS = TableSpec("compacted_songs", {"line": "string"}, file_format="text")
UNCOMPACTED_FILES = TableSpec(
    "uncompacted_files", {"file_path": "string", "reason": "string"}
)


def compact(
    warehouse: Warehouse, files: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Overwrite the compacted output with the (file_path, text) rows that contain exactly one JSON object.

    All other files are recorded in `uncompacted_files`. Field types and lengths are not validated here.
    """
    parsed = with_json_object(
        files, "text", StructType().add("song_id", StringType()), "record"
    )
    with cached(
        parsed.select(
            "file_path", "text", F.col("record").isNotNull().alias("is_object")
        )
    ) as parsed:
        valid_files = parsed.filter("is_object")
        n_records, n_bytes = valid_files.agg(
            F.count("*"), total(F.octet_length("text"))
        ).first()
        target_partitions = max(
            math.ceil(n_bytes / target_bytes),
            warehouse.spark.sparkContext.defaultParallelism,
        )
        n_files = max(1, min(target_partitions, n_records // MIN_RECORDS_PER_FILE))
        lines = valid_files.repartition(n_files, "file_path").select(
            encode_compacted_line().alias("line")
        )
        warehouse.table(COMPACTED_SONGS).overwrite(lines)

        reason = F.when(is_blank("text"), "blank").otherwise("malformed")
        warehouse.replace(
            UNCOMPACTED_FILES,
            parsed.filter("NOT is_object").withColumn("reason", reason),
        )


def read_compacted(warehouse: Warehouse) -> RawRecords:
    """Read the compacted records with their source paths and `output_file`, ready for `Source.songs`."""
    lines = warehouse.open(COMPACTED_SONGS).read_files()
    return parse_compacted_records(
        lines.selectExpr("line AS text", "_metadata.file_name AS output_file")
    )


def build_compaction_index(compacted: RawRecords) -> DataFrame:
    """Build an index of each compacted record's source path, key count, song id, title and output file."""
    keys = F.array_distinct(F.map_keys(F.from_json("text", JSON_OBJECT_SCHEMA)))
    return compacted.rows.select(
        "file_path",
        F.size(keys).alias("n_keys"),
        *extract_string_fields("text", ["song_id", "title"]),
        "output_file",
    )
