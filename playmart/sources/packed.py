"""Parsers for multi-record files.

A bundle contains concatenated JSON objects with no commas or enclosing array. A compacted file has one line per
source file: `{"file_path":<source path>,"record":<the source object>}`.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.json_text import split_objects
from playmart.functions.text import is_blank
from playmart.sources.files import RawRecords

_RECORD_KEY = ',"record":'
_COMPACTED_LINE = rf'(?s)^\{{"file_path":"(?:[^"\\]++|\\.)*+"{_RECORD_KEY}(.+)\}}\z'


def parse_bundled_records(files: RawRecords) -> RawRecords:
    """Split whole files into one row per JSON object, with its 1-based position as `line_no`.

    Supports single-object files, JSON Lines and bundles. `file_key` distinguishes files with the same path.
    """
    exploded = F.posexplode(split_objects("text")).alias("position", "text")
    records_df = files.rows.withColumn("file_key", F.xxhash64("text")).select(
        "file_path", "file_key", exploded
    )
    records_df = records_df.withColumn(
        "line_no", (F.col("position") + 1).cast("bigint")
    ).drop("position")
    # Repartition so that records from a single large file are parsed in parallel.
    return replace(files, rows=records_df.repartition("file_path", "line_no"))


def encode_compacted_line() -> Column:
    """Encode a (file_path, text) row as one line of a compacted file.

    Valid JSON has line breaks only between tokens, so replacing them does not change any value.
    """
    prefix = F.regexp_replace(F.to_json(F.struct("file_path")), r"\}\z", _RECORD_KEY)
    return F.concat(prefix, F.translate("text", "\r\n", "  "), F.lit("}"))


def parse_compacted_records(lines_df: DataFrame) -> RawRecords:
    """Extract records and source paths from the compacted lines in `text`. Invalid non-blank lines raise an error."""
    record = F.nullif(F.regexp_extract("text", _COMPACTED_LINE, 1), F.lit(""))
    columns = {
        "file_path": F.get_json_object("text", "$.file_path"),
        "line_no": F.lit(1).cast("bigint"),
        "text": F.coalesce(
            record,
            F.raise_error(F.concat(F.lit("not a line of a compacted file: "), "text")),
        ),
    }
    return RawRecords(lines_df.filter(~is_blank("text")).withColumns(columns))
