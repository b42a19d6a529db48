"""Strict JSON parsing with Spark's built-in parser."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StringType, StructType

from playmart.functions.text import is_blank
from playmart.runtime import sql_string_literal

# Accepts arbitrary keys. Strings are unescaped; other values are returned as JSON text.
JSON_OBJECT_SCHEMA = MapType(StringType(), StringType())

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_broken_",
}
_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NON_NUMBER_PATTERN = rf'"{_STRING_CONTENT_PATTERN}"|[^"0-9-]++'
_NUMBER_LIKE_PATTERN = "[0-9-][0-9.eE+-]"
# Spark's parser rejects records containing a longer number.
_MAX_NUMBER_LENGTH = 1_000
# Randomly generated to avoid collisions with record content.
_SENTINEL = secrets.token_hex(8)


def with_json_object(
    df: DataFrame, text: str, record_schema: DataType, output_col: str
) -> DataFrame:
    """Parse `text` into `output_col` using `record_schema`. The result is null unless it is exactly one JSON object.

    `from_json` ignores anything after the first value. To detect trailing content, the text is wrapped in an
    envelope and followed by a sentinel key, which is parsed as the next key only if there is no trailing content.
    """
    envelope = F.concat(
        F.lit('{"members":{"record":'),
        _quote_long_numbers(F.col(text)),
        F.lit(f',"{_SENTINEL}":null}}}}'),
    )
    envelope_schema = (
        StructType()
        .add("members", MapType(StringType(), record_schema))
        .add("_broken_", StringType())
    )
    is_single_object = f"{output_col}._broken_ IS NULL AND map_keys({output_col}.members) = array('record', '{_SENTINEL}')"
    # explode blocks predicate pushdown, which would otherwise duplicate the from_json call in each filter.
    df = df.withColumn(
        output_col,
        F.explode(
            F.array(F.from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS))
        ),
    )
    return df.withColumn(
        output_col,
        F.expr(f"CASE WHEN {is_single_object} THEN {output_col}.members['record'] END"),
    )


def raw_json_value_sql(text: str, key: str, subpath: str | None = None) -> str:
    """Build SQL to extract `key`, or a `subpath` within it, from JSON column `text`, preserving numbers verbatim.

    `from_json` alone parses numbers as doubles, which turns 1.50 into 1.5 and loses precision. To avoid that,
    numbers are converted to sentinel-prefixed strings before parsing and restored afterwards.
    """
    next_number_pattern = rf"\G((?:{_NON_NUMBER_PATTERN})*+)({_NUMBER_LIKE_PATTERN}*+)"
    tagged_json = f"""regexp_replace({text}, {sql_string_literal(next_number_pattern)}, '$1"{_SENTINEL}$2"')"""
    field = "`" + key.replace("`", "``") + "`"
    value = json_path_sql(
        f"from_json({tagged_json}, {sql_string_literal(f'{field} string')}).{field}",
        subpath,
    )
    return f"""regexp_replace({value}, '"?{_SENTINEL}([^"]*)"?', '$1')"""


def json_path_sql(value: str, path: str | None) -> str:
    """Build SQL to extract `path` from a JSON value, or return the value unchanged if no path is given."""
    return f"get_json_object({value}, {sql_string_literal(path)})" if path else value


def split_objects(text: Column | str) -> Column:
    """Split concatenated JSON objects wherever `{` follows `}` outside a string.

    In valid JSON this occurs only between top-level objects. The chunks cover the entire input, so
    anything other than a sequence of objects produces at least one chunk that is not an object.
    """
    chunk_pattern = (
        rf'(?s)(?:"{_STRING_CONTENT_PATTERN}"?|[^"}}]++|\}}(?![ \t\r\n]*+\{{))*+\}}?'
    )
    return F.filter(
        F.regexp_extract_all(text, F.lit(chunk_pattern), 0),
        lambda chunk: ~is_blank(chunk),
    )


def extract_string_fields(text: Column | str, keys: list[str]) -> list[Column]:
    """Extract each key from a JSON object, returning null for missing or non-string values.

    `from_json` does not distinguish 12 from "12", so strings are first tagged with a prefix no other value can have.
    """
    tagged_json = _quote_long_numbers(
        F.regexp_replace(text, f'"({_STRING_CONTENT_PATTERN})"', '"~$1"')
    )
    parsed = F.from_json(
        tagged_json, ", ".join(f"`~{key}` string" for key in keys), _STRICT_JSON_OPTIONS
    )
    values = {key: parsed[f"~{key}"] for key in keys}
    return [
        F.when(value.startswith("~"), F.substr(value, F.lit(2))).alias(key)
        for key, value in values.items()
    ]


def _quote_long_numbers(text: Column) -> Column:
    """Quote valid numbers that exceed the parser's length limit. Short inputs skip the regex entirely."""
    number_boundary = "(?![0-9.eE+-])"
    skip_pattern = f"{_NON_NUMBER_PATTERN}|{_NUMBER_LIKE_PATTERN}{{0,{_MAX_NUMBER_LENGTH - 1}}}+{number_boundary}"
    number_pattern = rf"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?{number_boundary}(?!\s*+:)"
    quoted = F.regexp_replace(
        text, rf"\G((?:{skip_pattern})*+)({number_pattern})", '$1"$2"'
    )
    return F.when(F.octet_length(text) > _MAX_NUMBER_LENGTH, quoted).otherwise(text)
