"""Parse raw JSON records into typed staging rows, each with a validation status.

Blank records are skipped. A record is rejected as 'malformed' unless it is exactly one JSON object. Otherwise, the
first invalid column determines the rejection reason: 'too_long' or 'bad_number'. Missing keys, JSON nulls and empty
strings in numeric columns become nulls, not errors. Numbers may be quoted, and non-string values in text columns are
kept as JSON text. A byte-order mark before a record is ignored in both files and archives.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from playmart.functions.json_text import (
    json_path_sql,
    raw_json_value_sql,
    with_json_object,
)
from playmart.functions.numbers import INTEGRAL_DECIMAL_TYPE, round_whole
from playmart.functions.text import MAX_TEXT_BYTES, is_blank, strip_bom
from playmart.operators.joins import union_all
from playmart.runtime import literal_rows, sql_string_literal
from playmart.sources.files import RawRecords
from playmart.sources.mapping import JsonPath
from playmart.warehouse.schema import STAGING_EVENTS, STAGING_SONGS, TableSpec

ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"

_INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
_NUMBER_PATTERN = r"^ *[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


@dataclass(frozen=True)
class Source:
    """A dataset's raw records and the mapping from its staging columns to JSON paths."""

    dataset: str
    spec: TableSpec
    paths: dict[str, JsonPath]
    raw: RawRecords

    @classmethod
    def logs(cls, raw: RawRecords, mapping: Sequence[str]) -> Source:
        """Create a log source, mapping JSON paths to columns by position."""
        columns = STAGING_EVENTS.columns
        if len(mapping) != len(columns):
            raise ValueError(
                f"the mapping has {len(mapping)} paths for {len(columns)} columns"
            )
        return cls(
            "log", STAGING_EVENTS, dict(zip(columns, map(JsonPath.parse, mapping))), raw
        )

    @classmethod
    def songs(cls, raw: RawRecords, dataset: str = "song") -> Source:
        """Create a song catalogue source, mapping JSON keys to columns by name."""
        return cls(
            dataset,
            STAGING_SONGS,
            {name: JsonPath(name) for name in STAGING_SONGS.columns},
            raw,
        )

    @property
    def keys(self) -> list[str]:
        """The distinct top-level JSON keys that the load reads."""
        return list(dict.fromkeys(path.key for path in self.paths.values()))

    def parse(self) -> DataFrame:
        """Parse and validate each record, replacing its text with the staging columns and `verdict`.

        Rejected records also have `reason`, `column_name` and `raw_text`. Supports streaming DataFrames.
        """
        keys, types = self.keys, self.spec.columns
        fields = [
            _FieldParser(name, types[name], path, keys.index(path.key))
            for name, path in self.paths.items()
        ]
        # Use positional names because JSON keys are case-sensitive and Spark field names are not.
        positional_schema = _string_schema(
            [f"key_{index}" for index in range(len(keys))]
        )
        malformed = F.when(
            F.col("_record").isNull() & ~is_blank("text"),
            F.expr(_error_struct_sql(None, "malformed")),
        )
        stripped_df = self.raw.rows.withColumn("text", strip_bom(F.col("text")))
        validated_df = (
            with_json_object(stripped_df, "text", _string_schema(keys), "_record")
            .withColumn("_record", F.col("_record").cast(positional_schema))
            .selectExpr(
                "*", *(f"{field.first_value} AS {field.name}" for field in fields)
            )
            .withColumns({field.name: field.final_value() for field in fields})
            .withColumn(
                "_fault",
                F.coalesce(
                    malformed, F.expr(f"coalesce({', '.join(f.fault for f in fields)})")
                ),
            )
        )
        return validated_df.selectExpr(
            "* EXCEPT (text, _record, _fault)",
            f"IF(_fault IS NOT NULL, '{REJECTED}', IF(_record IS NULL, '{SKIPPED}', '{ACCEPTED}')) AS verdict",
            "_fault.*",
            "IF(_fault IS NOT NULL, text, NULL) AS raw_text",
        )

    def errors(self, parsed_df: DataFrame) -> DataFrame:
        """Return error rows, with file path and line number, for rejected records and unread hidden files."""
        errors_df = self.raw.locate(
            parsed_df.filter(F.col("verdict") == REJECTED), parsed_df
        )
        if self.raw.hidden_files:
            errors_df = union_all(
                [
                    errors_df,
                    hidden_file_errors(parsed_df.sparkSession, self.raw.hidden_files),
                ]
            )
        dataset = F.lit(self.dataset).alias("dataset")
        return errors_df.select(
            dataset, "file_path", "line_no", "column_name", "reason", "raw_text"
        )


def hidden_file_errors(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return an error row at line 0 for each file that Spark skips because its name marks it as hidden."""
    rows = [(path, 0, None, "hidden_name", None) for path in paths]
    columns = dict.fromkeys(
        ["file_path", "line_no", "column_name", "reason", "raw_text"], "string"
    )
    return literal_rows(spark, rows, **columns | {"line_no": "bigint"})


def accepted(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("verdict") == ACCEPTED).drop(
        "verdict", "column_name", "reason", "raw_text"
    )


def _string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _error_struct_sql(column_name: str | None, reason: str) -> str:
    column_sql = f"'{column_name}'" if column_name else "CAST(NULL AS string)"
    return f"named_struct('column_name', {column_sql}, 'reason', '{reason}')"


@dataclass(frozen=True)
class _FieldParser:
    """SQL expressions that parse and validate one staging column, in the order `Source.parse` applies them."""

    name: str
    sql_type: str
    path: JsonPath
    key_no: int

    @property
    def first_value(self) -> str:
        """SQL for the first parsing pass. Invalid values become null; numbers that need rounding become doubles."""
        if self.sql_type == "string":
            return self._text
        pattern, sql_type = (
            (_NUMBER_PATTERN, "double")
            if self.sql_type == INTEGRAL_DECIMAL_TYPE
            else (_INTEGER_PATTERN, self.sql_type)
        )
        return f"IF({self._text} RLIKE {sql_string_literal(pattern)}, try_cast({self._text} AS {sql_type}), NULL)"

    def final_value(self) -> Column:
        """Return the final value, reparsing the raw JSON in the rare cases where precision may have been lost."""
        name = self.name
        raw_sql = raw_json_value_sql("text", self.path.key, self.path.below)
        if self.sql_type == "string":
            # Each character pair bounds the lexicographic range of strings that start like a number, array or object.
            may_contain_number = " OR ".join(
                f"{name} >= '{lo}' AND {name} < '{hi}'" for lo, hi in ("-:", "[]", "{|")
            )
            return F.expr(f"IF({may_contain_number}, {raw_sql}, {name})")
        if self.sql_type == INTEGRAL_DECIMAL_TYPE:
            is_safe_to_round = F.expr(
                f"abs({name}) < 1e15 AND abs({name} - rint({name})) != 0.5"
            )
            exact_value = F.expr(
                f"IF(abs({name}) <= 1e18, try_cast({raw_sql} AS {INTEGRAL_DECIMAL_TYPE}), NULL)"
            )
            return F.when(is_safe_to_round, round_whole(name)).otherwise(exact_value)
        return F.col(name)

    @property
    def fault(self) -> str:
        """SQL that yields an error struct if the final value fails validation, and null otherwise."""
        if self.sql_type == "string":
            reason = "too_long"
            condition = f"octet_length({self.name}) > {MAX_TEXT_BYTES}"
        else:
            reason = "bad_number"
            condition = f"{self.name} IS NULL AND trim({self._text}) != ''"
        return f"IF({condition}, {_error_struct_sql(self.name, reason)}, NULL)"

    @property
    def _text(self) -> str:
        return json_path_sql(f"_record.key_{self.key_no}", self.path.below)
