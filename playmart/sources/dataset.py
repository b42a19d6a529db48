"""Readers for a data folder: historical Parquet tables, and later deliveries archived as JSON text in Parquet."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.numbers import INTEGRAL_DECIMAL_TYPE, round_whole
from playmart.runtime import to_ddl
from playmart.warehouse.schema import STAGING_EVENTS, STAGING_SONGS, TableSpec

TABLE_SUFFIX = ".parquet"


def _unrounded_schema(spec: TableSpec) -> dict[str, str]:
    return {
        name: "double" if sql_type == INTEGRAL_DECIMAL_TYPE else sql_type
        for name, sql_type in spec.columns.items()
    }


SCHEMAS: Mapping[str, Mapping[str, str]] = {
    "log_events": {**_unrounded_schema(STAGING_EVENTS), "log_day": "date"},
    "song_records": _unrounded_schema(STAGING_SONGS),
    "log_lines": {"file_path": "string", "line_no": "bigint", "line_text": "string"},
    "log_paths": {"ordinal": "bigint", "json_path": "string"},
    "song_files": {
        "file_path": "string",
        "modified_at": "timestamp_ntz",
        "body": "string",
    },
    "song_bundles": {"file_path": "string", "body": "string"},
}


def to_staging_types(df: DataFrame) -> DataFrame:
    """Convert historical rows to the staging types by rounding every double column to a whole number."""
    return df.withColumns(
        {
            name: round_whole(name)
            for name, sql_type in df.dtypes
            if sql_type == "double"
        }
    )


def as_records(archive_df: DataFrame) -> DataFrame:
    """Normalize archived lines or whole files to (file_path, line_no, text) rows; a whole file counts as line 1."""
    if "line_text" in archive_df.columns:
        return archive_df.withColumnRenamed("line_text", "text")
    return archive_df.withColumnRenamed("body", "text").withColumn(
        "line_no", F.lit(1).cast("bigint")
    )


def read_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Read a Parquet file or folder with the schema of the table `name`."""
    return spark.read.schema(to_ddl(SCHEMAS[name])).parquet(location)


def read_archived_mapping(spark: SparkSession, location: str) -> list[str]:
    """Read the JSON path of each event column. Fetches one extra so a mapping with too many paths can be detected."""
    rows = (
        read_table(spark, "log_paths", location)
        .orderBy("ordinal")
        .take(len(STAGING_EVENTS.columns) + 1)
    )
    return [row.json_path for row in rows]


@dataclass(frozen=True)
class Dataset:
    """The tables in `SCHEMAS`, each a file or folder named `<table>.parquet`. A job reads only those it needs."""

    spark: SparkSession
    folder: str

    def location(self, name: str) -> str:
        return f"{self.folder}/{name}{TABLE_SUFFIX}"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, name, self.location(name))

    def log_events(self) -> DataFrame:
        """Read the raw event history, including each record's delivery date, `log_day`."""
        return self.table("log_events")

    def song_records(self) -> DataFrame:
        """Read the raw song catalogue history."""
        return self.table("song_records")

    def staged_events(self) -> DataFrame:
        return to_staging_types(self.log_events())

    def staged_songs(self) -> DataFrame:
        return to_staging_types(self.song_records())

    def log_mapping(self) -> list[str]:
        return read_archived_mapping(self.spark, self.location("log_paths"))

    def log_lines(self) -> DataFrame:
        """Read archived log lines as (file_path, line_no, text)."""
        return as_records(self.table("log_lines"))

    def song_files(self) -> DataFrame:
        """Read archived single-song files as (file_path, modified_at, text, line_no)."""
        return as_records(self.table("song_files"))

    def song_bundles(self) -> DataFrame:
        """Read archived multi-song files as (file_path, text, line_no)."""
        return as_records(self.table("song_bundles"))
