"""Resolve input locations to the raw sources for one load.

A location is either a path prefix of JSON files or, if it ends in `.parquet`, an archive table of such files.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from playmart.runtime import repartition_if_needed
from playmart.sources.dataset import (
    TABLE_SUFFIX,
    Dataset,
    read_archived_mapping,
    as_records,
    read_table,
)
from playmart.sources.files import LINES, WHOLE_FILES, Prefix, RawRecords
from playmart.sources.mapping import read_mapping
from playmart.sources.packed import parse_bundled_records, parse_compacted_records
from playmart.sources.records import Source

# One JSON object per file or line, or one of the packed formats described in `playmart.sources.packed`.
SONG_FORMATS = ("single", "bundled", "compacted")
LOG_FORMATS = ("lines", "bundled")


def log_source(
    spark: SparkSession, location: str, mapping_location: str, log_format: str = "lines"
) -> Source:
    """Build a source for logs in one of the `LOG_FORMATS`, reading event column JSON paths from `mapping_location`."""
    json_paths = (
        read_archived_mapping(spark, mapping_location)
        if is_archive(mapping_location)
        else read_mapping(spark, mapping_location)
    )
    if is_archive(location):
        return Source.logs(
            _read_archived_records(spark, "log_lines", location), json_paths
        )
    return Source.logs(
        read_raw_records(Prefix.of(spark, location), log_format), json_paths
    )


def song_source(
    spark: SparkSession, location: str, song_format: str = "single"
) -> Source:
    """Build a source that reads all catalogue files, in one of the `SONG_FORMATS`, in a single scan."""
    return SongFiles(spark, location, song_format).source()


def read_raw_records(
    prefix: Prefix, file_format: str, batch_df: DataFrame | None = None
) -> RawRecords:
    """Read raw records from all files under a prefix, or from one micro-batch of its file stream."""
    if file_format not in (*SONG_FORMATS, *LOG_FORMATS):
        raise ValueError(f"there is no file format {file_format}")
    raw = (
        prefix.lines(batch_df)
        if get_read_mode(file_format) == LINES
        else prefix.whole_files(batch_df)
    )
    if file_format == "compacted":
        return replace(
            parse_compacted_records(raw.rows.select("text")),
            hidden_files=raw.hidden_files,
        )
    return parse_bundled_records(raw) if file_format == "bundled" else raw


def get_read_mode(file_format: str) -> str:
    return LINES if file_format in ("lines", "compacted") else WHOLE_FILES


@dataclass(frozen=True)
class SongFiles:
    """A song catalogue delivery. Files are listed lazily because there may be too many to list at once."""

    spark: SparkSession
    location: str
    song_format: str = "single"

    def parts(self) -> list[str | None]:
        """Return the sub-prefixes to load sequentially, or `[None]` if a single scan is enough."""
        prefixes = (
            []
            if is_archive(self.location)
            else Prefix.of(self.spark, self.location).parts()
        )
        return [prefix.text for prefix in prefixes] if len(prefixes) > 1 else [None]

    def source(self, sub_prefix: str | None = None) -> Source:
        is_bundled = self.song_format == "bundled"
        if is_archive(self.location):
            raw = _read_archived_records(
                self.spark,
                "song_bundles" if is_bundled else "song_files",
                self.location,
            )
            raw = parse_bundled_records(raw) if is_bundled else raw
        else:
            prefix = Prefix.of(self.spark, self.location)
            raw = read_raw_records(
                replace(prefix, text=sub_prefix or prefix.text), self.song_format
            )
        return Source.songs(raw, dataset="bundle" if is_bundled else "song")


@dataclass(frozen=True)
class Delivery:
    """The raw logs and catalogue records for one load."""

    logs: Source
    song_files: SongFiles

    @cached_property
    def songs(self) -> Source:
        return self.song_files.source()

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        log_location: str,
        mapping_location: str,
        song_location: str,
        song_format: str = "single",
        log_format: str = "lines",
    ) -> Delivery:
        return cls(
            log_source(spark, log_location, mapping_location, log_format),
            SongFiles(spark, song_location, song_format),
        )

    @classmethod
    def archived_in(cls, spark: SparkSession, data_dir: str) -> Delivery:
        """Build a delivery from the archive tables in `data_dir`."""
        return cls.at(
            spark,
            *map(
                Dataset(spark, data_dir).location,
                ("log_lines", "log_paths", "song_files"),
            ),
        )


def is_archive(location: str) -> bool:
    return location.rstrip("/").endswith(TABLE_SUFFIX)


def _read_archived_records(
    spark: SparkSession, table_name: str, location: str
) -> RawRecords:
    return RawRecords(
        repartition_if_needed(
            as_records(read_table(spark, table_name, location)), "file_path", "line_no"
        )
    )
