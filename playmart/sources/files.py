"""Read raw records from all files under a path prefix."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, filterfalse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from playmart.operators.joins import skew_join
from playmart.paths import SharedPath

LINES, WHOLE_FILES = "text", "binaryFile"

# A restored part file `<percent-encoded path>.after-<n>` holds lines of the original file starting at line n + 1.
PART_MARKER = ".after-"
_PART_SUFFIX = re.escape(PART_MARKER) + r"(-?\d+)$"

# Spark plans one task per 32 tiny files, so without coalescing, task startup costs more than the read itself.
_SMALL_FILE_SCANS_PER_TASK = 64
_FEW_MATCHES = 100
# Spark keeps a scan's file listing in driver memory, at about 1 KB per file.
MAX_FILES_PER_SCAN = 1_000_000

# Paths that Spark's readers treat as hidden and skip.
_HIDDEN_PATH_PATTERN = re.compile(r"(?:^|/)(?:\.|_[^/=]*(?:/|$))")
_VISIBLE_GLOB = "{[^_.]*,_*=*}"
# Non-data files: commit markers, checksums and incomplete uploads.
_METADATA_PATH_PATTERN = re.compile(
    r"(?:^|/)(?:_SUCCESS|_(?:started|committed)_\d+|_temporary|_spark_metadata|\.(?:spark-|hive-)?staging[^/]*)(?:/|$)"
    r"|(?:^|/)[._][^/]*\.(?:crc|tmp)$"
)


def file_stream(
    spark: SparkSession, schema: StructType, files_per_batch: int
) -> DataStreamReader:
    """Create a file stream reader. Overrides `maxFileAge`, whose default skips files a week older than the newest."""
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def _locate_noop(some: DataFrame, every: DataFrame) -> DataFrame:
    return some


@dataclass(frozen=True)
class RawRecords:
    """Unparsed records, held in the `text` column of `rows`.

    `locate(some, every)` adds `file_path` and `line_no` to `some`, a subset of `every`. It is a separate step because
    line numbering requires a join that only rejected lines need. Both arguments must come from the same materialized
    scan. `hidden_files` lists source files that Spark couldn't read.
    """

    rows: DataFrame
    locate: Callable[[DataFrame, DataFrame], DataFrame] = _locate_noop
    hidden_files: Sequence[str] = ()


@dataclass(frozen=True)
class Prefix:
    """An object-store-style prefix matching files at any depth under `root` whose relative path starts with `text`.

    The prefix may end mid-name: `log_data` also matches `log_data_retry/`, while `log_data/` doesn't. Spark cannot
    read names that start with a dot or an underscore, so loads report such files as errors.
    """

    root: SharedPath
    text: str = ""

    @classmethod
    def of(cls, spark: SparkSession, location: str) -> Prefix:
        """Split a location at its last slash into a root folder and a name prefix."""
        root, slash, name_prefix = location.rpartition("/")
        return cls(SharedPath(spark, root + slash or ".").absolute(), name_prefix)

    def covers_anything(self) -> bool:
        return self._pattern().matches_anything()

    def hidden_files(self) -> list[str]:
        """List matching files that Spark skips, excluding commit markers, checksums and incomplete uploads."""
        hidden_paths = []
        for name, is_folder in self._matches().items():
            path = posixpath.join(posixpath.dirname(self.text), name)
            if is_folder:
                nested_files = (self.root / path).files_below()
                hidden_paths += [
                    f"{path}/{file}"
                    for file in nested_files
                    if _HIDDEN_PATH_PATTERN.search(f"{name}/{file}")
                ]
            elif _HIDDEN_PATH_PATTERN.match(name):
                hidden_paths.append(path)
        return sorted(
            path for path in hidden_paths if not _METADATA_PATH_PATTERN.search(path)
        )

    def parts(self) -> list[Prefix]:
        """Split into sub-prefixes that together match the same files, each small enough to list in one scan."""
        (folder, _, name_prefix), matches = self.text.rpartition("/"), self._matches()
        visible_names = filterfalse(_HIDDEN_PATH_PATTERN.match, matches)
        file_counts = (
            (self.root / folder / name).count_files() if matches[name] else 1
            for name in visible_names
        )
        is_file = matches.get(name_prefix) is False
        if is_file or all(
            n_files <= MAX_FILES_PER_SCAN for n_files in accumulate(file_counts)
        ):
            return [self]
        next_chars = sorted({f"{name}/"[len(name_prefix)] for name in matches})
        return [
            part
            for char in next_chars
            for part in replace(self, text=self.text + char).parts()
        ]

    def arrivals(self, file_format: str, files_per_batch: int) -> DataFrame:
        """Stream the files as `LINES` or `WHOLE_FILES`. Pass micro-batches to `lines` or `whole_files` respectively."""
        schema = self.root.spark.read.load([], file_format).schema
        reader = file_stream(self.root.spark, schema, files_per_batch).option(
            "recursiveFileLookup", True
        )
        return reader.load(self._pattern().uri, file_format).select("*", "_metadata")

    def lines(self, batch_df: DataFrame | None = None) -> RawRecords:
        """Read one record per line from all files or a micro-batch. Large files are read in parallel, block by block."""
        lines_df = (batch_df or self._scan(LINES)).select(
            F.col("_metadata.file_path").alias("uri"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("text"),
        )
        return RawRecords(
            lines_df, self._locate_lines, () if batch_df else self.hidden_files()
        )

    def whole_files(self, batch_df: DataFrame | None = None) -> RawRecords:
        """Read one record per file, coalescing the many small reads into reasonably sized partitions."""
        files_df = batch_df or self._scan(WHOLE_FILES)
        parallelism = self.root.spark.sparkContext.defaultParallelism
        records_df = files_df.coalesce(
            max(
                parallelism,
                files_df.rdd.getNumPartitions() // _SMALL_FILE_SCANS_PER_TASK,
            )
        ).select(
            self.file_path(F.col("_metadata.file_path")).alias("file_path"),
            F.lit(1).cast("bigint").alias("line_no"),
            F.convert_timezone(
                None, F.lit("UTC"), F.col("_metadata.file_modification_time")
            ).alias("modified_at"),
            F.col("content").cast("string").alias("text"),
        )
        return RawRecords(
            records_df.hint("rebalance"),
            hidden_files=() if batch_df else self.hidden_files(),
        )

    def file_path(self, uri: Column) -> Column:
        """Convert a file `uri` reported by Spark to the original file's path relative to the root."""
        stored_path = _percent_decode(
            F.regexp_replace(
                uri, rf"^[^/]*+(?://[^/]*)?+(?:/[^/]+){{{self.root.depth()}}}/", ""
            )
        )
        original_path = _percent_decode(F.regexp_replace(stored_path, _PART_SUFFIX, ""))
        return F.when(stored_path.rlike(_PART_SUFFIX), original_path).otherwise(
            stored_path
        )

    def _matches(self) -> dict[str, bool]:
        """Return `{name: is_folder}` for non-metadata entries that start with the prefix's last path segment."""
        matches = self._pattern(with_hidden=True).matches()
        return {
            name: is_folder
            for name, is_folder in matches.items()
            if not _METADATA_PATH_PATTERN.search(name)
        }

    def _pattern(self, with_hidden: bool = False) -> SharedPath:
        prefix = _escape_glob((self.root / self.text).uri)
        # Spark doesn't skip hidden folders that the glob matches directly.
        return SharedPath(
            self.root.spark,
            prefix
            + ("*" if with_hidden or not prefix.endswith("/") else _VISIBLE_GLOB),
        )

    def _scan(self, file_format: str) -> DataFrame:
        # Spark logs a misleading FileNotFoundException for globs, so pass explicit paths when there are few matches.
        folder = self.root / posixpath.dirname(self.text)
        matches = [
            folder / name
            for name in filterfalse(_HIDDEN_PATH_PATTERN.match, self._matches())
        ]
        paths = (
            [_escape_glob(path.uri) for path in matches]
            if len(matches) <= _FEW_MATCHES
            else [self._pattern().uri]
        )
        return self.root.spark.read.load(paths, file_format, recursiveFileLookup=True)

    def _locate_lines(self, some: DataFrame, every: DataFrame) -> DataFrame:
        """Add file paths and line numbers. `serial` is consecutive within a block, so one offset per block suffices."""
        blocks_df = every.groupBy("uri", "block").agg(
            F.min("serial").alias("first"), F.count("*").alias("n_lines")
        )
        lines_before_block = F.sum("n_lines").over(
            Window.partitionBy("uri").orderBy("block")
        ) - F.col("n_lines")
        lines_before_part = F.coalesce(
            F.regexp_extract("uri", _PART_SUFFIX, 1).try_cast("bigint"), F.lit(0)
        )
        offsets_df = blocks_df.select(
            "uri",
            "block",
            self.file_path(F.col("uri")).alias("file_path"),
            (lines_before_part + lines_before_block + 1 - F.col("first")).alias(
                "shift"
            ),
        )
        numbered_df = skew_join(some, offsets_df, ["uri", "block"]).withColumn(
            "line_no", F.col("serial") + F.col("shift")
        )
        return numbered_df.drop("uri", "block", "serial", "shift")


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
