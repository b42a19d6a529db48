"""Stream large numbers of small files from a file system mounted on all executors.

Spark's file source lists, tracks and plans every file on the driver. This module distributes listing and reading
across tasks instead. It records the paths seen so far in a table and streams that table's new rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.paths import SharedPath
from playmart.runtime import literal_rows, materialize
from playmart.sources.files import Prefix, file_stream

_SCHEME = "file:"
_FOLDERS_PER_CORE = 8
_PATHS_PER_BATCH = 10_000
_BYTES_PER_BATCH = 16 * 1024 * 1024
_PATHS_PER_LIST = 50_000


def is_mounted(prefix: Prefix) -> bool:
    return prefix.root.absolute().uri.startswith(_SCHEME)


def stream_new_paths(
    prefix: Prefix, manifest_dir: SharedPath, files_per_batch: int
) -> DataFrame:
    """Append the `path` of each new file to the manifests in `manifest_dir`, and return the manifests as a stream."""
    manifest_dir.make_folder()
    listing_df = _list_files(prefix)
    seen_paths_df = manifest_dir.spark.read.schema(listing_df.schema).parquet(
        manifest_dir.uri
    )
    new_paths_df = materialize(
        listing_df.join(seen_paths_df, "path", "left_anti"), "new-paths"
    )
    if not new_paths_df.isEmpty():
        new_paths_df.write.option("maxRecordsPerFile", _PATHS_PER_LIST).parquet(
            manifest_dir.uri, mode="append"
        )
    return file_stream(
        manifest_dir.spark,
        listing_df.schema,
        max(1, files_per_batch // _PATHS_PER_LIST),
    ).parquet(manifest_dir.uri)


def read_paths(paths_df: DataFrame) -> DataFrame:
    """Read the files in a `stream_new_paths` micro-batch into the schema that `Prefix.whole_files` expects."""
    schema = pa.schema(
        {"uri": pa.string(), "modified_ms": pa.int64(), "content": pa.binary()}
    )

    # Nested so the function is serialized with the task and executors don't need the package installed.
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, n_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with open(path.encode(), "rb", buffering=0) as file:
                content, modified_ms = (
                    file.read(),
                    os.fstat(file.fileno()).st_mtime_ns // 1_000_000,
                )
            files.append(
                {
                    "uri": _SCHEME + quote(path),
                    "modified_ms": modified_ms,
                    "content": content,
                }
            )
            n_bytes += len(content)
            if n_bytes >= _BYTES_PER_BATCH or len(files) >= _PATHS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(files, schema)
                files, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(files, schema)

    repartitioned_df = paths_df.repartition(
        paths_df.sparkSession.sparkContext.defaultParallelism, "path"
    )
    modified_at = F.timestamp_millis("modified_ms").alias("file_modification_time")
    metadata = F.struct(F.col("uri").alias("file_path"), modified_at).alias("_metadata")
    return repartitioned_df.mapInArrow(
        read_partition, "uri string, modified_ms bigint, content binary"
    ).select("content", metadata)


def _list_files(prefix: Prefix) -> DataFrame:
    """List the `path` of every file under the prefix, skipping hidden and empty files as Spark's readers do."""
    spark = prefix.root.spark
    scan_folder = _make_folder_scanner()

    def walk(folder: str, start: str, descend: bool) -> Iterator[str]:
        for entry in scan_folder(folder, start):
            if entry.is_file() and entry.stat().st_size:
                yield entry.path
            elif descend and entry.is_dir():
                yield from walk(entry.path, "", True)

    def list_partition_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        paths = (
            path
            for batch in batches
            for scan_spec in batch.to_pylist()
            for path in walk(**scan_spec)
        )
        while chunk := list(islice(paths, _PATHS_PER_BATCH)):
            yield pa.record_batch({"path": chunk})

    # Expand the top levels breadth-first on the driver until there are enough folders to keep all cores busy.
    base_dir, name_prefix = os.path.split(
        os.path.join(prefix.root.absolute().uri.removeprefix(_SCHEME), "") + prefix.text
    )
    scan_specs, frontier = [], (
        [(base_dir, name_prefix)] if os.path.isdir(base_dir) else []
    )
    while 0 < len(frontier) < _FOLDERS_PER_CORE * spark.sparkContext.defaultParallelism:
        scan_specs += [(*location, False) for location in frontier]
        frontier = [
            (entry.path, "")
            for location in frontier
            for entry in scan_folder(*location)
            if entry.is_dir()
        ]
    scan_specs += [(*location, True) for location in frontier]
    folders_df = literal_rows(
        spark, scan_specs, folder="string", start="string", descend="boolean"
    )
    return folders_df.mapInArrow(list_partition_files, "path string")


def _make_folder_scanner() -> Callable[[str, str], Iterator[os.DirEntry]]:
    """Return a function that yields a folder's entries matching a name prefix, except those Spark treats as hidden."""

    def scan_folder(folder: str, name_prefix: str) -> Iterator[os.DirEntry]:
        with os.scandir(folder) as entries:
            for entry in entries:
                name = entry.name
                is_hidden = (
                    name[0] == "."
                    or (name[0] == "_" and "=" not in name)
                    or name.endswith("._COPYING_")
                )
                if name.startswith(name_prefix) and not is_hidden:
                    yield entry

    return scan_folder
