"""Restore archived deliveries to their original files so they can be loaded like new deliveries."""

from __future__ import annotations

import itertools
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.numbers import floor_div
from playmart.paths import SharedPath
from playmart.runtime import scratch_folder
from playmart.sources.dataset import Dataset
from playmart.sources.files import PART_MARKER
from playmart.sources.mapping import write_mapping

LINES_PER_PART = 100_000


def restore_logs(dataset: Dataset) -> tuple[str, str]:
    """Restore the log files and their mapping to scratch space, and return the two locations."""
    folder = scratch_folder(dataset.spark, "logs")
    write_mapping(folder / "mapping.json", dataset.log_mapping())
    restore_files(dataset.log_lines(), folder / "files")
    return (folder / "files/").uri, (folder / "mapping.json").uri


def restore_songs(dataset: Dataset) -> str:
    """Restore the single-song files to scratch space, and return their location."""
    folder = scratch_folder(dataset.spark, "songs")
    restore_files(dataset.song_files(), folder / "files")
    return (folder / "files/").uri


def restore_files(
    records_df: DataFrame, root: SharedPath, lines_per_part: int = LINES_PER_PART
) -> int:
    """Write (file_path, line_no, text) rows as files under the new folder `root`, and return the file count.

    Large files are split into parts written in parallel. `Prefix` still reports the original path and line number.
    """
    parts_df = records_df.withColumn(
        "lines_before", floor_div(F.col("line_no") - 1, lines_per_part) * lines_per_part
    )
    prev_line_no = F.lag("line_no").over(
        Window.partitionBy("file_path", "lines_before").orderBy("line_no")
    )
    n_newlines = F.col("line_no") - F.coalesce(prev_line_no, F.col("lines_before") + 1)
    return write_parts(
        parts_df, F.concat(F.repeat(F.lit("\n"), n_newlines.cast("int")), "text"), root
    )


def write_parts(df: DataFrame, content: Column, root: SharedPath) -> int:
    """Write one file per (file_path, lines_before), concatenating `content` in line_no order.

    Spark's writers choose their own file names, so the executors write these through Arrow. Paths that Spark would
    skip or misread, or that would escape `root`, are percent-encoded. `Prefix` decodes them on read.
    """
    root_uri = quote(re.sub(r"^s3a:", "s3:", root.absolute().uri), safe=":/@")
    encode_path = path_encoder()

    # Nested so these functions are serialized with the task and executors don't need the package installed.
    def split_by_file(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Buffer]]:
        """Yield the output name and bytes of each file in the batch. Each file's rows are already contiguous."""
        paths, line_offsets, contents = batch.columns
        boundaries = pc.indices_nonzero(
            pc.or_(
                pc.not_equal(paths[1:], paths[:-1]),
                pc.not_equal(line_offsets[1:], line_offsets[:-1]),
            )
        )
        starts = [0, *(index + 1 for index in boundaries.to_pylist())]
        chunks = pc.binary_join(
            pa.ListArray.from_arrays([*starts, len(batch)], contents),
            pa.scalar(b"", contents.type),
        )
        for path, lines_before, chunk in zip(
            paths.take(starts).to_pylist(),
            line_offsets.take(starts).to_pylist(),
            chunks,
        ):
            encoded_path = re.sub("/$", "%2F", encode_path(path))
            use_original_path = (
                encoded_path == path and path.endswith(".json") and lines_before == 0
            )
            yield (
                path
                if use_original_path
                else f"{encoded_path}{PART_MARKER}{lines_before}"
            ), chunk.as_buffer()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(root_uri)
        n_files = 0
        for name, chunks in itertools.groupby(
            itertools.chain.from_iterable(map(split_by_file, batches)), itemgetter(0)
        ):
            target_path = posixpath.join(base_path, name)
            temp_path = posixpath.join(
                posixpath.dirname(target_path), f".{uuid.uuid4().hex}.tmp"
            )
            fs.create_dir(posixpath.dirname(target_path))
            with fs.open_output_stream(temp_path) as out:
                out.writelines(chunk for _, chunk in chunks)
            fs.move(temp_path, target_path)
            n_files += 1
        yield pa.record_batch({"n_files": [n_files]})

    # Per-file overhead dominates when writing small files, so the task count must not depend on data size alone.
    n_partitions = max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )
    file_counts_df = (
        df.repartition(n_partitions, "file_path", "lines_before")
        .withColumn("content", content.cast("binary"))
        .sortWithinPartitions("file_path", "lines_before", "line_no")
        .select("file_path", "lines_before", "content")
        .mapInArrow(write_partition, "n_files bigint")
    )
    return file_counts_df.agg(F.sum("n_files")).first()[0] or 0


def path_encoder() -> Callable[[str], str]:
    """How restored files are named. The start of a path gives the start of its name, so prefixes can be encoded too."""
    return lambda path: re.sub(
        r"(?:^|(?<=/))[._/]", lambda match: f"%{ord(match[0]):02X}", quote(path)
    )
