"""Read and write a single table using its declared storage layout."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from playmart.operators.joins import prefilter_match_candidates, distinct_anti_join
from playmart.paths import SharedPath
from playmart.runtime import cached, to_ddl, materialize, sql_string_literal
from playmart.warehouse.ledger import Ledger
from playmart.warehouse.schema import TableSpec

_FILE_NAME_OPTION = "mapreduce.output.basename"


@dataclass(frozen=True)
class Table:
    """One version of a warehouse table. `name` is its SQL identifier, and `ledger` logs the operations on it."""

    spec: TableSpec
    name: str
    version: str
    folder: SharedPath
    buckets: int
    ledger: Ledger

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    def read(self) -> DataFrame:
        """Refresh the table and return its current rows."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name).selectExpr(*self.spec.columns)

    def read_partitions(self, values: Collection) -> DataFrame:
        """Read the rows whose first partition column is in `values`. Other partitions are neither listed nor read."""
        column = self.spec.partition_by[0]
        # Cast from strings: PySpark date literals fail before the year 1000, and a bad clock can produce such dates.
        literals = [
            f"CAST({sql_string_literal(str(value))} AS {self.spec.columns[column]})"
            for value in values
        ]
        return self.read().filter(
            f"{column} IN ({', '.join(literals)})" if literals else "false"
        )

    def read_files(self, label: str | None = None) -> DataFrame:
        """Read the data files directly, which exposes `_metadata` and avoids scanning a whole bucket in one task.

        If `label` is given, only the files written with that label are read.
        """
        return self._reader(label).load(
            self.folder.uri, self.spec.file_format, to_ddl(self.spec.columns)
        )

    def file_sizes(self) -> DataFrame:
        """Return each file's `length` in bytes, using a file listing so that files with no rows are included."""
        return self.spark.read.load(
            self.folder.uri, "binaryFile", recursiveFileLookup=True
        ).select("length")

    def partition_values(self) -> list[str]:
        """Return the values of the first partition column as strings, parsed from the folder names."""
        return [name.partition("=")[2] for name in self.folder.names() if "=" in name]

    def has_files(self) -> bool:
        return (self.folder / "[^_.]*").matches_anything()

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows in files prefixed with `label`. The rows become visible only when the write commits."""
        self._insert(self._arranged(df), label)

    def append_placed(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows that are already clustered by partition and bucket, as in the table's own files."""
        self._insert(self._arranged(df, is_placed=True), label)

    def append_distinct(self, df: DataFrame) -> None:
        """Deduplicate and append `df`. The deduplication shuffle also clusters rows by partition and bucket.

        When rows differ only in the identity column, the row with the lowest value is kept.
        """
        key = self.spec.primary_key
        if self.spec.identity and key in df.columns:
            clustered_df = self._dealt(df.select(key, *self.spec.inputs))
            self.append_placed(
                clustered_df.groupBy(clustered_df.drop(key).columns).agg(
                    F.min(key).alias(key)
                )
            )
        else:
            self.append_placed(self._dealt(df.select(*self.spec.inputs)).distinct())

    def has_begun(self, label: str) -> bool:
        """Return whether `append_once` or `append_parts` was started with this label, even if it did not finish."""
        return f"{label}.begun" in self.ledger

    def append_once(self, df: DataFrame, label: str, is_placed: bool = False) -> None:
        """Append `df` idempotently, preserving duplicates: a retry with the same rows and `label` adds nothing.

        If an earlier attempt was interrupted during or after its commit, only the rows missing from its files
        are written. With `is_placed`, the write uses `append_placed`.
        """
        if self.has_begun(label):
            self.find_partitions()
            columns = list(self.spec.inputs)
            df = materialize(
                df.select(columns).exceptAll(self.read_files(label).select(columns)),
                "remainder",
            )
        else:
            self.ledger.record(f"{label}.begun")
        (self.append_placed if is_placed else self.append)(df, label)

    def append_parts(self, df: DataFrame, label: str) -> DataFrame:
        """Append the rows in the table's `shown_part` and write the rest to sibling partitions, in a single pass.

        Return all written rows, including any extra columns. Use `append_once` to resume an interrupted call.
        """
        column, _, _ = self.spec.shown_part.partition("=")
        self.ledger.record(f"{label}.begun")
        writer = df.write.option(_FILE_NAME_OPTION, _file_prefix(label))
        writer.parquet(self.folder.parent.uri, mode="append", partitionBy=column)
        return self._reader(label).schema(df.schema).parquet(self.folder.parent.uri)

    def append_new(self, df: DataFrame, label: str | None = None) -> None:
        """Append the distinct rows of `df` that are not already in the table. This operation is idempotent."""
        with self.missing(df) as new_df:
            if self.spec.dist_key:
                self.append_placed(new_df, label)
                return
            # An unbucketed, unpartitioned write creates a file even when there are no rows.
            prepared_df = self._arranged(new_df.hint("rebalance"))
            with cached(new_df):
                if not new_df.isEmpty():
                    self._insert(prepared_df, label)

    @contextmanager
    def missing(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield the distinct rows of `df` not yet in the table, cast to its types and ignoring the identity column.

        Only the partitions present in `df` are read, and their rows are prefiltered against it before the shuffle.
        The same shuffle also clusters the rows by partition and bucket.
        """
        df = df.selectExpr(
            *(
                f"CAST({name} AS {sql_type}) AS {name}"
                for name, sql_type in self.spec.inputs.items()
            )
        )
        if not self.has_files():
            yield self._dealt(df).distinct().select(df.columns)
            return
        with cached(df):
            partition_columns = list(self.spec.partition_by[:1])
            counts = (
                self.spec.with_derived(df).groupBy(partition_columns).count().collect()
            )
            existing_df = (
                self.read_partitions([row[0] for row in counts])
                if partition_columns
                else self.read()
            )
            yield distinct_anti_join(
                df,
                prefilter_match_candidates(
                    existing_df, df, sum(row["count"] for row in counts)
                ),
                self._dealt,
            )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df` in place, or the whole table if it is unpartitioned."""
        self._arranged(df).write.insertInto(self.name, overwrite=True)

    def empty_partition(self, value: str) -> None:
        """Truncate the partition for `value`, which must represent a date or a number."""
        (column,) = self.spec.partition_by
        nulls = ", ".join(["NULL"] * (len(self.spec.columns) - 1))
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} PARTITION ({column} = '{value}') SELECT {nulls} WHERE false"
        )

    def find_partitions(self) -> None:
        """Register any partition folders that are missing from the catalog."""
        if self.spec.partition_by and self.has_files():
            self.spark.catalog.recoverPartitions(self.name)

    def next_id(self) -> int:
        """Return the next identity value above all stored IDs.

        The result is saved as a high-water mark, so the next scan can skip older files using Parquet statistics.
        """
        if not self.has_files():
            return 0
        watermark_path = self.ledger.folder / "next_id"
        watermark = (
            int(watermark_path.read_text() or 0) if watermark_path.exists() else 0
        )
        id_column = F.col(self.spec.primary_key)
        max_id = (
            self.read().filter(id_column >= watermark).agg(F.max(id_column)).first()[0]
        )
        if max_id is None:
            return watermark
        watermark_path.write_text(str(max_id + 1))
        return max_id + 1

    def _reader(self, label: str | None) -> DataFrameReader:
        return (
            self.spark.read.option("pathGlobFilter", f"{_file_prefix(label)}*")
            if label
            else self.spark.read
        )

    def _insert(self, prepared_df: DataFrame, label: str | None) -> None:
        if label is None:
            prepared_df.write.insertInto(self.name)
        else:
            target = f"{self.name} WITH ('{_FILE_NAME_OPTION}' = {sql_string_literal(_file_prefix(label))})"
            prepared_df.sparkSession.sql(
                f"INSERT INTO {target} SELECT * FROM {{rows}}", rows=prepared_df
            )

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "_bucket", F.pmod(F.hash(self.spec.bucket_by), F.lit(self.buckets))
        )

    def _dealt(self, df: DataFrame) -> DataFrame:
        """Co-locate duplicates and rows that share an output file, so grouping by all columns needs no extra shuffle.

        Range partitioning splits a skewed bucket or partition across tasks. Derived and bucket columns are added.
        """
        spec = self.spec
        if not spec.dist_key:
            return df
        df = spec.with_derived(df)
        cluster_columns = list(spec.partition_by)
        if spec.bucket_by:
            df = self._with_bucket(df)
            cluster_columns = [*cluster_columns, "_bucket", spec.bucket_by]
        return df.repartitionByRange(*dict.fromkeys([*cluster_columns, *spec.inputs]))

    def _arranged(self, df: DataFrame, is_placed: bool = False) -> DataFrame:
        """Prepare `df` for writing: add derived and identity columns, and co-locate rows that share an output file.

        Unlike a repartition, a rebalance splits a skewed bucket or partition across several tasks.
        """
        spec = self.spec
        # Streaming micro-batches run in their own session, which may have cached an earlier version of the table.
        df.sparkSession.catalog.refreshTable(self.name)
        needs_ids = spec.identity and spec.primary_key not in df.columns
        df = spec.with_derived(df)
        if spec.bucket_by and not is_placed:
            df = self._with_bucket(df).hint("rebalance", *spec.partition_by, "_bucket")
        elif spec.partition_by and not is_placed:
            df = df.hint("rebalance", *spec.partition_by)
        elif spec.sort_by and not spec.dist_key:
            df = df.orderBy(
                spec.sort_by, *(name for name in spec.inputs if name != spec.sort_by)
            )
        if needs_ids:
            # Assign IDs after the last shuffle, so a retried task cannot reuse another task's IDs.
            df = df.withColumn(
                spec.primary_key, F.monotonically_increasing_id() + self.next_id()
            )
        return df.selectExpr(
            *(name for name in spec.columns if name not in spec.partition_by),
            *spec.partition_by,
        )


def _file_prefix(label: str) -> str:
    """Return the file name prefix for `label`. Labels contain no tilde, so it never matches another label's files."""
    return f"{label}~"
