"""Tests for the command-line interface. The crawl data is synthetic."""

from playmart.llm.__main__ import main
from playmart.llm.archives import read_files, read_records
from tests.compare import collect_sorted_rows
from tests.llm.corpus import read
from tests.samples import write_files


def test_job_command_writes_parquet_output(spark, small_dir, tmp_path):
    main(["document_shards", "--data", small_dir, "--output", f"{tmp_path}/shards"])
    assert spark.read.parquet(f"{tmp_path}/shards").count() == len(read(small_dir))


def test_convert_archives_command_converts_directory(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "arc/1999/a.arc": "ftp://a.example/ 192.0.2.1 19990102030405 text/plain 2\nhi\n"
        },
    )
    main(
        [
            "convert_archives",
            "--data",
            f"{tmp_path}/arc",
            "--output",
            f"{tmp_path}/warc",
        ]
    )
    assert collect_sorted_rows(
        read_records(read_files(spark, f"{tmp_path}/warc")), "payload"
    ) == [(b"hi",)]
