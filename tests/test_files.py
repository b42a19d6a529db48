import pytest

from playmart.paths import SharedPath
from playmart.runtime import cached, literal_rows
from playmart.sources.archive import restore_files
from playmart.sources.files import Prefix
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.samples import write_files


def read_lines_with_location(prefix):
    raw = prefix.lines()
    with cached(raw.rows) as lines_df:
        return sorted(
            collect_sorted_rows(
                raw.locate(lines_df, lines_df), "file_path", "line_no", "text"
            )
        )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("log", ["log/a/1.json", "log/a/b/2.json", "log[1].json", "log_retry/3.json"]),
        ("log/", ["log/a/1.json", "log/a/b/2.json"]),
        ("log/a/1", ["log/a/1.json"]),
        ("log[", ["log[1].json"]),
        ("l*", []),
        ("LOG", []),
        ("missing/folder", []),
    ],
)
def test_prefix_matches_literally_and_recursively(spark, tmp_path, text, expected):
    root = tmp_path / "root {of} files"
    write_files(
        root,
        dict.fromkeys(
            ["log/a/1.json", "log/a/b/2.json", "log_retry/3.json", "log[1].json"], "x"
        ),
    )
    assert [
        path
        for path, *_ in read_lines_with_location(Prefix(SharedPath(spark, root), text))
    ] == expected


@pytest.mark.parametrize("n_files", [2, 120])
def test_prefix_matches_all_files_except_incomplete_uploads(spark, tmp_path, n_files):
    names = sorted(f"{index}.json" for index in range(n_files))
    write_files(
        tmp_path,
        dict.fromkeys(
            [*names, "_temporary/0/a.json", ".staging/b.json", "_SUCCESS"], "x"
        ),
    )
    assert [
        path for path, *_ in read_lines_with_location(Prefix.of(spark, f"{tmp_path}/"))
    ] == names


@pytest.mark.parametrize("text", ["", "log", "log/", "log/_", "log/_late/", "log/x"])
@pytest.mark.parametrize("scheme", ["file", "viewfs"])
def test_every_matching_file_is_read_or_reported_as_hidden(
    spark, tmp_path, text, scheme
):
    data_paths = [
        "log/a.json",
        "log/_b.json",
        "log/_late/c.json",
        "log/_late/.d",
        "log/x/.y/e.json",
        "log/x/_f g.json",
    ]
    write_files(
        tmp_path,
        dict.fromkeys(
            [*data_paths, "log/_SUCCESS", "log/x/_temporary/0/a.json", "log/.part.tmp"],
            "x",
        ),
    )
    mount = f"mount{abs(hash(tmp_path))}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount}.link./raw", tmp_path.as_uri()
    )
    prefix = Prefix(
        SharedPath(spark, tmp_path if scheme == "file" else f"viewfs://{mount}/raw"),
        text,
    )
    read_paths = [path for path, *_ in read_lines_with_location(prefix)]
    assert sorted(read_paths + prefix.hidden_files()) == sorted(
        path for path in data_paths if path.startswith(text)
    )


def test_line_numbers_are_continuous_across_file_splits(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": "1000"})
    lines = [
        "" if line_no % 7 == 0 else f"line {line_no}" for line_no in range(1, 1_000)
    ]
    write_files(tmp_path, {"big.json": "\n".join(lines), "small.json": "only"})
    prefix = Prefix(SharedPath(spark, tmp_path))
    assert prefix.lines().rows.select("block").distinct().count() > 5
    expected = [("big.json", line_no, text) for line_no, text in enumerate(lines, 1)]
    assert read_lines_with_location(prefix) == [*expected, ("small.json", 1, "only")]


def test_restore_preserves_paths_and_line_numbers(spark, settings, tmp_path):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    paths = [
        "plain/a.json",
        "_hidden/.b.json",
        "../out.json",
        "/abs",
        "a b+%41:é*.json",
        "x.gz",
        "y.after-3",
        "plain",
    ]
    lines = [
        (path, line_no, f"{path} {line_no}")
        for path in paths
        for line_no in (1, 2, 4, 11, 10**12)
    ]
    archive_df = literal_rows(
        spark, lines, file_path="string", line_no="bigint", text="string"
    )
    root = SharedPath(spark, tmp_path / "restored files")
    assert restore_files(archive_df, root, lines_per_part=5) == 3 * len(paths)
    assert [path.name for path in tmp_path.iterdir()] == ["restored files"]
    assert [
        line for line in read_lines_with_location(Prefix(root)) if line[2]
    ] == sorted(lines)


def test_restored_whole_files_are_unchanged(spark, tmp_path):
    files = [("songs/A/1.json", 1, '{\r\n "title": "é"\n}\n'), ("songs/_2", 1, "{}")]
    root = SharedPath(spark, tmp_path)
    restore_files(
        literal_rows(spark, files, file_path="string", line_no="bigint", text="string"),
        root,
    )
    assert (tmp_path / "songs/A/1.json").read_bytes() == files[0][2].encode()
    assert_rows_equal(Prefix(root).whole_files().rows.drop("modified_at"), files)
