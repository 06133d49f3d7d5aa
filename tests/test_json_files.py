"""Tests for bulk CSV-to-JSON output. All note files, including edge cases and corrupt files, are synthetic."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter

from gridflow.plans.deliveries import jobs
from gridflow.plans.deliveries.json_records import NOT_UTF_8
from gridflow.sources import sinks, source_folders
from tests.builders import write_tables
from tests.files import read_csv_records, read_json_records, write_file

NOTE_FILES = [
    (number, f"{number}.csv", f"id,note\n{number},é😀\n007\n".encode())
    for number in range(40)
]
EDGE_CASE_NOTE_FILES = [
    (50, "../a/b=c:%2F é😀.csv.gz", b'a,a,b\r\n1,"x\r\ny",,more\r\n \r\n'),
    (51, None, b"a\n1\n"),
    (None, None, b"a\n2\n"),
    *[(52, "twice.csv", b"a\n1\n2\n")] * 2,
    (53, "twice.csv", b"a\n3\n"),
    (54, "latin.csv", b"a\nBel\xe9m\n"),
    (55, "header.csv", b"a\n"),
    (56, "empty.csv", b""),
    (57, "null.csv", None),
]


@pytest.fixture
def written_by_spark(monkeypatch):
    """Record the output paths passed to `DataFrameWriter.text`."""
    original_text = DataFrameWriter.text
    output_paths = []

    def text_spy(writer, folder):
        output_paths.append(folder)
        original_text(writer, folder)

    monkeypatch.setattr(DataFrameWriter, "text", text_spy)
    return output_paths


def texts(folder: Path) -> dict[str, bytes]:
    """Map each directory entry's name to the contents of its part files, concatenated in filename order."""
    return {
        entry.name: b"".join(map(Path.read_bytes, sorted(entry.glob("part-*"))))
        for entry in folder.iterdir()
    }


def make_numbered_lines(spark, num_sources: int, length: int):
    """Build a DataFrame with `length` lines per source, each containing its line number."""
    lines_df = spark.range(num_sources * length).selectExpr(
        f"concat('s', id % {num_sources})", f"id div {num_sources} + 1"
    )
    return lines_df.toDF("source", "number").selectExpr("*", "string(number) AS line")


def test_direct_write_of_many_small_files_matches_spark_writer(
    awkward_spark, tmp_path, written_by_spark
):
    notes_path = f"{write_tables(tmp_path / 'in', {'note_files': NOTE_FILES + EDGE_CASE_NOTE_FILES})}/note_files.parquet"
    write_file(tmp_path / "replaced/json/file=gone.csv@1/part-0.txt", "{}")
    for output in ("n ew%20", "replaced"):
        jobs.convert_csv_to_json(awkward_spark, notes_path, f"{tmp_path}/{output}")
        errors = read_csv_records(tmp_path / output / "problems")
        assert [(row["file_name"], row["problem"]) for row in errors] == [
            ("latin.csv", NOT_UTF_8)
        ]
    assert written_by_spark == [f"{tmp_path}/replaced/json"]
    contents = texts(tmp_path / "n ew%20/json")
    assert contents == texts(tmp_path / "replaced/json")
    assert contents["file=twice.csv@52"] == b'{"a":"1"}\n' * 2 + b'{"a":"2"}\n' * 2


def test_skewed_source_is_split_into_ordered_part_files(
    spark, tmp_path, written_by_spark
):
    lines_df = make_numbered_lines(spark, 200, 2).union(
        make_numbered_lines(spark, 1, 25_000).replace("s0", "long")
    )
    sinks.write_lines_per_source(
        lines_df.repartition(5), f"{tmp_path}/out", "source", "number", "line"
    )
    assert written_by_spark == [] and len(list(tmp_path.glob("out/source=long/*"))) == 3
    assert read_json_records(tmp_path / "out/source=long") == list(range(1, 25_001))


@pytest.mark.parametrize(
    "sources, length", [(3, 2), (40, 2000), (40, 0)], ids=["few", "long", "none"]
)
def test_few_large_or_empty_sources_use_spark_writer(
    spark, tmp_path, written_by_spark, sources, length
):
    sinks.write_lines_per_source(
        make_numbered_lines(spark, sources, length),
        f"{tmp_path}/out",
        "source",
        "number",
        "line",
    )
    assert written_by_spark == [f"{tmp_path}/out"]
    assert read_json_records(tmp_path / "out") == list(range(1, length + 1)) * sources


def test_write_part_files_is_idempotent(spark, tmp_path):
    for _ in range(2):
        source_folders.write_part_files(
            make_numbered_lines(spark, 40, 2), str(tmp_path), "source"
        )
    assert read_json_records(tmp_path) == [1, 2] * 40


def test_failed_write_leaves_no_partial_part_files_or_success_marker(spark, tmp_path):
    with pytest.raises(Py4JJavaError, match="too long"):
        source_folders.write_part_files(
            make_numbered_lines(spark, 40, 2).replace("s0", "z" * 400),
            str(tmp_path),
            "source",
        )
    assert {part_file.read_bytes() for part_file in tmp_path.glob("*/part-*")} <= {
        b"1\n2\n"
    }
    assert not (tmp_path / "_SUCCESS").exists()
