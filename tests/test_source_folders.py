"""Tests for output partitioned across many sources. All names and rows, including the edge cases, are synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import DataFrameWriter

from gridflow.plans.deliveries import jobs, snapshots
from gridflow.sources import sinks
from tests.compare import collect_rows
from tests.files import HEADER, get_file_mtimes, write_file

SCHEMA = 'source string, id long, `a, "text"` string'
SOURCE_NAMES = [f"s{i}" for i in range(40)]
EDGE_CASE_SOURCE_NAMES = [
    "../up",
    "a/b=c:d",
    "50%2F +",
    "_x.csv.gz",
    "é😀",
    " l\nf\t",
    "".join(map(chr, range(33, 128))),
]
EDGE_CASE_STRINGS = [
    " padded ",
    '"quote", comma',
    'a"b',
    '"',
    "back\\",
    "l\n\nf\n",
    "cr\r\nlf",
    "lone\rcr",
    "#1 é\x85😀",
    "",
    None,
]


def read_part_files(folder: Path) -> dict[str, list[bytes]]:
    """Return the contents of the part files in each subfolder, keyed by subfolder name."""
    return {
        subfolder.name: [part.read_bytes() for part in subfolder.glob("part-*")]
        for subfolder in folder.iterdir()
    }


def test_snapshot_task_count_does_not_scale_with_file_count(spark, tmp_path):
    def count_tasks(num_files: int) -> int:
        content_expr = f"encode(concat('{HEADER}\\n1,2022-07-01 10:00,', id + 1, ',,,'), 'UTF-8') AS file_bytes"
        files = spark.range(num_files).selectExpr(
            "id AS file_id", "concat(id, '.csv') AS file_name", content_expr
        )
        files.write.parquet(table_path := f"{tmp_path}/{num_files}.parquet")
        context.setLocalProperty("spark.jobGroup.id", table_path)
        try:
            result = jobs.update_file_snapshots(
                spark, table_path, [1], f"{tmp_path}/out{num_files}"
            )
            assert sorted(collect_rows(result.select("c2", "file_name"))) == [
                (n + 1, f"{n}.csv") for n in range(num_files)
            ]
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)
        assert len(read_part_files(tmp_path / f"out{num_files}/snapshots")) == num_files
        stage_ids = {
            stage_id
            for job_id in tracker.getJobIdsForGroup(table_path)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        return sum(
            stage.numCompletedTasks
            for stage in map(tracker.getStageInfo, stage_ids)
            if stage
        )

    context = spark.sparkContext
    tracker = context.statusTracker()
    assert count_tasks(440) < count_tasks(40) + 100


def test_csv_io_for_many_new_sources_matches_native_spark(awkward_spark, tmp_path):
    rows = [
        (name, i, EDGE_CASE_STRINGS[i % len(EDGE_CASE_STRINGS)])
        for i, name in enumerate([*SOURCE_NAMES, *EDGE_CASE_SOURCE_NAMES, None])
    ]
    df = awkward_spark.createDataFrame(rows, SCHEMA)
    sinks.write_csv_per_source(df, f"{tmp_path}/o ut%20")
    df.write.partitionBy("source").csv(
        f"{tmp_path}/plain", header=True, **sinks.CSV_DIALECT
    )
    assert {
        **read_part_files(tmp_path / "o ut%20"),
        "_SUCCESS": [],
        "._SUCCESS.crc": [],
    } == read_part_files(tmp_path / "plain")
    result = sinks.read_csv_per_source(
        df.dropna(subset="source"), f"{tmp_path}/o ut%20", df.schema
    )
    expected = sinks.read_csv_export(
        awkward_spark, f"{tmp_path}/plain", df.schema
    ).dropna(subset="source")
    assert sorted(collect_rows(result)) == sorted(collect_rows(expected))


def test_single_write_handles_new_large_emptied_and_overwritten_sources(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "ROWS_PER_FILE", 3)
    all_sources = spark.createDataFrame(
        [(name,) for name in [*SOURCE_NAMES, "large", "new", "bare"]], "source string"
    )
    old_rows = [
        *((name, 0, "old") for name in [*SOURCE_NAMES, "kept"]),
        *(("s1", i, "old") for i in range(1, 8)),
    ]
    sinks.write_csv_per_source(spark.createDataFrame(old_rows, SCHEMA), str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path / "source=kept")
    new_rows = [
        *((name, 1, "new") for name in [*SOURCE_NAMES[1:], "new"]),
        *(("large", i, "new") for i in range(7)),
    ]
    df = spark.createDataFrame(new_rows, SCHEMA)
    sinks.write_csv_per_source(df, str(tmp_path), all_sources=all_sources)
    assert sorted(
        collect_rows(
            sinks.read_csv_per_source(
                all_sources.union(all_sources), str(tmp_path), df.schema
            )
        )
    ) == sorted(new_rows)
    outputs = read_part_files(tmp_path)
    assert (
        len(outputs) == 44
        and len(outputs["source=large"]) >= 3
        and len(outputs["source=s1"]) == 1
    )
    assert outputs["source=s0"] == outputs["source=bare"] == [b'id,"a, ""text"""\n']
    assert get_file_mtimes(tmp_path / "source=kept") == mtimes_before


def test_failed_write_of_many_sources_leaves_no_partial_outputs(spark, tmp_path):
    rows = [(name, 1) for name in [*SOURCE_NAMES, "too long" * 50] for _ in range(3)]
    with pytest.raises(PythonException, match="too long"):
        sinks.write_csv_per_source(
            spark.createDataFrame(rows, "source string, id long"), str(tmp_path)
        )
    assert {part.read_bytes() for part in tmp_path.glob("source=*/*")} == {
        b"id\n1\n1\n1\n"
    }


def test_update_of_many_snapshots_resumes_after_interruption(
    spark, tmp_path, monkeypatch
):
    def update():
        result = jobs.update_file_snapshots(
            spark, f"{tmp_path}/in", [1], f"{tmp_path}/out"
        )
        return sorted(collect_rows(result.select("c2", "file_name")))

    def write_then_interrupt(*args, **kwargs):
        sinks.write_csv_per_source(*args, **kwargs)
        raise InterruptedError

    for count, name in enumerate(SOURCE_NAMES):
        write_file(
            tmp_path / f"in/{name}.csv", HEADER, f"1,2022-07-01 10:00,{count},,,"
        )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(snapshots, "write_csv_per_source", write_then_interrupt)
        update()
    expected = [
        (count, f"{name}.csv") for count, name in enumerate(SOURCE_NAMES) if count
    ]
    assert update() == expected
    mtimes_before = get_file_mtimes(tmp_path / "out")
    assert update() == expected and get_file_mtimes(tmp_path / "out") == mtimes_before


def test_many_sources_round_trip_on_spark_only_filesystem(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.outputs.link./out", tmp_path.as_uri())
    df = session.createDataFrame([(name, 1, "a") for name in SOURCE_NAMES], SCHEMA)
    sinks.write_csv_per_source(df, "viewfs://outputs/out/all")
    assert sorted(
        collect_rows(
            sinks.read_csv_per_source(df, "viewfs://outputs/out/all", df.schema)
        )
    ) == sorted(collect_rows(df))


def test_writing_few_sources_does_not_modify_shared_session_conf(
    spark, tmp_path, monkeypatch
):
    original_csv = DataFrameWriter.csv
    conf_values = []

    def spy_on_csv(*args, **kwargs):
        conf_values.append(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        original_csv(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "csv", spy_on_csv)
    sinks.write_csv_per_source(
        spark.createDataFrame([("a", 1)], "source string, id long"), str(tmp_path)
    )
    assert conf_values == ["0"]
    assert read_part_files(tmp_path) == {"source=a": [b"id\n1\n"]}
