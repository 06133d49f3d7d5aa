"""Tests for intermediate result storage and the query catalog."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from gridflow.catalog import all_queries
from gridflow.cli import main
from gridflow.session import (
    keeps_only_result,
    materialize_as_table,
    run_folder,
    scratch_scope,
    get_shared_folder,
)


def make_stub_session(master, conf):
    """Return a stub session, since a real one cannot change its master or its checkpoint directory."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_runs_get_unique_folders_under_checkpoint_dir():
    spark = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    first = run_folder(spark, "job")
    second = run_folder(spark, "job")
    assert first != second and first.startswith("hdfs:///shared/job-")


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session("yarn", {}))


def test_local_session_falls_back_to_single_temp_folder():
    spark = make_stub_session("local[2]", {})
    assert get_shared_folder(spark) == get_shared_folder(spark)


def get_table_folder(df):
    return Path(df.inputFiles()[0].removeprefix("file://")).parent


def test_intermediate_tables_are_deleted_on_scope_exit(spark):
    intermediates = []

    @keeps_only_result
    def duplicate_rows(df):
        intermediates.append(materialize_as_table(df))
        return intermediates[0].union(intermediates[0])

    with scratch_scope():
        result = duplicate_rows(spark.range(3))
        assert result.count() == 6 and not get_table_folder(intermediates[0]).exists()
    assert not get_table_folder(result).exists()


def test_cli_command_cleans_up_tables_in_shared_folder(spark, tiny_folder, tmp_path):
    shared_folder = Path(get_shared_folder(spark).removeprefix("file:"))
    files_before = set(shared_folder.rglob("*.parquet"))
    assert (
        main(
            ["report", "hot_spots", "--tables", tiny_folder, "--output", str(tmp_path)]
        )
        == 0
    )
    assert set(shared_folder.rglob("*.parquet")) == files_before


def test_list_command_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(all_queries())
