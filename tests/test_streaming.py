"""Test that streaming output is independent of micro-batch boundaries, batch order and restarts."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gridflow.expected_sql import get_expected_sql
from gridflow.sources.merged_table import MergedTable
from gridflow.sources.tables import Tables, parse_raw_readings
from gridflow.streaming import queries
from gridflow.streaming.aggregating import CellStatus
from gridflow.streaming.appending import FileIntake
from gridflow.streaming.jobs import run_stream
from tests.builders import make_arrow_table, with_record_ids, make_reading
from tests.compare import assert_matches_sql, at, collect_rows
from tests.odd_tables import generate_edge_case_tables

STREAMS = {
    "file-intake": queries.stream_file_intake,
    "enriched-readings": queries.stream_enriched_readings,
    "hourly-snapshot": queries.stream_hourly_snapshot,
    "town-windows": queries.stream_town_windows,
    "cell-status": queries.stream_cell_status,
    "crowding-incidents": queries.stream_crowding_sessions,
    "surge-alerts": queries.stream_surge_alerts,
}


class StreamHarness:
    """Test harness that appends files to input tables and runs one streaming job over them."""

    def __init__(self, spark, path, stream, grain="day"):
        self.tables = path / "tables"
        self.output = path / "output"
        self.run = lambda: run_stream(
            spark, stream, str(self.tables), str(self.output), grain, files_per_batch=1
        )

    def add(self, table_name, rows):
        folder = self.tables / f"{table_name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, rows),
            folder / f"{len(list(folder.iterdir()))}.parquet",
        )

    def after(self, first_id, *readings):
        self.add("readings", with_record_ids(readings, first_id))
        return sorted(collect_rows(self.run()))

    def forget_last_commit(self):
        """Delete the first batch's checkpoint commit to simulate a crash just after its output was written."""
        for name in ("0", ".0.crc", "0.crc"):
            (self.output / "checkpoint/commits" / name).unlink(missing_ok=True)


@pytest.mark.parametrize("stream", STREAMS)
def test_out_of_order_and_replayed_batches_match_batch_result(spark, tmp_path, stream):
    harness = StreamHarness(spark, tmp_path, stream, grain="month")
    tables = generate_edge_case_tables(seed=1)
    source_table = "reading_files" if stream == "file-intake" else "readings"
    rows = tables.pop(source_table)
    random.Random(0).shuffle(rows)
    for name, static_rows in tables.items():
        harness.add(name, static_rows)

    harness.add(source_table, rows[0::3])
    harness.run()
    harness.forget_last_commit()
    harness.add(source_table, rows[1::3])
    harness.add(source_table, rows[2::3])
    result = harness.run()
    assert_matches_sql(result, get_expected_sql(STREAMS[stream]), str(harness.tables))
    if stream == "file-intake":
        loaded = FileIntake(spark, str(harness.output)).records()
        assert loaded.count() == sum(row.records or 0 for row in result.collect())


@pytest.mark.parametrize(
    "stream", ["enriched-readings", "hourly-snapshot", "town-windows"]
)
def test_streams_use_salted_joins_when_broadcast_is_unavailable(
    awkward_spark, odd_folder, stream
):
    assert_matches_sql(
        STREAMS[stream](awkward_spark, odd_folder),
        get_expected_sql(STREAMS[stream]),
        odd_folder,
    )


def test_running_stream_ingests_file_with_old_mtime(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "cell-status")
    harness.add("readings", with_record_ids([make_reading(1, "2022-07-02", 5)]))
    table = CellStatus(spark, str(harness.output))
    query = table.start(
        parse_raw_readings(Tables(spark, str(harness.tables)).stream("readings")),
        every="1 second",
    )
    try:
        query.processAllAvailable()
        late_file = tmp_path / "late.parquet"
        pq.write_table(
            make_arrow_table(
                "readings", with_record_ids([make_reading(1, "2022-07-01", 9)], 2)
            ),
            late_file,
        )
        os.utime(late_file, (1_000, 1_000))
        late_file.rename(harness.tables / "readings.parquet" / late_file.name)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(table.read()) == [
        (1, 2, at("2022-07-02"), 5, None, 9, at("2022-07-01"))
    ]


def test_late_record_merges_two_incidents_across_midnight(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "crowding-incidents")
    assert (
        len(
            harness.after(
                1,
                make_reading(1, "2022-07-01 23:30", 100),
                make_reading(1, "2022-07-02 00:15", 300),
            )
        )
        == 2
    )
    merged = harness.after(3, make_reading(1, "2022-07-02 00:01", 150))
    assert merged == [(1, at("2022-07-01 23:30"), at("2022-07-02 00:15"), 3, 300)]


def test_zero_count_record_with_lower_id_retracts_hourly_row(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "hourly-snapshot")
    harness.add("study_cells", [(1,)])
    assert len(harness.after(5, make_reading(1, "2022-07-01 10:00", 9))) == 1
    assert harness.after(1, make_reading(1, "2022-07-01 10:30", 0)) == []
    assert harness.after(3, make_reading(1, "2022-07-01 10:45", 7)) == []


def test_alerts_are_updated_and_retracted_across_restart(spark, tmp_path, monkeypatch):
    harness = StreamHarness(spark, tmp_path, "surge-alerts")
    first_batch = [
        make_reading(1, "2022-07-01 23:10", 20),
        make_reading(1, "2022-07-02 00:10", 80),
    ]
    assert harness.after(1, *first_batch) == [(1, at("2022-07-02"), 80, 20, 4)]
    # This batch rewrites the alert's day partition without reading the previous day, which the alert depends on.
    assert harness.after(3, make_reading(2, "2022-07-02 12:00", 5)) == [
        (1, at("2022-07-02"), 80, 20, 4)
    ]

    original_revise = MergedTable.revise

    def fail_before_writing_alerts(table, *args):
        if "ratio" in table.columns:
            raise RuntimeError("stopped for the test")
        original_revise(table, *args)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(MergedTable, "revise", fail_before_writing_alerts)
        harness.after(4, make_reading(1, "2022-07-01 23:20", 44))
    assert collect_rows(harness.run()) == [(1, at("2022-07-02"), 80, 32, 2.5)]
    assert harness.after(5, make_reading(1, "2022-07-01 23:30", 200)) == []
