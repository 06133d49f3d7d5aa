"""Incrementally maintain one hourly snapshot per file name as files are redelivered."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridflow.operators.ordered import sum_before
from gridflow.plans.deliveries.audit import validate_deliveries
from gridflow.plans.deliveries.records import read_accepted_readings
from gridflow.plans.exports.flows import get_first_study_readings
from gridflow.session import materialize_as_table, scratch_scope
from gridflow.sources.deliveries import is_listing
from gridflow.sources.filesystem import Storage
from gridflow.sources.listing import with_digest
from gridflow.sources.sinks import (
    empty_table,
    read_csv_per_source,
    read_table_or_empty,
    write_csv_per_source,
)

LEDGER_SCHEMA = "file_id long, file_name string, status string, reason string, path string, digest string"
SNAPSHOT_SCHEMA = (
    "file_id long, record_no long, file_name string, grid_id long, clock_time timestamp_ntz, "
    "c2 double, c4 double, c7 double, d1 string"
)


class FileSnapshots:
    """Manage one CSV snapshot per file name under `<folder>/snapshots`, plus a ledger of processed deliveries.

    A snapshot is moved into place only once fully written, and the ledger is updated afterwards. Processing is
    idempotent, so a delivery missing from the ledger is safely reprocessed.

    Deliveries in a table are identified by ID. A file on storage is new if its content digest differs from the latest
    ledger entry for its path, regardless of its modification time, and it is ordered after all existing entries.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._outputs = f"{folder}/snapshots"
        self._ledger = f"{folder}/ledger"

    def ledger(self) -> DataFrame:
        """Return the processed deliveries: `finished`, `superseded` before being loaded, or not accepted."""
        return read_table_or_empty(
            self._spark, self._ledger, StructType.fromDDL(LEDGER_SCHEMA)
        )

    def rows(self) -> DataFrame:
        """Read the snapshot rows for every file name that has a finished delivery."""
        schema = StructType.fromDDL(SNAPSHOT_SCHEMA)
        if not Storage(self._spark).exists(self._outputs):
            return empty_table(self._spark, schema)
        finished_entries = self.ledger().filter(F.col("status") == "finished")
        return read_csv_per_source(finished_entries, self._outputs, schema, "file_name")

    def update(
        self, files: DataFrame, cells: DataFrame | Iterable[int], waves: int = 1
    ) -> None:
        """Process every delivery that is not yet in the ledger.

        File names are hashed into `waves` batches that are committed in turn, so a failure loses at most one batch.
        """
        allowed_cells = cells if isinstance(cells, DataFrame) else list(cells)
        with scratch_scope():
            if is_listing(files):
                files = self._changed(files)
            for batch_id in range(waves):
                self._update_wave(
                    files.filter(F.pmod(F.hash("file_name"), F.lit(waves)) == batch_id),
                    allowed_cells,
                )

    def _changed(self, listing: DataFrame) -> DataFrame:
        """Return the files with new or changed content, assigning IDs that follow the ledger's highest ID."""
        ledger = self.ledger()
        (max_file_id,) = ledger.agg(F.zeroifnull(F.max("file_id"))).first()
        latest_digests = ledger.groupBy("path").agg(
            F.max_by("digest", "file_id").alias("digest")
        )
        changed = (
            with_digest(listing)
            .join(latest_digests, latest_digests.columns, "left_anti")
            .withColumn("one", F.lit(1))
        )
        ranked = sum_before(
            changed,
            [],
            "file_id",
            F.floor(F.col("modified_ms") / 60_000),
            "one",
            "earlier",
        )
        return materialize_as_table(
            ranked.withColumn("file_id", max_file_id + 1 + F.col("earlier")).drop(
                "one", "earlier"
            )
        )

    def _update_wave(self, files: DataFrame, cells: DataFrame | list[int]) -> None:
        delivery_keys = ["file_id", "file_name"]
        ledger = self.ledger()
        validated = (
            ledger.limit(0)
            .unionByName(validate_deliveries(files), allowMissingColumns=True)
            .select(*ledger.columns)
        )
        unprocessed = materialize_as_table(
            validated.join(ledger, delivery_keys, "left_anti")
        )
        if unprocessed.isEmpty():
            return
        latest_ids = (
            unprocessed.unionByName(ledger)
            .filter(F.col("status").isin("accepted", "finished"))
            .groupBy("file_name")
            .agg(F.max("file_id").alias("latest"))
        )
        status = (
            F.when(F.col("status") != "accepted", F.col("status"))
            .when(F.col("file_id") == F.col("latest"), "finished")
            .otherwise("superseded")
        )
        new_entries = materialize_as_table(
            unprocessed.join(latest_ids, "file_name", "left").withColumn(
                "status", status
            )
        )
        files_to_load = new_entries.filter(F.col("status") == "finished")
        readings = read_accepted_readings(files, files_to_load.select("file_id"))
        snapshot = get_first_study_readings(
            readings.withColumn("record_id", F.col("record_no")), cells, delivery_keys
        )
        snapshot = materialize_as_table(
            snapshot.select(*StructType.fromDDL(SNAPSHOT_SCHEMA).names)
        )
        write_csv_per_source(
            snapshot, self._outputs, "file_name", all_sources=files_to_load
        )
        new_entries.select(*ledger.columns).write.mode("append").parquet(self._ledger)
