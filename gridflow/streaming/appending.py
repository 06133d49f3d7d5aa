"""Stateless, append-only streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from gridflow.plans.deliveries.audit import validate_deliveries
from gridflow.plans.deliveries.records import scan_reading_files
from gridflow.plans.exports.flows import enriched_readings
from gridflow.sources.sinks import empty_table, read_table_or_empty, write_table
from gridflow.sources.tables import SCHEMAS, parse_raw_readings
from gridflow.streaming.live import LiveTable, for_each_batch

LEDGER_SCHEMA = (
    "file_id long, file_name string, status string, records long, positive_records long, "
    "first_time timestamp_ntz, last_time timestamp_ntz"
)


class EnrichedExport(LiveTable):
    """The enriched export, including `record_id`, built from a stream of typed readings.

    Each batch is joined separately, so that salting adapts to its skew, and is written to its own partition, so that
    replays are idempotent.
    """

    def __init__(
        self, spark: SparkSession, folder: str, grid: DataFrame, weather: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self._grid = grid
        self._weather = weather

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def write_batch(readings: DataFrame, batch_id: int) -> None:
            write_table(
                self._enriched(readings), f"{self.folder}/rows/batch={batch_id}"
            )

        return for_each_batch(stream_df, write_batch)

    def read(self) -> DataFrame:
        empty_df = parse_raw_readings(
            empty_table(self.spark, StructType.fromDDL(SCHEMAS["readings"]))
        )
        return read_table_or_empty(
            self.spark, f"{self.folder}/rows", self._enriched(empty_df).schema
        )

    def _enriched(self, readings: DataFrame) -> DataFrame:
        return enriched_readings(
            readings, self._grid, self._weather, keep=["record_id"]
        )


class FileIntake(LiveTable):
    """Ingest a stream of complete files into a ledger of all deliveries and a table of records from accepted ones.

    Each batch writes its own partitions, with the ledger last, so a replayed batch overwrites only its own output.
    """

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(stream_df, self._take_in)

    def read(self) -> DataFrame:
        return read_table_or_empty(
            self.spark, f"{self.folder}/ledger", StructType.fromDDL(LEDGER_SCHEMA)
        )

    def records(self) -> DataFrame:
        """Return the typed records of all loaded deliveries."""
        return self.spark.read.parquet(f"{self.folder}/records").drop("batch")

    def _take_in(self, files_df: DataFrame, batch_id: int) -> None:
        loaded_df = write_table(
            scan_reading_files(files_df), f"{self.folder}/records/batch={batch_id}"
        )
        file_stats = loaded_df.groupBy("file_id").agg(
            F.count("*").alias("records"),
            F.count_if(F.col("c2") > 0).alias("positive_records"),
            F.min("clock_time").alias("first_time"),
            F.max("clock_time").alias("last_time"),
        )
        is_accepted = F.col("status") == "accepted"
        ledger_df = (
            validate_deliveries(files_df)
            .select("file_id", "file_name", "status")
            .join(file_stats, "file_id", "left")
            .withColumns(
                {
                    name: F.when(is_accepted, F.zeroifnull(name))
                    for name in ("records", "positive_records")
                }
            )
            .withColumn(
                "status", F.when(is_accepted, "loaded").otherwise(F.col("status"))
            )
        )
        write_table(ledger_df, f"{self.folder}/ledger/batch={batch_id}")
