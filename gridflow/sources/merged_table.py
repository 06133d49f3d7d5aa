"""Versioned Parquet tables with sequential, crash-safe commits.

Each change writes its rows once, to a new folder under `data`. It commits atomically when a manifest listing the
table's folders is renamed into `versions`, so readers never see a partial write. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridflow.functions.times import date_of
from gridflow.sources.filesystem import ManagedFolder, Storage, escape_glob
from gridflow.sources.sinks import empty_table, partitioned

GRAINS = ("day", "week", "month")


class Partitioning(NamedTuple):
    """A partition column's name and the expression that computes it, which must have bounded cardinality."""

    name: str
    value: Column


def partition_by_period(time_col: str, grain: str) -> Partitioning:
    """Partition by the day, week or month of `time_col`, using the period's start date as the partition value."""
    if grain not in GRAINS:
        raise ValueError(f"The grain must be one of {', '.join(GRAINS)}, not {grain}")
    date = date_of(F.col(time_col))
    return Partitioning(grain, date if grain == "day" else F.trunc(date, grain))


class _VersionedTable:
    """Base table whose version manifests map partition or layer labels to their paths under `data`."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, layout: str
    ) -> None:
        self._spark = spark
        self._storage = Storage(spark)
        self._folder = folder
        self._schema = StructType.fromDDL(schema)
        self.columns = self._schema.names
        self._made: dict[str, ManagedFolder] = {}
        # Version numbers are contiguous, so a binary search finds the next one without listing them all.
        self._versions = bisect_left(
            range(1 << 32), True, key=lambda v: not self._storage.exists(self._note(v))
        )
        self._current = {"layout": layout, "change": None, "parts": {}}
        if self._versions:
            self._current = json.loads(
                self._storage.read_text(self._note(self._versions - 1))
            )
        if self._current["layout"] != layout:
            raise ValueError(f"The table in {folder} is not {layout}")

    def is_last(self, change: str | int) -> bool:
        """Return whether `change` is the last committed change ID, as when a stream replays a batch after a restart."""
        return change == self._current["change"]

    def unused_folders(self) -> list[str]:
        """List unreferenced folders that can be deleted. A run only cleans up superseded folders it wrote itself."""
        data_folders = self._storage.folders(f"{escape_glob(self._folder)}/data/*")
        return [
            path
            for path in data_folders
            if path.rpartition("/")[2] not in self._folders_in_use()
        ]

    def _note(self, version: int) -> str:
        return f"{self._folder}/versions/{version}"

    def _folders_in_use(self) -> set[str]:
        return {path.partition("/")[0] for path in self._current["parts"].values()}

    def _read(self, labels: Sequence[str] | None = None) -> DataFrame:
        parts = (
            path
            for label, path in self._current["parts"].items()
            if labels is None or label in labels
        )
        paths = [escape_glob(f"{self._folder}/data/{path}") for path in parts]
        if not paths:
            return empty_table(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _new_folder(self) -> tuple[str, str]:
        """Create a folder under `data` and return its name and path."""
        folder = self._storage.new_folder(f"{self._folder}/data")
        name = folder.path.rpartition("/")[2]
        self._made[name] = folder
        return name, folder.path

    def _publish(
        self,
        change: str | int,
        data_path: str,
        removed: Sequence[str],
        added: dict[str, str],
    ) -> None:
        retained = {
            label: path
            for label, path in self._current["parts"].items()
            if label not in removed
        }
        manifest = {**self._current, "change": change, "parts": retained | added}
        self._storage.write_text(f"{data_path}/_note", json.dumps(manifest))
        self._storage.rename(f"{data_path}/_note", self._note(self._versions))
        self._current, self._versions = manifest, self._versions + 1
        for name in set(self._made) - self._folders_in_use():
            self._made.pop(name).remove()


class MergedTable(_VersionedTable):
    """A table with an immutable `partitioning`, where each change rewrites only the affected partitions."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, partitioning: Partitioning
    ) -> None:
        self._part, self._partition = partitioning
        super().__init__(spark, folder, schema, f"partitioned by {self._part}")

    def read(self, partitions: Sequence[Any] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        return self._read(None if partitions is None else list(map(str, partitions)))

    def partitions_of(self, rows: DataFrame) -> list[Any]:
        """Return the distinct partition values of `rows`."""
        return [value for (value,) in rows.select(self._partition).distinct().collect()]

    @property
    def partition_column(self) -> str:
        """The name of the partition column added by `gather`."""
        return self._part

    def gather(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Add the partition column and repartition evenly by that column and `keys`.

        Hash partitioning needs no sampling, but every task then writes to every table partition, which is acceptable
        only for monthly partitions. Others use range partitioning, where Spark evaluates the input again to find bounds.
        """
        df = rows.withColumn(self._part, self._partition)
        repartition = df.repartition if self._part == "month" else df.repartitionByRange
        return repartition(self._part, *keys)

    def revise(
        self,
        change: str | int,
        affected: DataFrame | Sequence[Any],
        transform: Callable[[DataFrame], DataFrame],
        gathered: bool = False,
    ) -> None:
        """Overwrite the affected partitions with `transform` of their rows. No-op if `change` was the last commit.

        `affected` is a list of partition values or a DataFrame to derive them from. Set `gathered` if the output of
        `transform` is already repartitioned by `gather`, so that it is written without another shuffle.
        """
        if self.is_last(change):
            return
        if isinstance(affected, DataFrame):
            affected = self.partitions_of(affected) if self._current["parts"] else []
        name, path = self._new_folder()
        rows = transform(self.read(affected))
        if gathered:
            rows = rows.select(*self.columns, self._part)
        else:
            rows = rows.select(*self.columns).withColumn(self._part, self._partition)
        partitioned(rows, self._part, gathered).parquet(path)
        written = [
            folder.rpartition("=")[2]
            for folder in self._storage.folders(f"{escape_glob(path)}/{self._part}=*")
        ]
        added = {value: f"{name}/{self._part}={value}" for value in written}
        self._publish(change, path, list(map(str, affected)), added)


class LayeredTable(_VersionedTable):
    """A merge-on-read table where each change appends a layer, so write cost scales with the change, not the table.

    `combine` reduces the rows of any set of layers to one per key. Every `fan_in` layers of the same level are compacted
    into one, so write amplification and the number of layers per read are logarithmic in the number of changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        fan_in: int = 8,
    ) -> None:
        super().__init__(spark, folder, schema, "layered")
        self._combine, self._fan_in = combine, fan_in

    def read(self) -> DataFrame:
        """Read all layers and merge them into one row per key."""
        return self._combine(self._read())

    def add(self, change: str | int, rows: DataFrame) -> None:
        """Append `rows` as a new layer, compacting as needed. No-op if `change` was the last commit."""
        if self.is_last(change):
            return
        layer_id, span = self._versions + 1, 1
        while layer_id % (span * self._fan_in) == 0:
            span *= self._fan_in
        layers_to_compact = [
            label for label in self._current["parts"] if int(label) > layer_id - span
        ]
        name, path = self._new_folder()
        layer = (
            self._combine(self._read(layers_to_compact).unionByName(rows))
            if layers_to_compact
            else rows
        )
        layer.select(*self.columns).write.parquet(path, mode="append")
        self._publish(change, path, layers_to_compact, {str(layer_id): name})
