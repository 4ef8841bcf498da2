"""Parquet tables partitioned by day."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, count
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    StringType,
    StructField,
    StructType,
)

from veilhouse.concurrency import run_in_parallel
from veilhouse.dataset import ADDRESS_HASH, DAY, MASKED_AT_REST, VERSION_HASH
from veilhouse.sources import files, parquet

_MASKED_FLAG_FIELD = StructField(MASKED_AT_REST, BooleanType())
_HIDDEN_SCHEMA = (
    StructType([_MASKED_FLAG_FIELD])
    .add(ADDRESS_HASH, StringType())
    .add(VERSION_HASH, BinaryType())
)

# Marker file for a partition whose rows have all been deleted.
_CLEARED = "_CLEARED"


class SchemaMismatch(ValueError):
    """The columns or types of a batch differ from those of the table."""


class WriteResult(NamedTuple):
    """The day partitions and number of rows written to a table."""

    days: list[date]
    rows: int


def days_of(rows: DataFrame, day: str = DAY) -> list[date]:
    """Return the sorted distinct days in ``rows``. Low cardinality makes them safe to collect."""
    return sorted(row[0] for row in rows.select(day).distinct().collect())


def _get_column_types(schema: StructType, ignore: Sequence[str]) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema if f.name not in ignore}


class DayPartitionedTable:
    """A table at ``path`` that is partitioned by ``day`` and overwritten by partition.

    This is plain partitioned Parquet, so it supports only one writer at a time, and a concurrent
    reader may see a partial write; use `SnapshotTable` for snapshot isolation. Each file is sorted
    by ``cluster_by``, so filters skip most pages. Bloom filters on ``look_up_by`` let lookups skip
    entire row groups that do not contain the value.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        day: str = DAY,
        cluster_by: Sequence[str] = (),
        look_up_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.day = day
        self.cluster_by = cluster_by
        self._write_options = parquet.lookup_options(look_up_by)
        self._files_checked = False

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def folder(self, day: date) -> str:
        return f"{self.path}/{self.day}={day.isoformat()}"

    def days(self) -> list[date]:
        """Return the sorted partition dates, omitting cleared partitions that are still empty."""
        prefix = f"{self.day}="
        cleared = files.list_folders_containing(self.spark, self.path, _CLEARED)
        return [
            date.fromisoformat(name.removeprefix(prefix))
            for name in files.list_names(self.spark, self.path)
            if name.startswith(prefix) and (name not in cleared or self._has_data(name))
        ]

    def _has_data(self, folder_name: str) -> bool:
        names = files.list_names(self.spark, f"{self.path}/{folder_name}")
        return not all(name.startswith(("_", ".")) for name in names)

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the partitions for ``days`` (default: all). A missing table reads as empty."""
        return self._read(self.schema, days)

    def read_flagged(self, days: Iterable[date] | None = None) -> DataFrame:
        """Like `read`, but include the `MASKED_AT_REST` flag that masking checks."""
        return self._read(StructType([*self.schema, _MASKED_FLAG_FIELD]), days)

    def read_whole(self, days: Iterable[date] | None = None) -> DataFrame:
        """Like `read`, but include all hidden columns. Jobs that rewrite rows must keep them."""
        return self._read(StructType([*self.schema, *_HIDDEN_SCHEMA]), days)

    def _read(self, schema: StructType, days: Iterable[date] | None) -> DataFrame:
        if days is None:
            return parquet.read_or_empty(self.spark, self.path, schema)
        folders = self._existing_folders(days)
        if not folders:
            return parquet.create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*folders).select(*schema.names)

    def _existing_folders(self, days: Iterable[date]) -> list[str]:
        requested = set(days)
        return (
            [self.folder(day) for day in self.days() if day in requested]
            if requested
            else []
        )

    def check(self, schema: StructType) -> None:
        """Validate ``schema`` and the on-disk schema against the declared table schema."""
        self._require_same(schema, "the batch", ignore=_HIDDEN_SCHEMA.names)
        if not self._files_checked:
            self._require_same(
                self._schema_on_disk(), "the files", [*_HIDDEN_SCHEMA.names, self.day]
            )
            self._files_checked = True

    def _schema_on_disk(self) -> StructType:
        """Infer the schema from the latest non-empty partition. A crash may leave an empty one."""
        for day in reversed(self.days()):
            try:
                return self.spark.read.parquet(self.folder(day)).schema
            except AnalysisException as error:
                if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                    raise
        return self.schema

    def _require_same(
        self, schema: StructType, source_name: str, ignore: Sequence[str]
    ) -> None:
        expected = _get_column_types(self.schema, ignore)
        actual = _get_column_types(schema, ignore)
        mismatched = sorted({name for name, _ in expected.items() ^ actual.items()})
        if mismatched:
            raise SchemaMismatch(
                f"{source_name} and the table {self.path} differ in {mismatched}"
            )

    def replace_days(
        self, rows: DataFrame, days: Iterable[date] = (), regroup: bool = True
    ) -> WriteResult:
        """Overwrite every day partition present in ``rows``, creating the table if needed.

        Partitions in ``days`` that receive no rows are cleared; all others are left unchanged.
        ``rows`` may be read from this table, since Spark swaps the folders after all tasks finish.
        If not shuffled since that read, they are still grouped by day and need no ``regroup``.
        """
        self.check(rows.schema)
        observation = Observation()
        observed_df = (self.balanced(rows) if regroup else rows).observe(
            observation, collect_set(self.day).alias("days"), count("*").alias("rows")
        )
        writer = self._sorted(observed_df).write.partitionBy(self.day).mode("overwrite")
        writer.options(**self._write_options, partitionOverwriteMode="dynamic").parquet(
            self.path
        )
        result = WriteResult(sorted(observation.get["days"]), observation.get["rows"])
        self.clear_days(set(days) - set(result.days))
        return result

    def clear_days(self, days: Iterable[date]) -> None:
        """Truncate the partitions for ``days``, so they have no data files and are not listed."""

        def truncate(folder: str) -> None:
            # Writing an empty DataFrame creates a data file unless the write is partitioned.
            writer = parquet.create_empty_df(self.spark, self.schema).write.partitionBy(
                self.day
            )
            writer.options(partitionOverwriteMode="static").mode("overwrite").parquet(
                folder
            )
            files.write_text(self.spark, f"{folder}/{_CLEARED}")

        run_in_parallel(
            self.spark, *[partial(truncate, f) for f in self._existing_folders(days)]
        )

    def append_once(self, rows: DataFrame, token: str) -> None:
        """Append ``rows`` idempotently, skipping the batch if ``token`` was already appended."""
        self.check(rows.schema)
        sorted_df = self._sorted(self.balanced(rows))
        parquet.append_once(
            sorted_df, self.path, token, [self.day], self._write_options
        )

    def balanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance ``rows`` so small days get one file and large days are split across tasks."""
        return rows.hint("rebalance", self.day)

    def _sorted(self, rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions(self.day, *self.cluster_by)

    def marked(self, label: str) -> list[date]:
        """Return the sorted days that have a marker for ``label``."""
        names = files.list_names(self.spark, f"{self.path}/_marks/{label}")
        return [date.fromisoformat(name) for name in names]

    def mark(self, label: str, days: Iterable[date]) -> None:
        """Write marker files next to the data to record that ``days`` reached state ``label``."""
        for day in sorted(set(days) - set(self.marked(label))):
            files.write_text(
                self.spark, f"{self.path}/_marks/{label}/{day.isoformat()}"
            )
