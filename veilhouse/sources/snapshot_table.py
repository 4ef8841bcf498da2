"""Day-partitioned tables with snapshot isolation for concurrent readers."""

import json
import uuid
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from veilhouse.dataset import DAY
from veilhouse.sources import files, parquet
from veilhouse.sources.day_table import DayPartitionedTable

NO_VERSION = -1


class SnapshotTable:
    """A versioned table with atomic commits.

    Each write stores its partitions in a new version folder, then commits a small manifest mapping
    every day to the version that contains it. A reader uses a single manifest, so it sees the same
    files regardless of concurrent writes. Only one writer at a time is supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        day: str = DAY,
        cluster_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.day = day
        self.cluster_by = cluster_by

    def version(self) -> int:
        """Return the latest committed version (zero-based), or `NO_VERSION` if there is none."""
        names = files.list_names(self.spark, f"{self.path}/_versions")
        return max((int(name) for name in names if name.isdigit()), default=NO_VERSION)

    def days(self) -> list[date]:
        """Return the sorted partition dates of the latest version."""
        return sorted(self._holders(self.version()))

    def read(
        self, version: int | None = None, days: Iterable[date] | None = None
    ) -> DataFrame:
        """Read the snapshot at ``version`` (default: latest). Later writes do not affect it."""
        day_versions = self._holders(self.version() if version is None else version)
        selected_days = (
            day_versions.keys() if days is None else day_versions.keys() & set(days)
        )
        folders = [
            self._part(day_versions[day]).folder(day) for day in sorted(selected_days)
        ]
        if not folders:
            return parquet.create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*folders).select(*self.schema.names)

    def replace_days(
        self, rows: DataFrame, days: Iterable[date] = (), token: str | None = None
    ) -> int:
        """Commit a version that replaces the partitions present in ``rows`` and return its number.

        Partitions in ``days`` that receive no rows are dropped. If the latest version was committed
        with the same idempotency ``token``, nothing is written.
        """
        base_version = self.version()
        if token is not None and self._listing(base_version)["token"] == token:
            return base_version
        version = base_version + 1
        result = self._part(version).replace_days(rows)
        dropped = set(days)
        day_versions = {
            day: v
            for day, v in self._holders(base_version).items()
            if day not in dropped
        }
        day_versions.update(dict.fromkeys(result.days, version))
        temp_path = f"{self.path}/_versions/draft-{uuid.uuid4().hex}"
        manifest_days = {day.isoformat(): v for day, v in sorted(day_versions.items())}
        files.write_text(
            self.spark, temp_path, json.dumps({"token": token, "days": manifest_days})
        )
        files.move(self.spark, temp_path, f"{self.path}/_versions/{version}")
        return version

    def superseded_folders(self, version: int) -> list[str]:
        """Return the partition folders referenced only by versions older than ``version``.

        The table never deletes them because it cannot track active readers. They may contain
        personal data, so expire them with storage lifecycle rules or a cleanup job.
        """
        day_versions = self._holders(version)
        tables_by_version = {
            old_version: self._part(old_version) for old_version in range(version)
        }
        return [
            table.folder(day)
            for old_version, table in tables_by_version.items()
            for day in table.days()
            if day_versions.get(day) != old_version
        ]

    def _part(self, version: int) -> DayPartitionedTable:
        folder = f"{self.path}/version={version}"
        return DayPartitionedTable(
            self.spark, folder, self.schema, self.day, self.cluster_by
        )

    def _listing(self, version: int) -> dict:
        if version == NO_VERSION:
            return {"token": None, "days": {}}
        return json.loads(
            files.read_text(self.spark, f"{self.path}/_versions/{version}")
        )

    def _holders(self, version: int) -> dict[date, int]:
        """Map each day in ``version`` to the version whose folder contains its data."""
        return {
            date.fromisoformat(day): v
            for day, v in self._listing(version)["days"].items()
        }
