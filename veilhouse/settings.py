"""Tuning settings read from the Spark session config. Override them with ``--conf key=value``."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """An integer setting, with a default for when its key is not set in the session."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Skew threshold: keys with at least this many rows are split across tasks in joins and running totals.
HOT_KEY_ROWS = Setting("spark.veilhouse.hotKeyRows", 100_000)

# Maximum measured size at which the smaller side of a lookup join is broadcast.
BROADCAST_BYTES = Setting("spark.veilhouse.broadcastBytes", 64 * 1024 * 1024)

# Number of bytes of a single large file that each task writes.
FILE_BLOCK_BYTES = Setting("spark.veilhouse.fileBlockBytes", 32 * 1024 * 1024)
