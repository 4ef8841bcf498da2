"""Definition of a governed dataset, from which each pipeline stage's schema is derived.

delivered  string fields named by their CSV headers
raw        the same strings under column names, plus the load timestamp
staged     raw with fields cast to their target types
stored     staged plus the UTC load date, which is the partition column
"""

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    DataType,
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LOADED_AT = "last_updated"
DAY = "ingestion_date"

# True for stored rows whose PII is permanently masked. The flag is stored in the same file as the
# row, so the two cannot get out of sync. Only jobs that mask or rewrite rows read it.
MASKED_AT_REST = "masked_at_rest"

# Masked rows also keep two hidden hashes of their plaintext values: one of the canonical email
# address, to match erasure requests, and one of all delivered values, to distinguish versions from
# duplicates.
ADDRESS_HASH = "address_hash"
VERSION_HASH = "version_hash"


@dataclass(frozen=True)
class Field:
    """A source field with its CSV header, column name and stored type.

    A ``lenient`` timestamp may also omit seconds or include fractional seconds.
    """

    header: str
    name: str
    type: DataType = StringType()
    lenient: bool = False


@dataclass(frozen=True)
class Dataset:
    """A flat table that is delivered as CSV.

    ``key`` identifies a record, ``written_at`` is the timestamp field that orders its versions,
    and ``filters`` are the string fields that a request may filter on, most frequently used first.
    """

    fields: tuple[Field, ...]
    key: tuple[str, ...]
    written_at: str
    filters: tuple[str, ...] = ()

    def with_lenient_times(self) -> "Dataset":
        """Return a copy of the dataset with every timestamp field marked ``lenient``."""
        fields = (
            replace(f, lenient=isinstance(f.type, TimestampType)) for f in self.fields
        )
        return replace(self, fields=tuple(fields))

    @property
    def headers(self) -> list[str]:
        return [field.header for field in self.fields]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def attributes(self) -> list[str]:
        """The non-key source columns, which can differ between versions of a record."""
        return [name for name in self.columns if name not in self.key]

    @property
    def delivered_schema(self) -> StructType:
        return StructType(
            [StructField(header, StringType()) for header in self.headers]
        )

    @property
    def raw_schema(self) -> StructType:
        string_schema = StructType(
            [StructField(name, StringType()) for name in self.columns]
        )
        return string_schema.add(LOADED_AT, TimestampType())

    @property
    def staged_schema(self) -> StructType:
        typed_schema = StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )
        return typed_schema.add(LOADED_AT, TimestampType())

    @property
    def stored_schema(self) -> StructType:
        return self.staged_schema.add(DAY, DateType())
