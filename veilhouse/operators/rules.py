"""Declarative data quality rules and their failure conditions.

Rules check raw values, because a malformed value is indistinguishable from null after parsing. They
also work on columns that are already typed. Nulls fail only ``not_null`` and ``primary_key``.
"""

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from veilhouse.dataset import Dataset
from veilhouse.functions.logic import any_of
from veilhouse.functions.parsing import parse_as, parse_integer
from veilhouse.functions.patterns import try_full_match
from veilhouse.functions.times import utc_day
from veilhouse.sources import files


class RuleError(ValueError):
    """Raised when a rule has an unknown column or kind, or an invalid argument."""


@dataclass(frozen=True)
class Rule:
    """A check of ``kind`` on ``columns``. Rows that fail it are labelled with ``name``.

    not_null        the value is not null
    unique          no other row has the value; every occurrence of a duplicate fails
    primary_key     both of the above, for one or more columns
    type            the value is an ``"integer"`` or a ``"date"``
    allowed_values  the value is in a list of strings or, if it is an integer, of integers
    max_date        the value, if it is a date, is not after ``"today"``
    regex           the whole value matches a pattern; see `try_full_match`
    min_length      the value has at least this many code points

    The two date rules parse dates like a `Field` with the same ``lenient`` setting.
    """

    name: str
    kind: str
    columns: tuple[str, ...]
    argument: object = None
    lenient: bool = False

    @classmethod
    def from_text(
        cls, name: str, kind: str, column: str, argument: str | None
    ) -> "Rule":
        """Build a rule from a config table row, parsing a length or integer list from its string."""
        if kind == "primary_key":
            raise RuleError(
                f"rule {name}: a key belongs to a rule set and is no rule of a column"
            )
        int_regex = r" *[+-]?[0-9]{1,18} *"
        if kind == "min_length" and re.fullmatch(int_regex, argument or ""):
            return cls(name, kind, (column,), int(argument))
        if kind == "allowed_values" and re.fullmatch(
            f"{int_regex}(,{int_regex})*", argument or ""
        ):
            return cls(
                name, kind, (column,), [int(value) for value in argument.split(",")]
            )
        return cls(name, kind, (column,), argument)

    @property
    def forbids_repeats(self) -> bool:
        return self.kind in ("unique", "primary_key")

    def broken(self, schema: StructType, today: Column) -> Column:
        """Return whether a row fails the rule, excluding uniqueness checks. Never null."""
        unknown = [name for name in self.columns if name not in schema.names]
        if unknown:
            raise RuleError(f"rule {self.name} names unknown columns {unknown}")
        if self.kind in ("not_null", "primary_key"):
            return any_of(col(name).isNull() for name in self.columns)
        if self.kind == "unique":
            return lit(False)
        (name,) = self.columns
        passes = self._passes(col(name), schema[name].dataType, today)
        return col(name).isNotNull() & passes.eqNullSafe(False)

    def _passes(self, value: Column, data_type: DataType, today: Column) -> Column:
        """Return whether a non-null value passes, or null if the rule does not apply to it."""
        match self.kind, self.argument:
            case "type", "integer":
                return self._integer(value, data_type).isNotNull()
            case "type", "date":
                return self._day(value, data_type).isNotNull()
            case "allowed_values", [*values] if all(isinstance(v, str) for v in values):
                return value.cast("string").isin(values)
            case "allowed_values", [*values] if all(type(v) is int for v in values):
                return self._integer(value, data_type).isin(values)
            case "max_date", "today":
                return self._day(value, data_type) <= today
            case "regex", str(pattern):
                if (
                    is_match := try_full_match(value.cast("string"), pattern)
                ) is not None:
                    return is_match
            case "min_length", int(length) if length >= 0:
                return F.length(value.cast("string")) >= length
        raise RuleError(
            f"rule {self.name}: there is no check {self.kind}({self.argument!r})"
        )

    def _integer(self, value: Column, data_type: DataType) -> Column:
        match data_type:
            case StringType():
                return parse_integer(value)
            case NumericType():
                return when(value % 1 == 0, value)
        raise RuleError(
            f"rule {self.name}: a {data_type.simpleString()} is not a number"
        )

    def _day(self, value: Column, data_type: DataType) -> Column:
        match data_type:
            case StringType():
                return utc_day(parse_as(value, TimestampType(), self.lenient))
            case TimestampType():
                return utc_day(value)
            case DateType() | TimestampNTZType():
                return value.cast("date")
        raise RuleError(f"rule {self.name}: a {data_type.simpleString()} is not a date")


@dataclass(frozen=True)
class RuleSet:
    """Rules in the order in which failures are reported. Without rules, every row is valid."""

    rules: tuple[Rule, ...] = ()
    primary_key: tuple[str, ...] = ()

    @classmethod
    def from_document(cls, document: Mapping) -> "RuleSet":
        """Build a rule set from parsed JSON.

        The document has an optional ``primary_key`` and ``expectations``, a list of
        ``{"column": ..., "rules": {kind: argument}, "names": {kind: name}}``. Rule names default
        to ``<column>_<kind>``, and an argument of ``false`` disables the rule. A primary key rule
        is added unless ``not_null`` and ``unique`` rules already cover the key.
        """
        rules = []
        for entry in document.get("expectations", ()):
            column, names = entry["column"], entry.get("names", {})
            rules += [
                Rule(names.get(kind, f"{column}_{kind}"), kind, (column,), argument)
                for kind, argument in entry["rules"].items()
                if argument is not False
            ]
        key = tuple(document.get("primary_key", ()))
        if key and not {"not_null", "unique"} <= {
            r.kind for r in rules if r.columns == key
        }:
            rules.insert(0, Rule("primary_key", "primary_key", key))
        return cls(tuple(rules), key)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RuleSet":
        """Read a rule set from a JSON file on any file system that Spark can access."""
        return cls.from_document(json.loads(files.read_text(spark, path)))

    def following(self, dataset: Dataset) -> "RuleSet":
        """Return a copy whose rules accept the date formats that ``dataset`` can parse."""
        lenient_cols = {(field.name,) for field in dataset.fields if field.lenient}
        rules = (
            replace(rule, lenient=rule.columns in lenient_cols) for rule in self.rules
        )
        return replace(self, rules=tuple(rules))

    def allowing_versions(self) -> "RuleSet":
        """Return a copy for ingestion that allows duplicate primary keys as versions of a record."""
        return replace(
            self,
            rules=tuple(
                replace(rule, kind="not_null") if rule.kind == "primary_key" else rule
                for rule in self.rules
                if (rule.kind, rule.columns) != ("unique", self.primary_key)
            ),
        )
