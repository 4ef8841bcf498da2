"""A governed table with its dataset definition, validation rules and masking policy."""

import json
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StringType

from veilhouse.dataset import DAY, Dataset
from veilhouse.operators.policy import Policy
from veilhouse.operators.rules import RuleSet
from veilhouse.operators.validation import FAILED_RULES
from veilhouse.presets import REVIEW_POLICY, REVIEW_RULES, REVIEWS
from veilhouse.sources import files
from veilhouse.sources.day_table import DayPartitionedTable


@dataclass(frozen=True)
class Store:
    """The tables and configuration shared by all jobs. Defaults to the customer reviews dataset.

    The table at ``path`` and its quarantine (default: ``<path>_quarantine``) contain unmasked
    personal data. Masking is applied on output, so restrict access to both folders.
    """

    spark: SparkSession
    path: str
    quarantine_path: str | None = None
    dataset: Dataset = REVIEWS
    rules: RuleSet = REVIEW_RULES
    policy: Policy = REVIEW_POLICY

    def configured(
        self, rules_path: str | None = None, policy_path: str | None = None
    ) -> "Store":
        """Return a store with the rules, the policy or both overridden from JSON files."""
        store = self
        if rules_path:
            store = replace(store, rules=RuleSet.load(self.spark, rules_path))
        if policy_path:
            document = json.loads(files.read_text(self.spark, policy_path))
            store = replace(store, policy=Policy.from_document(document))
        return store

    @cached_property
    def table(self) -> DayPartitionedTable:
        """The table of typed, unmasked rows, optimized for data skipping on the filter columns."""
        schema = self.dataset.stored_schema
        filters = self.dataset.filters
        return DayPartitionedTable(
            self.spark, self.path, schema, DAY, filters[:1], look_up_by=filters
        )

    @cached_property
    def quarantine(self) -> DayPartitionedTable:
        """The table of raw rejected rows and the validation rules they failed."""
        path = self.quarantine_path or f"{self.table.path}_quarantine"
        files.require_disjoint_paths(self.spark, self.path, path)
        schema = self.dataset.raw_schema.add(FAILED_RULES, StringType()).add(
            DAY, DateType()
        )
        return DayPartitionedTable(self.spark, path, schema)

    def rows(self) -> DataFrame:
        """Read all rows. Raise if the table is missing, so a wrong path does not read as empty."""
        self.require_table()
        return self.table.read()

    def rows_to_mask(self) -> DataFrame:
        """Like `rows`, but include the flag that prevents rehashing values hashed by retention."""
        self.require_table()
        return self.table.read_flagged()

    def require_table(self) -> None:
        if not self.table.exists():
            raise FileNotFoundError(f"there is no table at {self.path}")

    def require_outside(self, *paths: str) -> None:
        """Raise if the output paths overlap the table, its quarantine or each other."""
        files.require_disjoint_paths(
            self.spark, self.path, self.quarantine.path, *paths
        )
