"""Tag-based policy for column-level access control and masking by role."""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, when
from pyspark.sql.types import StringType

from veilhouse.dataset import MASKED_AT_REST
from veilhouse.functions.masks import MASKS, apply_mask, hashed, is_hash
from veilhouse.sources.config_tables import collect_config_rows

ROLE_COLUMN = "role_name"


class UnknownRole(ValueError):
    """Raised when a role is not defined in the policy."""


@dataclass(frozen=True)
class Policy:
    """An access policy with ``tags`` by column, ``masks`` by tag and ``grants`` by role.

    A grant is a tag pattern in which ``*`` is a wildcard. A column is masked for a role when its
    tag has a mask and none of the role's grants matches the tag.
    """

    tags: Mapping[str, str]
    masks: Mapping[str, str]
    grants: Mapping[str, Sequence[str]]

    @classmethod
    def from_document(cls, document: Mapping) -> "Policy":
        """Build a policy from parsed JSON, rejecting unknown mask names."""
        unknown = sorted(set(document["masks"].values()) - set(MASKS))
        if unknown:
            raise ValueError(f"unknown masks {unknown}; choose from {sorted(MASKS)}")
        return cls(document["tags"], document["masks"], document["grants"])

    @classmethod
    def from_tables(
        cls,
        column_tags: DataFrame,
        role_grants: DataFrame,
        mask_rules: DataFrame | None = None,
    ) -> "Policy":
        """Build a policy from catalog tables. An unknown mask suppresses the column's values."""
        tags = dict(collect_config_rows(column_tags.select("col_name", "policy_tag")))
        masks = {}
        if mask_rules is not None:
            masks = dict(
                collect_config_rows(mask_rules.select("policy_tag", "mask_name"))
            )
        grants = defaultdict(list)
        for role, pattern in collect_config_rows(
            role_grants.select(ROLE_COLUMN, "tag_pattern")
        ):
            grants[role].append(pattern)
        return cls(tags, masks, dict(grants))

    @property
    def roles(self) -> list[str]:
        return sorted(self.grants)

    @property
    def unmasked_roles(self) -> list[str]:
        """The roles for which no column is masked."""
        return [role for role in self.roles if not self.masked_columns(role)]

    @property
    def hashed_columns(self) -> list[str]:
        """The columns masked by hashing, whose values can still be looked up by hash."""
        return [
            column for column in self.tags if MASKS.get(self.mask_of(column)) is hashed
        ]

    def require(self, role: str) -> None:
        if role not in self.grants:
            raise UnknownRole(f"unknown role {role!r}; the policy has {self.roles}")

    def knows(self, role: Column) -> Column:
        """Return whether ``role`` exactly matches a role in the policy. False for null."""
        return role.isNotNull() & role.isin(self.roles)

    def mask_of(self, column: str) -> str | None:
        return self.masks.get(self.tags.get(column))

    def allows(self, role: str, column: str) -> bool:
        """Return whether ``column`` is untagged or its tag is granted to ``role``."""
        self.require(role)
        if column not in self.tags:
            return True
        patterns = (
            ".*".join(map(re.escape, grant.split("*"))) for grant in self.grants[role]
        )
        return any(
            re.fullmatch(pattern, self.tags[column], re.DOTALL) for pattern in patterns
        )

    def masked_columns(self, role: str) -> frozenset[str]:
        self.require(role)
        protected_cols = (
            column for column in self.tags if self.mask_of(column) is not None
        )
        return frozenset(
            column for column in protected_cols if not self.allows(role, column)
        )


def build_masked_columns(df: DataFrame, policy: Policy) -> dict[str, Column]:
    """Build a masking expression for each column of ``df`` whose tag has a mask.

    Values hashed at rest are not rehashed, so a person has the same hash in old and new rows.
    """
    masked = {}
    for field in df.schema:
        mask = policy.mask_of(field.name)
        value = col(field.name)
        if mask is None:
            continue
        masked[field.name] = apply_mask(mask, value, field.dataType)
        is_hashed = MASKS.get(mask) is hashed and isinstance(field.dataType, StringType)
        if is_hashed and MASKED_AT_REST in df.columns:
            already_hashed = col(MASKED_AT_REST).eqNullSafe(True) & is_hash(value)
            masked[field.name] = when(already_hashed, value).otherwise(
                masked[field.name]
            )
    return masked


def mask_for_role(df: DataFrame, policy: Policy, role: str) -> DataFrame:
    """Mask ``df`` for ``role``, keeping all rows and all columns except `MASKED_AT_REST`."""
    masked_cols = policy.masked_columns(role)
    masks = {
        name: mask
        for name, mask in build_masked_columns(df, policy).items()
        if name in masked_cols
    }
    return df.withColumns(masks).drop(MASKED_AT_REST)


def _apply_conditional_masks(
    df: DataFrame, policy: Policy, masks: Mapping[str, Column]
) -> DataFrame:
    def mask_unless_allowed(name: str) -> Column:
        allowed_roles = [role for role in policy.roles if policy.allows(role, name)]
        return when(col(ROLE_COLUMN).isin(allowed_roles), col(name)).otherwise(
            masks[name]
        )

    return df.withColumns({name: mask_unless_allowed(name) for name in masks}).drop(
        MASKED_AT_REST
    )


def mask_by_row_role(df: DataFrame, policy: Policy) -> DataFrame:
    """Mask each row for the role in its ``role_name``. All masks apply to an unknown role."""
    return _apply_conditional_masks(df, policy, build_masked_columns(df, policy))


def mask_for_all_roles(df: DataFrame, policy: Policy) -> DataFrame:
    """Return a masked copy of each row per ``role_name``, scanning and computing masks only once."""
    masks = build_masked_columns(df, policy)
    with_masks = df.withColumns(
        {f"_masked_{name}": mask for name, mask in masks.items()}
    )
    per_role = with_masks.withColumn(
        ROLE_COLUMN, explode(lit(policy.roles).cast("array<string>"))
    )
    masked = _apply_conditional_masks(
        per_role, policy, {name: col(f"_masked_{name}") for name in masks}
    )
    return masked.select(ROLE_COLUMN, *df.drop(MASKED_AT_REST).columns)


def select_granted(df: DataFrame, policy: Policy, role: str) -> DataFrame:
    """Select the columns that are untagged or granted to ``role``."""
    return df.select(*[name for name in df.columns if policy.allows(role, name)])


def nullify_ungranted(df: DataFrame, policy: Policy, role: str) -> DataFrame:
    """Null out the columns that `select_granted` would drop, for consumers of a fixed schema."""
    denied_fields = [
        field for field in df.schema if not policy.allows(role, field.name)
    ]
    return df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in denied_fields}
    )
