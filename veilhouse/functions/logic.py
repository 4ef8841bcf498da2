"""Helpers for combining boolean conditions and exploding one row into several."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, lit, struct


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def explode_rows(row_specs: Iterable[Mapping[str, object]]) -> Column:
    """Build a ``select`` expression that emits one row per mapping.

    Each mapping gives the column or literal for every output column name.
    """
    structs = [
        struct(*[lit(value).alias(name) for name, value in row_spec.items()])
        for row_spec in row_specs
    ]
    return inline(array(*structs))
