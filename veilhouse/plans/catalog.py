"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame, SparkSession

from veilhouse.plans import (
    extracts,
    insights,
    loading,
    models,
    privacy,
    quality,
    streams,
    upkeep,
)

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return the public functions of the plan modules by name, in definition order."""
    return {
        name: member
        for module in (
            loading,
            extracts,
            quality,
            privacy,
            upkeep,
            insights,
            models,
            streams,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_plan_sql(plan: Plan) -> str | None:
    """Return the plan's DuckDB reference query, or None for approximate and ML-based plans."""
    module_name = f"{plan.__module__}_sql"
    if find_spec(module_name) is None:
        return None
    return getattr(import_module(module_name), plan.__name__.upper(), None)
