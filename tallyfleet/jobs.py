"""Job discovery and lookup by name."""

import importlib
import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

JOB_AREAS = (
    "agent",
    "ingest",
    "charts",
    "requests",
    "catalog",
    "tree",
    "server",
    "ownership",
    "health",
    "maintenance",
    "analytics",
)


def get_area_jobs(area: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in `tallyfleet.plans.<area>`."""
    return get_module_jobs(importlib.import_module(f"tallyfleet.plans.{area}"))


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in `module` whose first two parameters are (spark, data_dir)."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs from all areas, keyed by name."""
    return {
        name: job for area in JOB_AREAS for name, job in get_area_jobs(area).items()
    }
