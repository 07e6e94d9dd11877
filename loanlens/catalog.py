"""Job discovery for the command-line interface."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_MODULES = (
    "plans.reports",
    "plans.ingest",
    "plans.book",
    "plans.history",
    "plans.quality",
    "plans.portfolio",
    "plans.borrowers",
    "plans.sketches",
    "plans.preparation",
    "plans.prediction",
    "plans.cross_fitting",
    "plans.refresh",
    "plans.selection",
    "plans.explanation",
    "plans.scorecards",
    "streaming.exports",
    "streaming.reports",
    "streaming.deliveries",
    "streaming.applications",
    "streaming.scorecards",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions that take ``(spark, source)`` first, by name."""
    modules = [import_module(f"loanlens.{name}") for name in _MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if not name.startswith("_")
        and _is_job(member)
        and member.__module__ == module.__name__
    }


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "source"]
