"""Job registry, used by the CLI and other callers to look up jobs by name at run time."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.plans import (
    checks,
    estimates,
    exports,
    insights,
    joins,
    loading,
    runs,
    sales,
    staff,
    timing,
    warehouse,
)
from tallyhouse.streaming import jobs as streams

Job = Callable[..., DataFrame]

_MODULES = (
    loading,
    exports,
    checks,
    staff,
    sales,
    joins,
    runs,
    timing,
    warehouse,
    estimates,
    insights,
    streams,
)


def _is_job(name: str, member: object, module_name: str) -> bool:
    if (
        name.startswith("_")
        or not inspect.isfunction(member)
        or member.__module__ != module_name
    ):
        return False
    return next(iter(inspect.signature(member).parameters), None) == "spark"


JOBS: dict[str, Job] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if _is_job(name, member, module.__name__)
}
