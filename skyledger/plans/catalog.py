"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from skyledger.plans import (
    attribute_layout,
    audits,
    commands,
    decoding,
    forecasts,
    histories,
    loading,
    lookups,
    reports,
    streams,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    loading,
    commands,
    decoding,
    streams,
    reports,
    lookups,
    histories,
    attribute_layout,
    audits,
    forecasts,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = {
    name: job for module in JOB_MODULES for name, job in discover_jobs(module).items()
}
