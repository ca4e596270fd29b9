"""Discovery of the named jobs."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from payscope.plans import (
    analyses,
    estimates,
    files,
    loads,
    models,
    quality,
    rates,
    streams,
    titles,
    upkeep,
)

_JOB_MODULES = (
    loads,
    files,
    upkeep,
    quality,
    rates,
    analyses,
    estimates,
    titles,
    models,
    streams,
)


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
