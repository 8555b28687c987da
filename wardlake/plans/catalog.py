"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wardlake.plans import (
    domains,
    exports,
    feeds,
    ingest,
    investigation,
    models,
    responses,
    store,
    streams,
    trends,
)

_JOB_MODULES = (
    responses,
    ingest,
    streams,
    exports,
    store,
    domains,
    feeds,
    investigation,
    trends,
    models,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
