"""Registry of jobs that can be run by name."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Job = TypeVar("Job", bound=Callable[..., DataFrame])

_JOB_PACKAGES = ("yearbook.plans", "yearbook.streaming")
_job_registry: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Register a function that takes ``(spark, data_dir)`` as a job.

    ``data_dir`` contains the input tables. Jobs that write data also accept ``output``, the
    directory to publish to, which defaults to a new directory under ``spark.checkpoint.dir``.
    """
    _job_registry[function.__name__] = function
    return function


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for package_name in _JOB_PACKAGES:
        package = importlib.import_module(package_name)
        for module in pkgutil.walk_packages(package.__path__, f"{package_name}."):
            importlib.import_module(module.name)
    return dict(sorted(_job_registry.items()))
