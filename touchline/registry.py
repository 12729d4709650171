"""The jobs: functions of a session and a data folder that return their result as a DataFrame."""

from __future__ import annotations

import functools
import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from touchline.session import apply_runtime_defaults

Job = TypeVar("Job", bound=Callable[..., DataFrame])

_PACKAGES = ("touchline.plans", "touchline.ml", "touchline.streaming")
_JOBS: dict[str, Callable[..., DataFrame]] = {}


def entry_point(function: Job) -> Job:
    """Offer a job on the command line, and give any session that runs it the library's defaults."""

    @functools.wraps(function)
    def job(spark: SparkSession, *arguments, **options) -> DataFrame:
        return function(apply_runtime_defaults(spark), *arguments, **options)

    _JOBS[function.__name__] = job
    return job


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every job by name, ordered by module."""
    for package in map(importlib.import_module, _PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items(), key=lambda item: item[1].__module__))
