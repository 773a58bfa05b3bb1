"""Discovery of the jobs that run on a directory of captured tables.

A job is any function in `weirflow.plans` or `weirflow.streaming` that takes `(spark, data_dir)` and
returns a DataFrame. New jobs are discovered automatically and need no registration.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from weirflow import plans, streaming

Job = Callable[..., DataFrame]


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by function name, in module order."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def accepts_output_dir(job: Job) -> bool:
    """Return whether a job takes a `folder` argument for its tables, models or checkpoints."""
    return "folder" in inspect.signature(job).parameters
