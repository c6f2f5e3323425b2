"""Discover the built-in jobs and their reference SQL."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from tallyhouse import plans

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in the subpackages of ``tallyhouse.plans``, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module_info.ispkg:
            members = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            jobs.update(
                (name, job)
                for name, job in members
                if job.__module__ == module_info.name and not name.startswith("_")
            )
    return jobs


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB reference query for a job with default settings, or None if it has no SQL equivalent."""
    sql_file = resources.files(job.__module__) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
