"""Job discovery for the CLI and schedulers."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = (
    "tillmark.plans.warehouse",
    "tillmark.plans.insights",
    "tillmark.plans.relational",
    "tillmark.plans.features",
    "tillmark.streaming",
)


def discover_jobs() -> dict[str, Job]:
    """Return the job packages' public functions that take ``spark`` and ``data_dir``, by name."""
    jobs = {}
    for package in map(import_module, _JOB_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, func in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                if func.__module__ == module_info.name and _is_job(func):
                    jobs[name] = func
    return jobs


def writes_tables(job: Job) -> bool:
    return "out_dir" in inspect.signature(job).parameters


def _is_job(func: Callable) -> bool:
    parameters = list(inspect.signature(func).parameters)
    return not func.__name__.startswith("_") and parameters[:2] == ["spark", "data_dir"]
