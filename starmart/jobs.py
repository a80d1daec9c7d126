"""Job discovery. A job is a function that takes ``(spark, location)`` and returns a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_PACKAGES = (
    "plans",
    "sources",
    "quality",
    "incremental",
    "reports",
    "networks",
    "learning",
    "streaming",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, in package order."""
    jobs = {}
    for package_name in _PACKAGES:
        package = importlib.import_module(f"starmart.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = inspect.getmembers(
                importlib.import_module(module_info.name), _is_job
            )
            jobs.update(
                (name, job)
                for name, job in members
                if job.__module__ == module_info.name
            )
    return jobs


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    signature = inspect.signature(member)
    has_job_params = list(signature.parameters)[:2] == ["spark", "location"]
    return has_job_params and signature.return_annotation is DataFrame
