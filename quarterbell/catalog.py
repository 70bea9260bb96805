"""Job discovery for the CLI."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from quarterbell import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in ``plans`` and ``streaming`` that take ``(spark, data_dir)``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if (
                    not name.startswith("_")
                    and _is_job(member)
                    and member.__module__ == module_info.name
                ):
                    jobs[name] = member
    return jobs


def _is_job(member: object) -> bool:
    is_function = inspect.isfunction(member)
    return is_function and list(inspect.signature(member).parameters)[:2] == [
        "spark",
        "data_dir",
    ]
