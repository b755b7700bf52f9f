"""Discovery of jobs that can be run by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from cardrisk import plans


def discover_table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return public ``cardrisk.plans`` functions that take ``(spark, data_dir, ...)``, by name."""
    jobs = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, member in vars(importlib.import_module(module.name)).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module.name
                and name[0] != "_"
            ):
                if list(inspect.signature(member).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = member
    return jobs
