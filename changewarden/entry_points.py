"""Discovery of the library's query and job entry points."""

import importlib
import inspect
import pkgutil
from collections import defaultdict
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

from changewarden import plans, streaming

_LEADING_PARAMETERS = (["spark", "data_dir"], ["spark", "tree_root"])


def _iter_modules() -> Iterator[ModuleType]:
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            yield importlib.import_module(module.name)


def parameters(function: Callable) -> list[str]:
    """Return a function's parameter names."""
    return list(inspect.signature(function).parameters)


def discover_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Find all public plan and streaming functions that take a session and an input directory."""
    return {
        name: function
        for module in _iter_modules()
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_") and parameters(function)[:2] in _LEADING_PARAMETERS
    }


def group_entry_points_by_package() -> dict[str, list[Callable[..., DataFrame]]]:
    """Group entry points by their parent package, such as ``runs`` or ``streaming``."""
    by_package = defaultdict(list)
    for _, function in sorted(discover_entry_points().items()):
        by_package[function.__module__.split(".")[-2]].append(function)
    return dict(sorted(by_package.items()))


def get_description(function: Callable) -> str:
    """Return the summary line of an entry point's docstring."""
    return inspect.getdoc(function).splitlines()[0].replace("``", "`")


def is_job(function: Callable) -> bool:
    """Check whether an entry point writes its own output tables."""
    return "output_dir" in parameters(function)
