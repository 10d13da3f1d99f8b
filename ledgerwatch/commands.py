"""Registry of the jobs and reports available to the CLI, keyed by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module

from pyspark.sql import DataFrame

from ledgerwatch import models, plans, reports, streaming

Command = Callable[..., DataFrame]


def _discover_commands() -> Iterator[Command]:
    """Yield public functions that take `spark` as their first parameter and return a DataFrame."""
    for package in (plans, streaming, models, reports):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, func in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                signature = inspect.signature(func)
                if (
                    func.__module__ == module.name
                    and not name.startswith("_")
                    and list(signature.parameters)[:1] == ["spark"]
                    and signature.return_annotation == "DataFrame"
                ):
                    yield func


COMMANDS: dict[str, Command] = {
    command.__name__: command for command in _discover_commands()
}
