"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from quadflow.plans import (
    announcements,
    application,
    file_store,
    log,
    predictions,
    records,
    streams,
    structure,
    upkeep,
)

MODULES = (
    application,
    streams,
    records,
    log,
    file_store,
    upkeep,
    structure,
    announcements,
    predictions,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
