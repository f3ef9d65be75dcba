"""Registry of public query functions, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tierhouse.queries import (
    audits,
    behaviour,
    commerce,
    drills,
    inspection,
    landing,
    layers,
    merges,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    landing,
    layers,
    merges,
    streams,
    drills,
    inspection,
    audits,
    commerce,
    behaviour,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
