"""Runnable jobs, in one package per kind of data.

A job takes a session and the place of its input, and returns its main result. One that also
writes files takes an ``output_dir`` and writes only under names of its own inside it. Without one
it writes to a scratch folder that lasts as long as the application.

Each package's ``sql`` module states its jobs' results in plain SQL (DuckDB's dialect), as an
independent definition for the tests to compare with.
"""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from functools import partial, wraps

from pyspark.sql import DataFrame

from gristline.sources.storage import build_with_cleanup

Job = Callable[..., DataFrame]

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Offer a function on the command line, and have it leave no scratch table it doesn't need."""

    @wraps(function)
    def tidy(*arguments: object, **options: object) -> DataFrame:
        return build_with_cleanup(partial(function, *arguments, **options))

    _JOBS[function.__name__] = tidy
    return tidy


def all_jobs() -> dict[str, Job]:
    """Every job by name."""
    for module in pkgutil.walk_packages(__path__, f"{__name__}."):
        importlib.import_module(module.name)
    return dict(_JOBS)
