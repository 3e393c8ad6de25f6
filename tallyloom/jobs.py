"""Job registry and the reference SQL queries used to verify job results in tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame

_JOB_PACKAGES = (
    "plans.happiness",
    "plans.csv_tools",
    "plans.grades",
    "plans.spam",
    "plans.digits",
    "plans.weather",
    "plans.knowledge",
    "plans.assistant",
    "streaming",
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions exported by the job packages, keyed by name."""
    packages = (import_module(f"{__package__}.{name}") for name in _JOB_PACKAGES)
    return {
        name: getattr(package, name) for package in packages for name in package.__all__
    }


def get_job_summary(job: Callable) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_check_sql(name: str) -> bool:
    """Return whether the named job has a reference SQL query."""
    return name in _find_sql_files()


def load_check_sql(name: str) -> str:
    """Load the DuckDB reference query from ``<name>.sql``, stored next to the job of the same name.

    A query can include another with a ``${other}`` placeholder.
    """
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8").strip())
    return template.safe_substitute(
        {include: load_check_sql(include) for include in template.get_identifiers()}
    )
