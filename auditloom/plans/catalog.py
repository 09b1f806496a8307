"""Look up jobs and their cross-check SQL by name."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from auditloom.plans import (
    activity,
    architecture,
    identity,
    ingestion,
    models,
    requests,
    security,
    streams,
    tracing,
    views,
)

JOB_MODULES = (
    ingestion,
    views,
    activity,
    tracing,
    architecture,
    identity,
    security,
    requests,
    models,
    streams,
)

_SQL_DIR = files("auditloom.plans") / "sql"


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, in module order."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def describe_job(name: str) -> str:
    """Build help text from the docstrings and options of a job and its underlying analysis."""
    options = ", ".join(
        f"{option.name}={option.default}" for option in get_job_options(name).values()
    )
    return "\n\n".join(
        [
            *map(inspect.getdoc, _job_and_analysis(name)),
            *([f"Options: {options}"] if options else []),
        ]
    )


def get_job_options(name: str) -> dict[str, inspect.Parameter]:
    """Return the options of a job and its underlying analysis, with their types and defaults."""
    return {
        option.name: option
        for function in reversed(_job_and_analysis(name))
        for option in inspect.signature(function).parameters.values()
        if option.default is not option.empty
    }


def _job_and_analysis(name: str) -> list[Callable]:
    job = all_jobs()[name]
    used_modules = filter(
        inspect.ismodule, inspect.getclosurevars(job).globals.values()
    )
    return [
        job,
        *(getattr(module, name) for module in used_modules if hasattr(module, name)),
    ]


def cross_check_sql() -> dict[str, str]:
    """Map job names to DuckDB queries that reproduce their default results, using views named after the tables."""
    names = sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )
    return {name: read_sql(name) for name in names}


def read_sql(name: str) -> str:
    """Read ``sql/<name>.sql``, replacing each ``{{other}}`` with the subquery in ``sql/shared/other.sql``."""
    statement = (_SQL_DIR / f"{name}.sql").read_text("utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: "(\n" + read_sql(f"shared/{match[1]}") + ")",
        statement,
    )
