"""Job discovery and loading of the reference SQL for each job's expected result."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources
from itertools import groupby

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_PACKAGES = (
    "plans",
    "ingest",
    "quality",
    "maintenance",
    "reports",
    "streaming",
    "models",
)
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)/(\w+)\}")


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs by name. A job takes a session and data directory and returns a DataFrame."""
    jobs = {}
    for package in _PACKAGES:
        module = import_module(f"martwright.{package}.jobs")
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_module_function and not name.startswith("_"):
                jobs[name] = member
    return jobs


def render_jobs_markdown() -> str:
    """Render all job descriptions, grouped by package, as Markdown for `docs/jobs.md`."""
    blocks = [
        "# Jobs",
        "Written by `martwright jobs --markdown` from the jobs' docstrings.",
    ]
    for module, jobs in groupby(
        get_all_jobs().values(), key=lambda job: job.__module__
    ):
        package = import_module(module.removesuffix(".jobs"))
        blocks += [f"## `{module}`", inspect.getdoc(package)]
        blocks += [f"### {job.__name__}\n\n{inspect.getdoc(job)}" for job in jobs]
    return "\n\n".join(blocks)


def load_expected_sql(job: Job) -> str | None:
    """Load the DuckDB SQL that computes the job's expected result from the input tables, if any.

    The query is stored in `sql/<job>.sql` in the job's package, and tests compare the job's output
    against it. A `${package/name}` placeholder includes another SQL file.
    """
    return _load_sql(job.__module__.split(".")[1], job.__name__)


def _load_sql(package: str, name: str) -> str | None:
    file = resources.files(f"martwright.{package}") / "sql" / f"{name}.sql"
    if not file.is_file():
        return None
    return _INCLUDE_PATTERN.sub(
        lambda match: _load_sql(*match.groups()), file.read_text("utf-8")
    )
