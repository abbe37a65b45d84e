"""Run a built-in job and show the first rows of its result."""

from __future__ import annotations

import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tablerecon.cli import run_job
from tablerecon.listings import (
    changelog,
    checksums,
    constraints,
    diffs,
    estimates,
    exports,
    fingerprints,
    reports,
    scripts,
    streams,
    syncs,
)

JOB_MODULES = (
    scripts,
    diffs,
    syncs,
    constraints,
    checksums,
    fingerprints,
    reports,
    exports,
    changelog,
    streams,
    estimates,
)


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the job modules that take a ``data_dir``, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return its exit code."""
    return run_job(__package__, find_jobs().values(), argv)


if __name__ == "__main__":
    sys.exit(main())
