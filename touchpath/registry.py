"""Every job by name. A job takes a session and a data folder, and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

PACKAGES = (
    "plans",
    "models",
    "incremental",
    "streaming",
    "quality",
    "datasets",
    "reports",
    "sketches",
    "learning",
)


def discover_jobs(package: str) -> dict[str, Job]:
    """The public functions of a package's ``jobs`` module."""
    module = import_module(f"touchpath.{package}.jobs")
    return {
        name: member
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_jobs() -> dict[str, Job]:
    """The jobs of all packages."""
    return {
        name: job
        for package in PACKAGES
        for name, job in discover_jobs(package).items()
    }
