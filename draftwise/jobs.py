"""The runnable jobs, found by their signatures, for the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from draftwise.plans import archive, catalog, crawl, drafts, ingest, models, profiles, search, statistics, streams

MODULES = (archive, catalog, crawl, drafts, ingest, models, profiles, search, statistics, streams)


def outputs(job: Callable) -> list[str]:
    """The arguments that a job needs besides the session and the data folder, such as where to write."""
    needed = [p.name for p in inspect.signature(job).parameters.values() if p.default is p.empty]
    return needed[2:]


def available() -> dict[str, Callable]:
    """Every job by name.

    A job takes ``(spark, data_dir)`` and returns a DataFrame. A ``run_`` job
    also takes where to write, and does all writing that belongs to it, such
    as dated snapshots, upserts and quarantines.
    """
    found = {}
    for module in MODULES:
        for name, job in inspect.getmembers(module, inspect.isfunction):
            if job.__module__ != module.__name__ or name.startswith("_"):
                continue
            takes_folder = list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
            plain = job.__annotations__.get("return") == "DataFrame" and not outputs(job)
            if takes_folder and (plain or name.startswith("run_")):
                found[name] = job
    return found
