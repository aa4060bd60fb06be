"""The library's jobs and the DuckDB statements that state their results."""

from __future__ import annotations

import inspect

from tripyard.plans import accounts, analytics, audits, checks, corrections, fact_loads, forecast, interval, loads, questions, star

MODULES = [star, questions, interval, fact_loads, checks, audits, analytics, loads, accounts, corrections, forecast]

# Jobs whose statement is named for the model rather than the job.
SQL_ALIASES = {
    "stage_yellow_trips": "STAGED_YELLOW_SQL",
    "stage_green_trips": "STAGED_GREEN_SQL",
    "stage_fhv_trips": "STAGED_FHV_SQL",
    "union_green_yellow": "UNIONED_TRIPS_SQL",
}


def jobs() -> dict:
    out = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == mod.__name__:
                out[name[: -len("_job")]] = fn
    return out


def statements() -> dict:
    out = {}
    for name in jobs():
        const = SQL_ALIASES.get(name, name.upper() + "_SQL")
        for mod in MODULES:
            if hasattr(mod, const):
                out[name] = getattr(mod, const)
    return out
