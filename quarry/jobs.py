"""Every job by name, for the command-line runner."""

from __future__ import annotations

from quarry.plans import (campaign, comments, credit, credit_accounts, employees, flowers,
                          headlines, links, loans, messages, mileage, passengers, ratings,
                          vehicles)
from quarry.streaming import feed

_MODULES = [credit, credit_accounts, vehicles, mileage, campaign, messages, flowers, employees,
            headlines, passengers, loans, comments, ratings, links, feed]

# Functions taking (spark, base_dir) that are helpers rather than jobs.
_HELPERS = {"features", "parsed_lines", "lines", "records", "contacts", "employees",
            "departments", "headlines", "story_terms", "manifest", "loans", "ingested",
            "ratings", "adjacency"}


def _collect():
    import inspect
    jobs = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if (inspect.isfunction(fn) and fn.__module__ == module.__name__
                    and not name.startswith("_") and name not in _HELPERS):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "base_dir"]:
                    jobs[name] = fn
    return jobs


JOBS = _collect()
