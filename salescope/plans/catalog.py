"""All named jobs, for the command line and for checking."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from salescope.plans import (activity, batch, customers, estimates, models, orders, quality, runs,
                             sales, streams)

Job = Callable[[SparkSession, str], DataFrame]

# Functions of the job modules that take other arguments.
_HELPERS = {"leaderboard", "quarantine", "flagship_steps", "write_report_set", "ensure_inputs",
            "run_scheduled"}


def jobs() -> dict[str, Job]:
    """Job name -> function of (spark, data_dir)."""
    out: dict[str, Job] = {}
    for module in (sales, customers, orders, activity, quality, runs, estimates, batch, streams,
                   models):
        for name in getattr(module, "__all__", None) or dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ \
                    and not name.startswith("_") and name not in _HELPERS:
                out[name] = fn
    return out
