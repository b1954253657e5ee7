"""Every job by name, and the reference SQL that states its result.

``jobs()`` maps a job name to a function of (spark, lake_path). Jobs that take
further parameters use their defaults here (the provider's latest run, a
fresh output folder under the shared checkpoint folder).
``reference_sql()`` maps a job name to DuckDB SQL over the lake tables for the
jobs whose result can be stated exactly; tests compare both.
"""

from __future__ import annotations

from barlake.queries import analytics, approx, combined, files, ingest, matching, models, quality, risk, runs, selection, store, streams

_MODULES = (files, selection, ingest, store, quality, analytics, approx, models, runs, combined, matching, risk, streams)

# Jobs whose values are computed through a different arithmetic path than
# their SQL and are compared with a relative tolerance.
_TOLERANCE = {
    "run_pair_correlations": 1e-6,
    "approx_distinct_symbols_by_month": 0.05,
}


def jobs() -> dict:
    out = {}
    for module in _MODULES:
        for name in getattr(module, "JOBS", ()):
            out[name] = getattr(module, name)
    return out


def reference_sql() -> dict[str, str]:
    out = {}
    for module in _MODULES:
        for name in getattr(module, "JOBS", ()):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if sql is not None:
                out[name] = sql
    return out


def tolerance(name: str) -> float:
    return _TOLERANCE.get(name, 1e-9)
