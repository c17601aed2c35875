"""Analyses over the incident, station, code-list, census and income tables.

Each module offers pure functions from input DataFrames to a result DataFrame
and, for each analysis, a ``<name>_job(spark, root)`` that reads the standard
tables below ``root``. Some analyses also ship a DuckDB statement of the same
result in a ``<name>.sql`` file beside the module; :func:`reference_sql` loads it.
"""

from __future__ import annotations

from importlib import resources


# Analyses whose DuckDB statement agrees with Spark only to the last bits of a double:
# they use sin, cos and atan2, whose last bit differs between the JVM and DuckDB, or add doubles in another order.
INEXACT_REFERENCE = frozenset(
    {
        "case_mix_closure_ratio",
        "division_boundary_review",
        "incident_station_distances",
        "nearest_station_per_incident",
        "station_distance_all_incidents",
        "weapon_station_distance",
    }
)


def reference_sql(name: str) -> str:
    """DuckDB SQL stating the result of analysis ``name`` over tables named as in ``blotter.sources``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of the analyses that ship a DuckDB statement."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
