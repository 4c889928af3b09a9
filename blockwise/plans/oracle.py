"""DuckDB SQL stating what each query returns, over views named after the
input tables (``complaints``, ``listings``, ``precinct_areas``, ``zones``).

Each statement lives in a ``.sql`` file beside the jobs in this package,
named after the query it states.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL, for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
