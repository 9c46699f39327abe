"""DuckDB statements that state what some jobs return, for tests.

Each ``<query>.sql`` file, and each statement in :mod:`gridloom.sql.features`,
reads the landed tables as views named after them and returns the job's
columns.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text for every ``.sql`` file in this package."""
    from gridloom.sql.features import STATEMENTS

    out = dict(STATEMENTS)
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out
