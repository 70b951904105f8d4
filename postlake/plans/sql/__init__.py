"""Reference SQL (DuckDB dialect) stating exactly what some queries return.

Each ``<query>.sql`` file beside this module reads the input tables as
views named after them.  Tests run both the Spark query and the SQL and
compare the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
