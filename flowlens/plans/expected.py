"""DuckDB SQL stating the expected result of the jobs that plain SQL can express.

Each ``sql/<job>.sql`` file computes what the job of the same name computes, over the
tables registered as views under their names. The test suite runs both and compares.
"""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL text."""
    folder = resources.files(__package__).joinpath("sql")
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
