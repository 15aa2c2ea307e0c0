"""Plain SQL files that state, in DuckDB's dialect, what some jobs return.

They serve as independent statements of a job's result over the stored tables and
are compared with the Spark jobs in the test suite.
"""

from __future__ import annotations

from importlib import resources


def load(package: str, name: str) -> str:
    """The text of ``<name>.sql`` that sits beside the modules of ``package``."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
