"""Reference SQL statements of reports, for DuckDB over the warehouse tables.

Each statement states what a report returns in plain SQL, without the
distributed plan, so tests can compare the Spark result with it. Views named
after the warehouse tables (``stored_events``, ``stored_cells``,
``lau_features``, ...) must be registered first. Markers expand to shared
blocks: ``/*units*/`` (unit checks and accepted units), ``/*cell_units*/``
(the cells each unit strictly contains), ``/*accepted_raw*/`` (raw events with
reasons) and ``/*plan_checks*/`` (plan rows with reasons, day by day).
"""

from __future__ import annotations

from importlib import resources

_SHARED = {
    "/*cell_units*/": "cell_units.cte.sql",
    "/*units*/": "units.cte.sql",
    "/*accepted_raw*/": "accepted_raw_events.cte.sql",
    "/*plan_checks*/": "plan_checks.cte.sql",
}


def _read(name: str) -> str:
    return resources.files("cellcensus.plans").joinpath("sql", name).read_text(encoding="utf-8")


def statement(name: str) -> str:
    """The reference SQL of report ``name`` with shared blocks expanded."""
    return expand(_read(f"{name}.sql"))


def expand(text: str) -> str:
    """Expand the shared-block markers in a SQL text."""
    while any(marker in text for marker in _SHARED):
        for marker, file in _SHARED.items():
            if marker in text:
                text = text.replace(marker, _read(file).rstrip() + "\n")
    return text


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    folder = resources.files("cellcensus.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and ".cte." not in p.name)
