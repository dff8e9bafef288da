"""SQL texts that state what some jobs return, runnable in DuckDB over the same tables."""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """Text of ``<name>.sql`` in this folder."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def with_views(body: str, **views: str) -> str:
    """``body`` preceded by the given named queries as common table expressions."""
    lines = [ln for ln in body.strip().splitlines() if not ln.lstrip().startswith("--")]
    rest = "\n".join(lines)
    ctes = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in views.items())
    if rest.upper().startswith("WITH "):
        return f"WITH {ctes},\n{rest[5:]}"
    return f"WITH {ctes}\n{rest}"


def over_records(name: str) -> str:
    """``<name>.sql`` with the decoded ``traffic_records`` and ``home_records`` as CTEs."""
    return with_views(load(name), traffic_records=load("traffic_records"), home_records=load("home_records"))


def over_silver(name: str) -> str:
    """``<name>.sql`` with the health silver records as the CTE ``silver``."""
    return with_views(load(name), silver=load("health_silver"))
