"""Load and render the DuckDB reference SQL stored alongside the queries.

Statements reference landed tables by name. A statement can depend on other statements by declaring
them on its first line, e.g. ``-- uses: silver_weather, markets``. To reuse another statement with a
different input, redefine that input and inline the statement with a ``$name`` placeholder.

The statements favor readability over scalability. For exact rounding, they first cast values to a
decimal with a scale of nine.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path
from string import Template

USES_DIRECTIVE = "-- uses:"


@cache
def _load_sql_templates() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    if name in ctes:
        return
    first_line = _load_sql_templates()[name].partition("\n")[0]
    if first_line.startswith(USES_DIRECTIVE):
        for dependency in first_line.removeprefix(USES_DIRECTIVE).split(","):
            _collect_dependencies(dependency.strip(), ctes)
    ctes[name] = Template(_load_sql_templates()[name]).safe_substitute(
        _load_sql_templates()
    )


def render_statement(name: str) -> str:
    """Render ``<name>.sql`` with all of its dependencies as common table expressions."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    main_query = ctes.pop(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return (
        f"WITH {cte_definitions}\nSELECT * FROM (\n{main_query})"
        if ctes
        else main_query
    )
