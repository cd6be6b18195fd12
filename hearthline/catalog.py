"""Registry of built-in queries by name, with equivalent SQL for most of them."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hearthline.audits import queries as audits
from hearthline.competition import queries as competition
from hearthline.dashboards import queries as dashboards
from hearthline.market import queries as market
from hearthline.models import queries as models
from hearthline.plans import queries as plans
from hearthline.sketches import queries as sketches
from hearthline.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_SHARED_VIEWS_DIR = Path(__file__).parent / "sources" / "sql"


def discover_queries() -> dict[str, Query]:
    """Return the public functions of every ``queries`` module, keyed by name."""
    return {
        name: member
        for module in (
            plans,
            audits,
            market,
            dashboards,
            competition,
            models,
            sketches,
            streaming,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL over the loaded tables, or None if there is none.

    The statement is read from ``sql/<name>.sql`` next to the query's module. Any shared views it references,
    such as ``trimmed_sales``, are prepended as CTEs.
    """
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not sql_path.exists():
        return None
    statement = sql_path.read_text()
    ctes = ",\n".join(
        f"{name} AS (\n{view_sql})"
        for name, view_sql in _resolve_view_dependencies(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_view_dependencies(statement: str) -> dict[str, str]:
    """Return the shared views a statement depends on, directly or transitively, in dependency order."""
    views = {}
    for view_path in sorted(_SHARED_VIEWS_DIR.glob("*.sql")):
        if re.search(rf"\b(FROM|JOIN|UNPIVOT) {view_path.stem}\b", statement):
            view_sql = view_path.read_text()
            views |= {**_resolve_view_dependencies(view_sql), view_path.stem: view_sql}
    return views
