"""Discovery of named queries and their SQL definitions."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from settlewatch.queries.layers import bronze, gold, jobs, outbound, silver
from settlewatch.queries.live import deduplication, tracking
from settlewatch.queries.monitoring import findings, runs
from settlewatch.queries.reports import data_quality, parties, reconciliation

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    bronze,
    silver,
    gold,
    outbound,
    jobs,
    runs,
    findings,
    reconciliation,
    parties,
    data_quality,
    deduplication,
    tracking,
)
_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def named_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_files() -> dict[str, Path]:
    """Return all ``.sql`` files, keyed by name. Each defines a query or a shared CTE."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def sql_definition(name: str) -> str:
    """Return a single DuckDB statement that computes the query's expected result from the recorded tables."""
    return _resolve_dependencies(sql_files()[name].read_text())


def _resolve_dependencies(sql: str) -> str:
    """Prepend the statement's direct and transitive ``-- uses:`` dependencies as CTEs."""
    files, ctes = sql_files(), {}

    def collect_dependencies(statement: str) -> None:
        for name in (
            name for line in _USES.findall(statement) for name in line.split(", ")
        ):
            if name not in ctes:
                cte_sql = files[name].read_text()
                collect_dependencies(cte_sql)
                ctes[name] = cte_sql

    collect_dependencies(sql)
    if not ctes:
        return sql
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{cte_sql})" for name, cte_sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{sql})"
