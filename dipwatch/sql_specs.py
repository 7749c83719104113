"""Reference implementations of the jobs in DuckDB SQL, over views named after the landing tables.

Each ``.sql`` file next to the jobs is named after the result it computes. It can select from another file by name,
and ``$name`` is a macro that expands to that file's SQL. The queries are meant for validating small tables on the
default run date: they favor readability over performance and share no code with the Spark jobs.
"""

import re
from functools import cache
from pathlib import Path

# Jobs that compute the same result as another job in a different way, and so share its spec.
SPEC_ALIASES = {
    "master_export": "master_dataset",
    "master_projection": "master_dataset",
    "ordered_output": "trend_summary",
    "risk_report": "risk_prediction",
    "stream_event_sentiment": "review_sentiment_backfill",
}


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_spec(job: str) -> bool:
    """Return whether ``job`` has a SQL spec."""
    return SPEC_ALIASES.get(job, job) in _find_sql_files()


def build_spec_sql(job: str) -> str:
    """Build a self-contained query for the expected result of ``job``."""
    return inline_specs(
        f"SELECT * FROM {_find_sql_files()[SPEC_ALIASES.get(job, job)].stem}"
    )


def inline_specs(sql: str) -> str:
    """Make a query self-contained by expanding its macros and inlining the specs it references as CTEs."""
    query = _expand_macros(sql)
    ctes = ",\n".join(
        f"{dep} AS MATERIALIZED (\n{_load_sql(dep)})"
        for dep in _resolve_dependencies(query)
    )
    return f"WITH {ctes}\nSELECT * FROM ({query})" if ctes else query


def _expand_macros(sql: str) -> str:
    return re.sub(r"\$([a-z_]+)", lambda match: _load_sql(match[1]), sql)


@cache
def _load_sql(name: str) -> str:
    return _expand_macros(_find_sql_files()[name].read_text(encoding="utf-8"))


@cache
def _resolve_dependencies(sql: str) -> tuple[str, ...]:
    """Return the specs that ``sql`` depends on, directly or transitively, in topological order."""
    names = [
        table
        for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql)
        if table in _find_sql_files()
    ]
    return tuple(
        dict.fromkeys(
            dep
            for name in names
            for dep in (*_resolve_dependencies(_load_sql(name)), name)
        )
    )
