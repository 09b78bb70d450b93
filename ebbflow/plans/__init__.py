"""Jobs: each function reads the study's tables from a data folder and returns a DataFrame."""

import os

_HERE = os.path.dirname(__file__)


def result_sql(name: str) -> str | None:
    """DuckDB SQL stating what query ``name`` returns over the input tables, when it exists."""
    path = os.path.join(_HERE, f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path) as fh:
        return fh.read()


def result_sql_names() -> list[str]:
    """Names of the queries that have result SQL."""
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
