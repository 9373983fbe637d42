"""Independent DuckDB SQL reference implementations used to test each query.

The SQL for query `f` is stored in its package as `sql/f.sql`. It references the input tables by
name and may use the CTEs in `models/sql/shared_terms.sql`.
"""

from collections.abc import Callable
from importlib.resources import files


def sql_for(query: Callable) -> str:
    """Return the full reference SQL for `query`, which omits non-deterministic columns."""
    package = query.__module__.rpartition(".")[0]
    shared_ctes = (
        files("tidelake.models").joinpath("sql/shared_terms.sql").read_text("utf-8")
    )
    statement = files(package).joinpath(f"sql/{query.__name__}.sql").read_text("utf-8")
    return f"{shared_ctes}\nSELECT * FROM (\n{statement})"
