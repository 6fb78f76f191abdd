"""Reference SQL that defines each job's expected output.

Jobs with an exact result have a ``<job>.sql`` file next to their code. It is plain DuckDB SQL over
the input tables, written for clarity rather than scale, and the tests validate the job against it.
"""

from collections.abc import Callable
from importlib.resources import files


def sql_definition(job: Callable) -> str | None:
    """Return the job's reference SQL, or None for an estimate with no exact expected result."""
    package = job.__module__.rpartition(".")[0]
    sql_file = files(package) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
