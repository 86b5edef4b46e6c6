"""Reference implementations of the jobs in DuckDB SQL over the input tables.

``<job>.sql`` favours readability over performance and shares no logic with the job, so the tests use it to compute the
expected result. A statement may reference other statements, including those in ``shared/``, as if they were tables.
"""

from __future__ import annotations

import re
from importlib.resources import files


def _load_statements(*path_parts: str) -> dict[str, str]:
    sql_dir = files(__name__).joinpath(*path_parts)
    return {
        file.name[:-4]: file.read_text("utf-8")
        for file in sql_dir.iterdir()
        if file.name.endswith(".sql")
    }


_JOB_STATEMENTS = _load_statements()
_ALL_STATEMENTS = {**_load_statements("shared"), **_JOB_STATEMENTS}

JOBS_WITH_SQL = sorted(_JOB_STATEMENTS)


def expected_sql(job_name: str) -> str:
    """Build a self-contained query for a job's expected result, with its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(name: str) -> None:
        for table_name in dict.fromkeys(
            re.findall(r"(?:FROM|JOIN) (\w+)", _ALL_STATEMENTS[name])
        ):
            if table_name in _ALL_STATEMENTS and table_name not in ctes:
                add_cte(table_name)
        ctes[name] = f"{name} AS MATERIALIZED (\n{_ALL_STATEMENTS[name]})"

    add_cte(job_name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {job_name}"
