"""Reference implementations of the jobs in DuckDB SQL, used to test the jobs' output.

Each file holds one query over the input tables and the queries in other files. Queries may call
the cell-parsing macros in `macros.sql` with plain column names as arguments.
"""

import re
from functools import cache
from importlib.resources import files

from stallbook.functions.states import STATE_NAMES

_SQL_DIR = files(__package__)
_MACRO_PATTERN = re.compile(r"CREATE MACRO (\w+)\(([\w, ]+)\) AS\s(.*?);\n", re.DOTALL)
_STATE_SPELLINGS = ", ".join(
    f"('{spelling.upper()}', '{code}')"
    for code, names in STATE_NAMES.items()
    for spelling in (code, *names)
)


@cache
def _read_sql_file(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def exists(name: str) -> bool:
    """Return whether a query with this name exists."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def render_query(name: str) -> str:
    """Return the named query with its macros expanded inline."""
    query = _read_sql_file(name).replace("$state_spellings", _STATE_SPELLINGS)
    for macro, parameters, body in reversed(
        _MACRO_PATTERN.findall(_read_sql_file("macros"))
    ):
        for call, arguments in set(re.findall(rf"\b({macro}\(([\w., ]+)\))", query)):
            bindings = dict(
                zip(parameters.split(", "), arguments.split(", "), strict=True)
            )
            inlined = "".join(
                bindings.get(token, token) for token in re.split(r"(\w+)", body)
            )
            query = f"({inlined})".join(re.split(rf"\b{re.escape(call)}", query))
    return query


def resolve_dependencies(name: str) -> list[str]:
    """Return a query's transitive dependencies in topological order."""
    dependencies = []
    for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", _read_sql_file(name)):
        if table not in dependencies and exists(table):
            dependencies += [*resolve_dependencies(table), table]
    return list(dict.fromkeys(dependencies))


def build_statement(name: str) -> str:
    """Combine a query and its dependencies as CTEs in one statement over the input tables."""
    cte_names = [*resolve_dependencies(name), name]
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{render_query(cte_name)})"
        for cte_name in cte_names
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
