"""Reference implementations of the queries in plain DuckDB SQL.

The statements live in the ``sql`` directory next to each query's code. They deliberately ignore
scalability and share no logic with the Spark jobs that are tested against them. DuckDB divides
decimals as doubles, so exact ratios use integer arithmetic with one extra decimal place.

A directive such as ``-- uses: bars, readings`` declares a statement's dependencies. An alias, as in
``-- uses: earlier_prices AS stock_prices``, overrides that name in the dependencies listed after it.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def statement_names() -> set[str]:
    return set(_find_sql_files())


def plain_sql(name: str, overridden: frozenset[str] = frozenset()) -> str:
    """Return a self-contained statement over the input tables, with dependencies inlined as CTEs."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    dependencies = " ".join(re.findall(r"^-- uses:(.*)$", sql, re.MULTILINE))
    ctes = []
    for dependency, alias in re.findall(r"(\w+)(?: AS (\w+))?", dependencies):
        if dependency not in overridden:
            ctes.append(
                f"{alias or dependency} AS (\n{plain_sql(dependency, overridden)})"
            )
        overridden |= {alias}
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})\n" if ctes else sql
