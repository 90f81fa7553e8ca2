"""Reference SQL (DuckDB dialect) stating what the jobs return at default parameters.

Each ``<name>.sql`` file here is one step, a SELECT that may read the source
tables and earlier steps by name.  :func:`oracle_query` assembles a step and
everything it reads into one standalone statement, so tests can run it over
the source tables registered as views and compare with the Spark job.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

SOURCE_TABLES = {"installs", "user_revenue", "attribution", "country_tiers", "campaign_types", "network_groups"}


@cache
def _steps() -> dict[str, str]:
    base = resources.files(__name__)
    return {
        p.name[:-4]: p.read_text(encoding="utf-8").strip().rstrip(";")
        for p in base.iterdir()
        if p.name.endswith(".sql")
    }


def _reads(text: str, names) -> set[str]:
    words = set(re.findall(r"\b[a-z_][a-z0-9_]*\b", re.sub(r"--[^\n]*", "", text)))
    return {n for n in names if n in words}


def oracle_query(name: str) -> str:
    steps = _steps()
    order: list[str] = []
    active: set[str] = set()

    def visit(n: str) -> None:
        if n in active:
            raise ValueError(f"reference SQL steps read each other in a cycle at {n}")
        active.add(n)
        for dep in sorted(_reads(steps[n], steps.keys() - {n})):
            if dep not in order:
                visit(dep)
        active.discard(n)
        if n not in order:
            order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{steps[n]}\n)" for n in order[:-1]]
    body = steps[name]
    if not ctes:
        return body
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\nSELECT * FROM (\n" + body + "\n) AS result"


def oracle_queries() -> dict[str, str]:
    return {n: oracle_query(n) for n in sorted(_steps())}
