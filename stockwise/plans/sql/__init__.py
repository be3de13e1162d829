"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file is a single SELECT over the input tables, named
as in the input folder, with the same parameters as the query's defaults.
A line ``-- with: a, b`` at the top names shared CTE fragments
(``_a.sql``, ``_b.sql``) that are placed in front of the statement's own
WITH clause.  The tests run each statement in DuckDB over the same files
and compare it with the Spark query.
"""

from __future__ import annotations

from functools import cache
from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


@cache
def reference_sql(query: str) -> str:
    """The reference statement of ``query``, with its fragments expanded."""
    body = _text(query)
    lines = body.splitlines()
    fragments: list[str] = []
    if lines and lines[0].startswith("-- with:"):
        fragments = [f.strip() for f in lines[0][len("-- with:"):].split(",") if f.strip()]
        body = "\n".join(lines[1:])
    if not fragments:
        return body
    ctes = ",\n".join(_strip_header(_text("_" + f)).strip().rstrip(",")
                      for f in _expand(fragments))
    stripped = body.lstrip()
    if stripped[:4].upper() == "WITH":
        return f"WITH {ctes},\n{stripped[4:].lstrip()}"
    return f"WITH {ctes}\n{stripped}"


def _expand(fragments: list[str]) -> list[str]:
    """Fragments in dependency order; a fragment may start with its own ``-- with:`` line."""
    seen: list[str] = []

    def visit(f: str) -> None:
        if f in seen:
            return
        first = _text("_" + f).splitlines()[0]
        if first.startswith("-- with:"):
            for dep in first[len("-- with:"):].split(","):
                if dep.strip():
                    visit(dep.strip())
        seen.append(f)

    for f in fragments:
        visit(f)
    return seen


def _strip_header(text: str) -> str:
    lines = text.splitlines()
    return "\n".join(lines[1:]) if lines and lines[0].startswith("-- with:") else text


def available() -> list[str]:
    """Names of all queries with a reference statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))
