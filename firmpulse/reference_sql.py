"""Reference SQL: plain statements of what a query returns, for testing.

Each ``<name>.sql`` file beside the operator code states one query over the
raw tables (``users``, ``firms``, ``query_events``, ``seat_roster``,
``firm_contracts``) in DuckDB's dialect, in the plain form: separate
aggregates, distinct counts and window functions, without the shortcuts the
Spark operators take. A file may begin with ``-- with: a, b`` to build on other
files; they are prepended as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_FOLDERS = ("operators", "plans", "streaming", "sources")


def _find(name: str) -> Path:
    for folder in _FOLDERS:
        p = _ROOT / folder / f"{name}.sql"
        if p.exists():
            return p
    raise KeyError(f"no reference SQL named {name!r}")


def _parse(name: str) -> tuple[list[str], str]:
    text = _find(name).read_text()
    deps: list[str] = []
    body = []
    for line in text.splitlines():
        if line.startswith("-- with:"):
            deps.extend(d.strip() for d in line[len("-- with:") :].split(",") if d.strip())
        elif not line.startswith("--"):
            body.append(line)
    return deps, "\n".join(body).strip()


def _ordered_dependencies(name: str, seen: list[str], stack: tuple[str, ...] = ()) -> None:
    if name in stack:
        raise ValueError(f"reference SQL {name!r} depends on itself")
    deps, _ = _parse(name)
    for d in deps:
        if d not in seen:
            _ordered_dependencies(d, seen, stack + (name,))
            seen.append(d)


def reference_sql(name: str) -> str:
    """The self-contained statement for ``name``, its dependencies inlined."""
    order: list[str] = []
    _ordered_dependencies(name, order)
    _, body = _parse(name)
    if not order:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_parse(d)[1]}\n)" for d in order)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS result"


def available() -> list[str]:
    """Names of all reference SQL files."""
    return sorted(p.stem for folder in _FOLDERS for p in (_ROOT / folder).glob("*.sql"))
