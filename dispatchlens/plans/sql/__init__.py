"""Reference SQL of the analyses, for DuckDB, used to test the Spark jobs.

Each ``<name>.sql`` file holds one SELECT over the raw table names and over other models, which its
first line lists as ``-- uses: a, b``. :func:`reference_sql` inlines those that have SQL themselves.
The others, such as the staged tables, are read as tables: :func:`models_read` names them.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent


@cache
def _read(name: str) -> tuple[tuple[str, ...], str]:
    text = (_HERE / f"{name}.sql").read_text()
    first, _, body = text.partition("\n")
    if not first.startswith("-- uses:"):
        return (), text.strip()
    uses = tuple(u.strip() for u in first[len("-- uses:") :].split(",") if u.strip())
    return uses, body.strip().rstrip(";")


def available() -> list[str]:
    """Names of all models that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def _order(name: str, seen: dict[str, None]) -> None:
    for dep in _read(name)[0]:
        if dep not in seen and dep in available():
            _order(dep, seen)
    seen.setdefault(name, None)


def models_read(name: str) -> list[str]:
    """The models without SQL that the SQL of ``name`` reads as tables."""
    seen: dict[str, None] = {}
    _order(name, seen)
    return sorted({dep for n in seen for dep in _read(n)[0]} - set(available()))


def reference_sql(name: str) -> str:
    """DuckDB SQL for ``name`` over the raw tables and the models of :func:`models_read`."""
    seen: dict[str, None] = {}
    _order(name, seen)
    deps = [n for n in seen if n != name]
    body = _read(name)[1]
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_read(d)[1]}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS result"
