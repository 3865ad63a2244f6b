"""Reference SQL (DuckDB dialect) stating what some datasets return, used to test them.

Each ``<dataset>.sql`` file beside the dataset code reads the raw tables as
views named ``raw_<entity>``. A file may also read another dataset by name
(``silver_orders``, ``products_snapshot``...); :func:`reference_sql` then
inlines that dataset's own reference SQL as a common table expression, so
every returned query needs only the raw tables.
"""

from __future__ import annotations

import re
from importlib import resources


def _files() -> dict[str, str]:
    return {
        item.name[:-4]: item.read_text()
        for item in resources.files("strata.plans").iterdir()
        if item.name.endswith(".sql")
    }


def _uses(sql: str, name: str) -> bool:
    return re.search(rf"\b{name}\b", sql) is not None


def _expand(name: str, files: dict[str, str], seen: tuple[str, ...] = ()) -> list[str]:
    """Datasets ``name`` reads, dependencies first."""
    order: list[str] = []
    for other in sorted(files):
        if other != name and other not in seen and _uses(files[name], other):
            for dep in _expand(other, files, seen + (name,)) + [other]:
                if dep not in order:
                    order.append(dep)
    return order


def reference_sql() -> dict[str, str]:
    """Dataset name -> self-contained reference SQL text."""
    files = _files()
    out = {}
    for name, sql in files.items():
        needed = _expand(name, files)
        if not needed:
            out[name] = sql
            continue
        ctes = ",\n".join(f"{n} AS (\n{files[n].strip()}\n)" for n in needed)
        out[name] = f"WITH {ctes}\nSELECT * FROM (\n{sql.strip()}\n)"
    return out
