"""DuckDB SQL stating the expected result of some jobs, one ``<job>.sql`` file each.

Each file runs over the raw tables registered as views under their names,
with the default parameters of the job (as-of date = date of the newest
order-line snapshot).  A file may use another job's result as a subquery by
writing ``{{other_job}}``.  The tests compare the Spark jobs with them.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).resolve().parent


def _expand(name: str, raw: dict[str, str], seen: tuple[str, ...] = ()) -> str:
    """Replace each ``{{other}}`` with the other query's SQL as a parenthesised subquery."""
    text = raw[name]
    for other in raw:
        marker = "{{" + other + "}}"
        if marker in text:
            if other in seen:
                raise ValueError(f"reference SQL includes itself: {' -> '.join(seen + (other,))}")
            text = text.replace(marker, "(\n" + _expand(other, raw, seen + (name,)) + "\n)")
    return text


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, with ``{{other}}`` includes expanded."""
    raw = {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
    return {name: _expand(name, raw) for name in raw}
