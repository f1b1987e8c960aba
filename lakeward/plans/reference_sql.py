"""Reference SQL for the queries whose result plain SQL can state.

Each ``<query>.sql`` file beside this module is DuckDB SQL over the six source tables,
registered as views under their table names, written independently of the DataFrame
code. A file may use another query's result as a subquery by writing its name in braces,
``{silver_customers}``; the text of that file is put in its place. Tests run both and
compare the results as multisets.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_INCLUDE = re.compile(r"\{(\w+)\}")


def expand_includes(name: str, texts: dict[str, str], seen: tuple[str, ...] = ()) -> str:
    """The SQL of ``name`` with every ``{other}`` replaced by the parenthesised SQL of ``other``."""
    if name in seen:
        raise ValueError(f"reference SQL includes itself: {' -> '.join(seen + (name,))}")
    body = texts[name]
    return _INCLUDE.sub(lambda m: "(" + expand_includes(m.group(1), texts, seen + (name,)) + ")", body)


def sql_texts() -> dict[str, str]:
    """Query name -> raw SQL text of every ``.sql`` file in this package."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in this package, includes expanded."""
    texts = sql_texts()
    return {name: expand_includes(name, texts) for name in texts}
