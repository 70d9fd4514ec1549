"""Reference SQL for the jobs, written for DuckDB over the same tables.

Each query's SQL is its own file here, named for what it computes. A file may use a
shared relation by writing ``{{name}}``; it is replaced by that relation's SQL in
parentheses, so each file stays readable on its own. ``{{shop:name}}`` is the same relation
over the tables of the shop feed.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_TOKEN = re.compile(r"\{\{(shop:)?(\w+)\}\}")
_FEED_TABLE = re.compile(r"\bFROM (?:raw_)?(hits|visits)\b")


def filled_in(text: str) -> str:
    """SQL text with its shared relations put in."""
    def relation(m: re.Match) -> str:
        sql = reference_sql(m.group(2)).rstrip().rstrip(";")
        return "(" + (_FEED_TABLE.sub(r"FROM shop_\1", sql) if m.group(1) else sql) + ")"

    return _TOKEN.sub(relation, text)


def reference_sql(name: str) -> str:
    """The SQL text that states what query ``name`` returns."""
    return filled_in((_HERE / f"{name}.sql").read_text())


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
