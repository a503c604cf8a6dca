"""Reference SQL (DuckDB dialect) that states what a query returns.

Each ``<name>.sql`` file beside the operator modules computes one query's
result from the raw tables, registered as views under their names. Files may
read these shared inputs, which are added as common table expressions:

* ``lines``: the clean order lines (``clean_order_lines.sql``),
* ``daily``: the daily demand series (``daily_series.sql``),
* ``frame``: the demand training frame (``demand_training_frame.sql``),
* ``plan``: the inventory plan (``inventory_plan.sql``),
* ``scorecard``: the supplier scorecard (``supplier_scorecard.sql``),
* ``question_tags``: the questions' intents (``tag_message_intent.sql``),
* ``question_entities``: what they name (``extract_message_entities.sql``),
* ``stock_counts``: stock counts with a clean category (``stock_counts.sql``).

Tests run these against DuckDB and compare them with the Spark operators.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent

# Shared inputs in dependency order: name -> file that defines it.
_SHARED = {
    "lines": "clean_order_lines",
    "daily": "daily_series",
    "frame": "demand_training_frame",
    "plan": "inventory_plan",
    "scorecard": "supplier_scorecard",
    "question_tags": "tag_message_intent",
    "question_entities": "extract_message_entities",
    "stock_counts": "stock_counts",
}


def _code(sql: str) -> str:
    return "\n".join(line.split("--", 1)[0] for line in sql.splitlines())


def _needs(sql: str) -> set[str]:
    found = {name for name in _SHARED if re.search(rf"\b{name}\b", _code(sql))}
    for name in list(found):
        found |= _needs((_HERE / f"{_SHARED[name]}.sql").read_text())
    return found


def reference_sql(name: str) -> str:
    """The full DuckDB statement for one query."""
    return compose((_HERE / f"{name}.sql").read_text(), name)


def compose(body: str, name: str | None = None) -> str:
    """Prefix a statement with the shared inputs it reads."""
    needed = [n for n in _SHARED if n in _needs(body) and _SHARED[n] != name]
    if not needed:
        return body
    ctes = ",\n".join(f"{n} AS (\n{(_HERE / f'{_SHARED[n]}.sql').read_text()}\n)" for n in needed)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS result"
