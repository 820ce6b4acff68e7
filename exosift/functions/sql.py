"""Helpers for building safely escaped Spark SQL fragments.

Expressions that repeat for every column of a wide table are built as SQL strings and passed to
``selectExpr``. This takes one JVM call, whereas the Column API would make thousands.
"""

import json
import math
from collections.abc import Iterable
from typing import Any

from exosift.schema import Fields


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float | None) -> str:
    """Return a SQL double literal that round-trips `value` exactly."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    return (
        f"{float(value)!r}D" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"
    )


def array(elements: Iterable[str]) -> str:
    """Return an array of the given expressions."""
    return f"array({', '.join(elements)})"


def string_literal(value: str) -> str:
    """Return a SQL string literal with special characters escaped."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` within `body`, so the value is evaluated only once per row."""
    return f"transform(array({value}), {name} -> {body})[0]"


def constant(value: Any, data_type: str) -> str:
    """Return a list or dict as one expression, which the optimizer folds into a literal.

    Quotes and dollar signs are JSON-escaped, so strings from the data can neither terminate the
    literal nor trigger ``${variable}`` substitution.
    """
    json_text = json.dumps(value, separators=(",", ":"))
    escaped = json_text.replace("'", "\\u0027").replace("$", "\\u0024")
    return f"from_json(r'{escaped}', '{data_type}')"


def to_ddl(fields: Fields) -> str:
    """Format fields as a DDL column list, which is also valid inside ``struct<...>``."""
    return ", ".join(f"{quote(name)} {data_type}" for name, data_type in fields.items())
