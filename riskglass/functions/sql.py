"""Helpers for rendering SQL identifiers and literals.

Expressions over all predictors or model terms are built as SQL strings and parsed once, which is
much cheaper than composing them through the Column API.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

INFINITY = "CAST('Infinity' AS DOUBLE)"


def identifier(name: str) -> str:
    if re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        return name
    return "`" + name.replace("`", "``") + "`"


def literal(value: int | float | str | None) -> str:
    """Render a value as a literal that is portable across Spark and standard SQL engines."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Spark treats a backslash as an escape and a dollar sign as variable substitution.
        text = re.sub(
            r"[\\$]", lambda m: f"' || chr({ord(m[0])}) || '", value.replace("'", "''")
        )
        return f"'{text}'"
    if isinstance(value, float):
        text = repr(float(value))
        if not math.isfinite(value):
            return f"CAST('{text}' AS DOUBLE)"
        return text if "e" in text else f"{text}e0"
    return str(value)


def array(values: Iterable[int | float | str | None], element_type: str) -> str:
    return f"CAST(array({', '.join(map(literal, values))}) AS array<{element_type}>)"


def finite_or_null(expression: str) -> str:
    """Return SQL that casts the expression to double and replaces NaN and infinities with null."""
    return f"if(abs(double({expression})) < {INFINITY}, double({expression}), NULL)"


def rows(records: Iterable[dict[str, str]]) -> str:
    """Build an ``inline`` generator with one row per mapping of column name to expression."""
    structs = (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in record.items())
        + ")"
        for record in records
    )
    return f"inline(array({', '.join(structs)}))"
