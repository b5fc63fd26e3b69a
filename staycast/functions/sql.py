"""Helpers for building safely escaped SQL fragments.

Wide tables are projected with SQL strings, because every ``Column`` operation is a round trip to the JVM and a
few thousand of them take longer than a small job.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Scalar = str | int | float | bool | None

# The dollar sign is escaped so that Spark does not substitute ${...} inside a literal.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Scalar) -> str:
    """Format a value as a SQL literal. Integers become BIGINT, and doubles keep full precision."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, int):
        return f"{value}L"
    if isinstance(value, float):
        return f"CAST('{float(value)!r}' AS DOUBLE)"
    return f"'{value.translate(_ESCAPES)}'"


def literals(values: Iterable[Scalar]) -> str:
    """Format values as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))


def array_of(expressions: Iterable[str], element_type: str) -> str:
    """Build an array of SQL expressions that has the given element type, even when it is empty."""
    return f"CAST(array({', '.join(expressions)}) AS ARRAY<{element_type}>)"


def array_of_structs(rows: Iterable[Mapping[str, str]]) -> str:
    """Build an array of structs, each given as a mapping from field name to SQL expression."""
    structs = (
        ", ".join(f"{literal(name)}, {value}" for name, value in row.items())
        for row in rows
    )
    return "array(" + ", ".join(f"named_struct({fields})" for fields in structs) + ")"


def explode_rows(rows: Iterable[Mapping[str, str]]) -> Column:
    """Explode each input row into one output row per mapping of column name to SQL expression."""
    return F.expr(f"inline({array_of_structs(rows)})")


def display_name(column: str, display_names: Mapping[Scalar, str]) -> Column:
    """Map each code in ``column`` to its display name, falling back to the code cast to string."""
    cases = " ".join(
        f"WHEN {literal(code)} THEN {literal(name)}"
        for code, name in display_names.items()
    )
    return F.expr(
        f"CASE {quoted(column)} {cases} ELSE CAST({quoted(column)} AS STRING) END"
    )
