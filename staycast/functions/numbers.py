"""NaN handling, volume unit conversion and deterministic pseudo-random numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from staycast.functions.sql import literal, quoted

MILLILITRES_PER_UNIT = {"ml": 1.0, "l": 1000.0}


def nan_to_null(column: str) -> Column:
    """Replace NaN with null.

    Spark sorts NaN above every number and propagates it through sums, but here it only marks a missing value.
    """
    return F.expr(f"nanvl({quoted(column)}, NULL)")


def value_or_null_sql(field: StructField) -> str:
    """Return a SQL expression for a column of any type, replacing NaN with null if it is floating-point."""
    column = quoted(field.name)
    return (
        f"nanvl({column}, NULL)"
        if isinstance(field.dataType, DoubleType | FloatType)
        else column
    )


def has_number(column: str) -> Column:
    """Check that the value is neither null nor NaN, in a form that allows predicate pushdown."""
    return F.expr(f"{quoted(column)} IS NOT NULL AND NOT isnan({quoted(column)})")


def volume_ml(amount: str, unit: str) -> Column:
    """Convert an amount to millilitres. Return null unless its unit is exactly mL or L (case-insensitive)."""
    cases = " ".join(
        f"WHEN {literal(name)} THEN {literal(factor)}"
        for name, factor in MILLILITRES_PER_UNIT.items()
    )
    return nan_to_null(amount) * F.expr(f"CASE lower({quoted(unit)}) {cases} END")


def seeded_hash(column: str, seed: int, salt: str) -> Column:
    """Return a pseudo-random 64-bit integer that depends only on the value, the seed and the salt.

    Unlike ``rand``, it is stable across task retries and repartitioning. Different salts give independent values.
    """
    return F.expr(f"xxhash64({literal(salt)}, {literal(seed)}, {quoted(column)})")
