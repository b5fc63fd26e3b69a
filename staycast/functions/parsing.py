"""Lenient parsing of strings into typed values. Malformed input becomes null and never fails the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StringType

from staycast.functions.sql import literal, literals, quoted

# Strings that represent null in the exports.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan")

# Spark's cast also accepts Java literals such as 2d, 1f and 0x1p3, which are not numbers in a patient chart.
_DECIMAL_PATTERN = r"[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?"
_INFINITY_PATTERN = r"[+-]?(?i:inf|infinity)"
_DATETIME_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
)


def _cast_if_matching(column: str, pattern: str, type_name: str) -> str:
    trimmed = f"trim({quoted(column)})"
    anchored_pattern = literal(rf"\A(?:{pattern})\z")
    return f"CASE WHEN {trimmed} RLIKE {anchored_pattern} THEN try_cast({trimmed} AS {type_name}) END"


def parse_decimal(column: str) -> Column:
    """Parse a finite decimal number with an optional sign and exponent. Ranges, separators and units yield null."""
    number = _cast_if_matching(column, _DECIMAL_PATTERN, "DOUBLE")
    return F.expr(
        f"CASE WHEN abs(try_cast({quoted(column)} AS DOUBLE)) < double('inf') THEN {number} END"
    )


def parse_exact_time(column: str) -> Column:
    """Parse a zero-padded ``2150-01-31 23:59:00`` or ``2150-01-31``. Invalid dates yield null and do not roll over."""
    return F.expr(_cast_if_matching(column, _DATETIME_PATTERN, "TIMESTAMP_NTZ"))


def parse_field(column: str, data_type: DataType) -> Column:
    """Parse a field of a text export as ``data_type``.

    Integers may have the trailing ``.0`` that spreadsheet tools add. They are never cast through a double, so long
    ids do not lose precision.
    """
    field = quoted(column)
    if isinstance(data_type, StringType):
        return F.expr(
            f"CASE WHEN {field} NOT IN ({literals(MISSING_TOKENS)}) THEN {field} END"
        )
    if isinstance(data_type, DoubleType):
        return F.expr(
            _cast_if_matching(
                column, f"{_DECIMAL_PATTERN}|{_INFINITY_PATTERN}", "DOUBLE"
            )
        )
    if isinstance(data_type, LongType):
        zero_fraction = literal(r"\.0*\s*\z")
        field = f"IF(contains({field}, '.'), regexp_replace({field}, {zero_fraction}, ''), {field})"
    return F.expr(f"try_cast({field} AS {data_type.simpleString()})")


def parse_number_or_flag(column: str) -> Column:
    """Parse a number, mapping the strings ``true`` and ``false`` to 1 and 0."""
    flag = F.expr(
        f"CASE lower(trim({quoted(column)})) WHEN 'true' THEN 1D WHEN 'false' THEN 0D END"
    )
    return F.coalesce(parse_field(column, DoubleType()), flag)
