"""Class counts and sample weights for handling class imbalance."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.columns import CLASSES, LABEL
from staycast.errors import DataQualityError
from staycast.functions.sql import literal


def count_classes(stays: DataFrame) -> dict[int, int]:
    """Return the stay count of each observed class, in class order.

    Raises ``DataQualityError`` if any label is null or not in ``CLASSES``.
    """
    total, *counts = stays.selectExpr(
        "count(1)", *(f"count_if({LABEL} = {label})" for label in CLASSES)
    ).first()
    if sum(counts) != total:
        raise DataQualityError(
            f"{total - sum(counts)} stays have a {LABEL} outside {list(CLASSES)}"
        )
    return {label: count for label, count in zip(CLASSES, counts) if count}


def balanced_weight(class_counts: Mapping[int, int]) -> Column:
    """Return sample weights that give each class in ``class_counts`` equal total weight and sum to the row count."""
    total = sum(class_counts.values())
    weights = dict.fromkeys(CLASSES) | {
        label: total / (len(class_counts) * n) for label, n in class_counts.items()
    }
    when_clauses = " ".join(
        f"WHEN {label} THEN {literal(weight)}" for label, weight in weights.items()
    )
    return F.expr(f"CAST(CASE {LABEL} {when_clauses} END AS DOUBLE)")
