"""Column names shared across pipeline stages, and validation of required columns."""

from collections.abc import Iterable

from staycast.errors import SchemaError

STAY_IDS = ("subject_id", "hadm_id", "stay_id")
LABEL = "los_category"
NON_FEATURES = (*STAY_IDS, "intime", LABEL)

CLASSES = (0, 1, 2)
PREDICTION = "predicted_los_category"
PROBABILITY = "prob_class_{}"
PROBABILITIES = tuple(map(PROBABILITY.format, CLASSES))
SCORES = (PREDICTION, *PROBABILITIES)

MISSING_LEVEL = "Missing"


def require_columns(
    columns: Iterable[str], required: Iterable[str], table_name: str
) -> None:
    """Raise a ``SchemaError`` that names ``table_name`` and lists any required columns missing from ``columns``."""
    available = set(columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise SchemaError(f"{table_name} lacks required columns: {', '.join(missing)}")
