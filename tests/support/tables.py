"""Building small tables for tests."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from staycast.sources.schemas import Table
from staycast.sources.workspace import create_small_dataframe

# A Saturday. The clocks of New York go forward in the night that follows.
START_TIME = datetime(2150, 3, 7, 9, 30)


def after(hours: float = 0, microseconds: int = 0) -> datetime:
    """A time relative to ``START``."""
    return START_TIME + timedelta(hours=hours, microseconds=microseconds)


def table(schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """A table of the given rows in the session of the tests."""
    return create_small_dataframe(SparkSession.active(), rows, schema)


def write_table(folder: Path, declared: Table, rows: Sequence[Mapping]) -> None:
    """Write a raw table as Parquet. Columns that a row leaves out are null."""
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(declared.schema)),
        folder / f"{declared.name}.parquet",
    )


def generate_synthetic_features(
    n_rows: int, n_noise: int = 2, seed: int = 0
) -> DataFrame:
    """Feature rows whose class follows from ``severity``, the size of ``swing`` and the ``unit``, plus chance."""
    draw = np.random.default_rng(seed)
    severity, swing, chance = draw.normal(size=(3, n_rows))
    unit = draw.choice(["east", "west", "north"], n_rows)
    risk = 1.5 * severity + np.abs(swing) + (unit == "west") + 0.7 * chance
    columns = {
        "subject_id": np.arange(n_rows) * 2 // 3,
        "hadm_id": np.arange(n_rows),
        "stay_id": np.arange(n_rows),
        "los_category": np.digitize(risk, [1.2, 3.2]),
        "unit": pa.array(unit, mask=draw.random(n_rows) < 0.05),
        "severity": pa.array(severity, mask=draw.random(n_rows) < 0.05),
        "swing": swing,
        **{
            f"noise_{number}": draw.normal(size=n_rows).round(number % 3)
            for number in range(n_noise)
        },
    }
    return SparkSession.active().createDataFrame(pa.table(columns))
