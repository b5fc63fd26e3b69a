"""Fluid balance: a patient's fluid intake minus output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.features.events import EarlyEvents

_VOLUME_COLUMNS = ("input_ml", "output_ml", "urine_ml")


def fluid_balance(early: EarlyEvents) -> DataFrame:
    """Return each stay's input, output, urine and net volume in millilitres, or 0 where nothing was charted."""
    inputs = early.inputs().selectExpr("stay_id", "volume_ml AS input_ml")
    outputs = early.outputs().selectExpr(
        "stay_id", "volume_ml AS output_ml", "IF(is_urine, volume_ml, NULL) AS urine_ml"
    )
    volumes = early.stays.select("stay_id")
    for df in (inputs, outputs):
        volumes = volumes.unionByName(df, allowMissingColumns=True)
    totals = volumes.groupBy("stay_id").agg(
        *(F.expr(f"coalesce(sum({name}), 0D) AS {name}") for name in _VOLUME_COLUMNS)
    )
    return totals.withColumn("balance_ml", F.expr("input_ml - output_ml"))
