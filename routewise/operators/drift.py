"""Drift gates: compare a statistic per provider with its previous value.

A provider missing from the previous values counts as 0 there; providers
that vanished drop out.  The gate fires when any provider moved by more
than the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routewise import domain
from routewise.operators.dims import broadcast_if_small


def compare_with_previous(current: DataFrame, previous: DataFrame, old_col: str, new_col: str,
                          threshold: float = domain.DRIFT_THRESHOLD, key: str = "psp") -> DataFrame:
    prev = broadcast_if_small(previous.select(F.col(key).alias("_key"), F.col(old_col).alias("_old")))
    x = current.join(prev, current[key] == prev["_key"], "left")
    x = x.withColumn(old_col, F.coalesce(F.col("_old"), F.lit(0.0))).drop("_key", "_old")
    x = x.withColumn("change", F.abs(F.col(new_col) - F.col(old_col)))
    x = x.withColumn("retrain", F.col("change") > F.lit(threshold))
    # One row per provider: the "any" flag is a window over this small table.
    return x.withColumn("any_retrain", F.bool_or("retrain").over(Window.partitionBy()))
