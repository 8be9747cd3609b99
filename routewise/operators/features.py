"""Model inputs: the study feature table, the purchase table, encoders and
scalers.

Indicators compare values exactly as stored; a null or unknown value gives
all zeros.  Statistics that scale or encode features are aggregated into
small per-provider tables and broadcast, never computed with windows over
fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise import domain
from routewise.functions.numbers import flag
from routewise.functions.time import hour_of, is_weekend
from routewise.operators.attempts import drop_nulls, first_deliveries
from routewise.operators.dims import broadcast_if_small
from routewise.operators.purchases import collapse_attempts, with_attempt_number

STUDY_FEATURES = ["psp_success_rate", "success_fee", "failure_fee", "secured_3d", "amount", "hour",
                  "is_weekend", "attempt_number", "country_Austria", "country_Germany",
                  "country_Switzerland", "card_Diners", "card_Master", "card_Visa"]

PURCHASE_MODEL_FEATURES = ["secured_3d", "amount", "hour", "attempt_count", "country_Germany"]


def one_hot(col: str, values: list[str]) -> list[F.Column]:
    """One 0/1 column ``<col>_<value>`` per vocabulary value (exact match)."""
    return [flag(F.col(col) == F.lit(v)).alias(f"{col}_{v}") for v in values]


def study_features(attempts: DataFrame, fees: DataFrame) -> DataFrame:
    """The 14-feature attempt table of the feature study, with the label."""
    a = drop_nulls(first_deliveries(attempts), "tmsp", "country", "amount", "success", "psp")
    f = broadcast_if_small(fees.select("psp", "success_fee", "failure_fee"))
    a = a.join(f, "psp")
    rates = a.groupBy("psp").agg(F.avg("success").alias("psp_success_rate"))
    a = a.join(broadcast_if_small(rates), "psp")
    a = with_attempt_number(a)
    return a.select(
        "row_id", "success", "psp_success_rate", "success_fee", "failure_fee", "secured_3d",
        F.col("amount").cast("double").alias("amount"), hour_of("tmsp").alias("hour"),
        is_weekend("tmsp").alias("is_weekend"), "attempt_number",
        *one_hot("country", sorted(domain.COUNTRIES)), *one_hot("card", sorted(domain.CARDS)))


def purchase_features(attempts: DataFrame, fees: DataFrame) -> DataFrame:
    """One model row per purchase: first provider, label and features."""
    p = collapse_attempts(attempts)
    f = broadcast_if_small(fees.select(F.col("psp").alias("_fee_psp"), "success_fee", "failure_fee"))
    p = p.join(f, p["psp"] == f["_fee_psp"], "left")
    return p.select("first_row_id", "psp", "success", "secured_3d",
                    F.col("amount").cast("double").alias("amount"), hour_of("minute").alias("hour"),
                    "attempt_count", flag(F.col("country") == "Germany").alias("country_Germany"),
                    "success_fee", "failure_fee", "minute", "country")


def standardize(df: DataFrame, cols: list[str], by: list[str] | None = None,
                prefix: str = "z_") -> DataFrame:
    """(x - mean) / population deviation per group; a zero deviation counts as 1."""
    by = by or []
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"_mu_{c}"), F.stddev_pop(c).alias(f"_sd_{c}")]
    if by:
        stats = df.groupBy(*by).agg(*aggs)
        out = df.join(broadcast_if_small(stats), by)
    else:
        # Global statistics are one row of numbers: fetch them as literals.
        row = df.agg(*aggs).first().asDict()
        out = df
        for name, value in row.items():
            out = out.withColumn(name, F.lit(value).cast("double"))
    for c in cols:
        sd = F.when(F.col(f"_sd_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"_sd_{c}"))
        out = out.withColumn(f"{prefix}{c}", (F.col(c) - F.col(f"_mu_{c}")) / sd)
    return out.drop(*[f"_mu_{c}" for c in cols], *[f"_sd_{c}" for c in cols])


def target_encode(df: DataFrame, key: str = "psp", label: str = "success",
                  out_col: str = "psp_success_rate") -> DataFrame:
    """Encode ``key`` by its label mean on training rows (``~is_test``).

    Keys without training rows get the overall training mean.  A null key
    is a value of its own.  Test labels never enter any rate.
    """
    train = df.where(~F.col("is_test"))
    rates = train.groupBy(key).agg(F.avg(label).alias("_rate"))
    mean = train.agg(F.avg(label)).scalar()
    rates = broadcast_if_small(rates.withColumnRenamed(key, "_key"))
    x = df.join(rates, df[key].eqNullSafe(rates["_key"]), "left")
    return x.withColumn(out_col, F.coalesce(F.col("_rate"), mean)).drop("_key", "_rate")
