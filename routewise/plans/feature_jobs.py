"""Feature tables, splits and encoders used by the model jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise import domain
from routewise.functions.numbers import ratio_or_zero
from routewise.operators import features as FE
from routewise.operators import sampling as S
from routewise.operators.attempts import drop_nulls, first_deliveries
from routewise.plans.common_sql import FIRST_ATTEMPTS, PURCHASES
from routewise.session import data_work_dir
from routewise.sources import store, tables


def study_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 14-feature attempt table of the feature study, with the label."""
    return FE.study_features(tables.attempts(spark, data_dir), tables.fees(spark, data_dir))


STUDY_FEATURES_SQL = "WITH " + FIRST_ATTEMPTS + """,
a AS (SELECT x.*, f.success_fee, f.failure_fee FROM first_attempts x JOIN psp_fees f ON x.psp = f.psp
      WHERE x.tmsp IS NOT NULL AND x.country IS NOT NULL AND x.amount IS NOT NULL AND x.success IS NOT NULL),
r AS (SELECT psp, avg(success) AS rate FROM a GROUP BY psp)
SELECT a.row_id, a.success, r.rate AS psp_success_rate, a.success_fee, a.failure_fee, a.secured_3d,
       CAST(a.amount AS DOUBLE) AS amount, CAST(hour(a.tmsp) AS INTEGER) AS hour,
       CAST(isodow(a.tmsp) >= 6 AS INTEGER) AS is_weekend,
       row_number() OVER (PARTITION BY a.tmsp, a.country, a.amount ORDER BY a.row_id) AS attempt_number,
       CAST(coalesce(a.country = 'Austria', false) AS INTEGER) AS country_Austria,
       CAST(coalesce(a.country = 'Germany', false) AS INTEGER) AS country_Germany,
       CAST(coalesce(a.country = 'Switzerland', false) AS INTEGER) AS country_Switzerland,
       CAST(coalesce(a.card = 'Diners', false) AS INTEGER) AS card_Diners,
       CAST(coalesce(a.card = 'Master', false) AS INTEGER) AS card_Master,
       CAST(coalesce(a.card = 'Visa', false) AS INTEGER) AS card_Visa
FROM a JOIN r ON a.psp = r.psp"""


def purchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One model row per purchase: first provider, label and features."""
    p = FE.purchase_features(tables.attempts(spark, data_dir), tables.fees(spark, data_dir))
    return p.drop("minute", "country")


PURCHASE_FEATURES_SQL = "WITH " + PURCHASES + """
SELECT p.first_row_id, p.psp, p.success, p.secured_3d, CAST(p.amount AS DOUBLE) AS amount,
       CAST(hour(p.minute) AS INTEGER) AS hour, p.attempt_count,
       CAST(coalesce(p.country = 'Germany', false) AS INTEGER) AS country_Germany, f.success_fee, f.failure_fee
FROM purchases p LEFT JOIN psp_fees f ON p.psp = f.psp"""


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """amount, hour and 3-D Secure standardized per provider."""
    a = drop_nulls(first_deliveries(tables.attempts(spark, data_dir)), "tmsp", "amount", "secured_3d", "psp")
    a = a.select("row_id", "psp", F.col("amount").cast("double").alias("amount"),
                 F.hour("tmsp").alias("hour"), "secured_3d")
    z = FE.standardize(a, ["amount", "hour", "secured_3d"], by=["psp"])
    return z.select("row_id", "psp", "z_amount", "z_hour", "z_secured_3d")


STANDARDIZED_FEATURES_SQL = "WITH " + FIRST_ATTEMPTS + """,
a AS (SELECT row_id, psp, CAST(amount AS DOUBLE) AS amount, hour(tmsp) AS hour, secured_3d FROM first_attempts
      WHERE tmsp IS NOT NULL AND amount IS NOT NULL AND secured_3d IS NOT NULL AND psp IS NOT NULL),
s AS (SELECT psp, avg(amount) ma, stddev_pop(amount) sa, avg(hour) mh, stddev_pop(hour) sh,
             avg(secured_3d) ms, stddev_pop(secured_3d) ss FROM a GROUP BY psp)
SELECT a.row_id, a.psp, (a.amount - ma) / CASE WHEN sa = 0 THEN 1 ELSE sa END AS z_amount,
       (a.hour - mh) / CASE WHEN sh = 0 THEN 1 ELSE sh END AS z_hour,
       (a.secured_3d - ms) / CASE WHEN ss = 0 THEN 1 ELSE ss END AS z_secured_3d
FROM a JOIN s USING (psp)"""


def _labelled_attempts(spark, data_dir):
    a = drop_nulls(first_deliveries(tables.attempts(spark, data_dir)), "success", "psp")
    return a.select("row_id", "psp", "success")


def stratified_split(spark: SparkSession, data_dir: str, test_share: float = domain.TEST_SHARE,
                     seed: int = domain.SEED) -> DataFrame:
    """Seeded 70/30 split per provider with exact class quotas."""
    return S.stratified_split(_labelled_attempts(spark, data_dir), ["psp"], "success", test_share, seed)


def assign_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = domain.SEED) -> DataFrame:
    """Five cross-validation folds per (provider, label) stratum."""
    return S.assign_folds(_labelled_attempts(spark, data_dir), ["psp", "success"], k, seed)


def target_encode(spark: SparkSession, data_dir: str, test_share: float = domain.TEST_SHARE,
                  seed: int = domain.SEED) -> DataFrame:
    """Provider encoded as its training success rate (split stratified by label only)."""
    a = first_deliveries(tables.attempts(spark, data_dir)).where(F.col("success").isNotNull())
    a = S.stratified_split(a.select("row_id", "psp", "success"), [], "success", test_share, seed)
    return FE.target_encode(a).select("row_id", "psp", "is_test", "psp_success_rate")


_QUOTAS_SQL = """c AS (SELECT {g} success, count(*) AS n_c FROM f GROUP BY {g} success),
g AS (SELECT *, sum(n_c) OVER ({pg}) AS n FROM c),
t AS (SELECT *, (3 * n + 9) // 10 AS t FROM g),
b AS (SELECT *, (t * n_c) // n AS base, (t * n_c) % n AS rem FROM t),
e AS (SELECT *, t - sum(base) OVER ({pg}) AS extra,
             row_number() OVER ({pg} ORDER BY rem DESC, n_c DESC, success) AS pos FROM b),
q AS (SELECT *, base + CASE WHEN pos <= extra THEN 1 ELSE 0 END AS quota FROM e)"""


def holdout_rates(spark: SparkSession, data_dir: str, test_share: float = domain.TEST_SHARE) -> DataFrame:
    """Class distribution and success rate of each provider's holdout rows.

    Quotas are exact, so the counts follow from class counts alone and no
    row needs to be ranked.
    """
    a = _labelled_attempts(spark, data_dir)
    counts = a.groupBy("psp", "success").agg(F.count("*").alias("n_c"))
    q = S.test_quotas(counts, ["psp"], "success", test_share).where(F.col("quota") > 0)
    from pyspark.sql import Window
    w = Window.partitionBy("psp")
    return q.select("psp", "success", F.col("quota").alias("test_rows"),
                    F.sum("quota").over(w).alias("provider_test_rows"),
                    (F.sum(F.col("quota") * F.col("success")).over(w) / F.sum("quota").over(w)).alias("provider_rate"))


HOLDOUT_RATES_SQL = "WITH " + FIRST_ATTEMPTS + """,
f AS (SELECT * FROM first_attempts WHERE success IS NOT NULL AND psp IS NOT NULL),
""" + _QUOTAS_SQL.format(g="psp,", pg="PARTITION BY psp") + """
SELECT psp, success, CAST(quota AS BIGINT) AS test_rows,
       CAST(sum(quota) OVER (PARTITION BY psp) AS BIGINT) AS provider_test_rows,
       sum(quota * success) OVER (PARTITION BY psp) / sum(quota) OVER (PARTITION BY psp) AS provider_rate
FROM q WHERE quota > 0"""


def baseline_metrics(spark: SparkSession, data_dir: str, test_share: float = domain.TEST_SHARE) -> DataFrame:
    """Majority-class baseline evaluated on the holdout.

    Predicts the training majority (a tie gives 0) with the training rate as
    a constant score; counts follow from the exact quotas.
    """
    a = first_deliveries(tables.attempts(spark, data_dir)).where(F.col("success").isNotNull())
    counts = a.groupBy("success").agg(F.count("*").alias("n_c"))
    q = S.test_quotas(counts, [], "success", test_share)
    row = q.agg(
        F.sum(F.when(F.col("success") == 1, F.col("n_c") - F.col("quota")).otherwise(0)).alias("train_pos"),
        F.sum(F.col("n_c") - F.col("quota")).alias("train_n"),
        F.sum(F.when(F.col("success") == 1, F.col("quota")).otherwise(0)).alias("test_pos"),
        F.sum(F.when(F.col("success") == 0, F.col("quota")).otherwise(0)).alias("test_neg"))
    rate = F.col("train_pos") / F.col("train_n")
    pred = (rate > 0.5).cast("int")
    tp = F.when(pred == 1, F.col("test_pos")).otherwise(0)
    fp = F.when(pred == 1, F.col("test_neg")).otherwise(0)
    tn = F.when(pred == 0, F.col("test_neg")).otherwise(0)
    fn = F.when(pred == 0, F.col("test_pos")).otherwise(0)
    x = row.select(rate.alias("train_rate"), pred.alias("prediction"),
                   (F.col("test_pos") + F.col("test_neg")).cast("long").alias("test_rows"),
                   tn.cast("long").alias("tn"), fp.cast("long").alias("fp"),
                   fn.cast("long").alias("fn"), tp.cast("long").alias("tp"))
    return x.select("*",
                    ratio_or_zero(F.col("tp") + F.col("tn"), "test_rows").alias("accuracy"),
                    ratio_or_zero("tp", F.col("tp") + F.col("fp")).alias("precision"),
                    ratio_or_zero("tp", F.col("tp") + F.col("fn")).alias("recall"),
                    ratio_or_zero(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")).alias("f1"),
                    F.lit(0.5).alias("auc"))


BASELINE_METRICS_SQL = "WITH " + FIRST_ATTEMPTS + """,
f AS (SELECT * FROM first_attempts WHERE success IS NOT NULL),
""" + _QUOTAS_SQL.format(g="", pg="") + """,
s AS (SELECT sum(CASE WHEN success = 1 THEN n_c - quota ELSE 0 END) / sum(n_c - quota) AS train_rate,
             sum(CASE WHEN success = 1 THEN quota ELSE 0 END) AS tpos,
             sum(CASE WHEN success = 0 THEN quota ELSE 0 END) AS tneg FROM q),
m AS (SELECT train_rate, CAST(train_rate > 0.5 AS INTEGER) AS prediction, CAST(tpos + tneg AS BIGINT) AS test_rows,
             CAST(CASE WHEN train_rate > 0.5 THEN 0 ELSE tneg END AS BIGINT) AS tn,
             CAST(CASE WHEN train_rate > 0.5 THEN tneg ELSE 0 END AS BIGINT) AS fp,
             CAST(CASE WHEN train_rate > 0.5 THEN 0 ELSE tpos END AS BIGINT) AS fn,
             CAST(CASE WHEN train_rate > 0.5 THEN tpos ELSE 0 END AS BIGINT) AS tp FROM s)
SELECT *, coalesce((tp + tn) / nullif(test_rows, 0), 0) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
       CAST(0.5 AS DOUBLE) AS auc FROM m"""


DEFAULT_EXPORT = ["psp_success_rate", "amount", "secured_3d", "hour", "card_Master", "attempt_number"]


def export_features(spark: SparkSession, data_dir: str, features: list[str] | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Write the chosen study-feature columns (unscaled, no label) as CSV.

    Each run writes a new version folder; the newest committed version is
    the current export.  Returns the export as read back from the CSV.
    """
    names = sorted(features or DEFAULT_EXPORT)
    unknown = [n for n in names if n not in FE.STUDY_FEATURES]
    if unknown:
        raise ValueError(f"not study features: {unknown}")
    df = FE.study_features(tables.attempts(spark, data_dir), tables.fees(spark, data_dir)).select("row_id", *names)
    base = out_dir or data_work_dir(spark, data_dir, "features")
    path = store.write_version(df, base, fmt="csv", header="true")
    return spark.read.schema(df.schema).option("header", "true").csv(path)


EXPORTED_FEATURES_SQL = "SELECT row_id, amount, attempt_number, card_Master, hour, psp_success_rate, secured_3d FROM (" \
    + STUDY_FEATURES_SQL + ")"
