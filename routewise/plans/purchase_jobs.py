"""Jobs on purchases: retries merged on (minute, country, amount)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routewise.functions.numbers import count_where
from routewise.functions.time import day_of, group_key
from routewise.operators import purchases as P
from routewise.operators.attempts import drop_nulls, first_deliveries
from routewise.plans.common_sql import FIRST_ATTEMPTS, GROUP_KEY, KEYED_ATTEMPTS, PURCHASES
from routewise.sources import tables


def collapse_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per purchase, credited to its first provider."""
    return P.collapse_attempts(tables.attempts(spark, data_dir))


COLLAPSED_PURCHASES_SQL = "WITH " + PURCHASES + """
SELECT minute, country, amount, first_row_id, attempt_count, success, psp, secured_3d, card FROM purchases"""


def first_provider_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, successes, attempts and fees per first provider."""
    return P.first_provider_summary(tables.attempts(spark, data_dir), tables.fees(spark, data_dir))


FIRST_PROVIDER_SUMMARY_SQL = "WITH " + KEYED_ATTEMPTS + """,
fee_rows AS (
  SELECT k.*, CASE WHEN k.success = 1 THEN f.success_fee ELSE f.failure_fee END AS fee,
         f.psp IS NULL AS unknown
  FROM keyed k LEFT JOIN psp_fees f ON k.psp = f.psp),
p AS (
  SELECT minute, country, amount, count(*) AS attempt_count, max(success) AS success,
         arg_min(psp, row_id) FILTER (WHERE psp IS NOT NULL) AS psp,
         sum(coalesce(fee, 0.0)) AS fees, count(*) FILTER (WHERE unknown) AS unknown_fee_attempts
  FROM fee_rows GROUP BY minute, country, amount)
SELECT psp, count(*) AS purchases, count(*) FILTER (WHERE success = 1) AS successful_purchases,
       CAST(sum(attempt_count) AS BIGINT) AS attempts, CAST(sum(fees) AS DOUBLE) AS fees,
       CAST(sum(unknown_fee_attempts) AS BIGINT) AS unknown_fee_attempts
FROM p GROUP BY psp"""


def attempt_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of each attempt's purchase-key group, on every attempt."""
    return P.attempt_counts(tables.attempts(spark, data_dir))


ATTEMPT_COUNTS_SQL = "WITH " + FIRST_ATTEMPTS + """,
k AS (SELECT row_id, date_trunc('minute', tmsp) AS minute, country, amount FROM first_attempts
      WHERE tmsp IS NOT NULL AND country IS NOT NULL AND amount IS NOT NULL)
SELECT row_id, minute, """ + GROUP_KEY + """ AS group_key,
       count(*) OVER (PARTITION BY minute, country, amount) AS attempt_count
FROM k"""


def attempt_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running number among attempts with the exact same time, country and amount."""
    return P.attempt_numbers(tables.attempts(spark, data_dir))


ATTEMPT_NUMBERS_SQL = "WITH " + FIRST_ATTEMPTS + """
SELECT row_id, row_number() OVER (PARTITION BY tmsp, country, amount ORDER BY row_id) AS attempt_number
FROM first_attempts WHERE tmsp IS NOT NULL AND country IS NOT NULL AND amount IS NOT NULL"""


def provider_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success rate per provider over attempts and over first-credited purchases."""
    raw = tables.attempts(spark, data_dir)
    a = drop_nulls(first_deliveries(raw), "psp", "success")
    by_attempt = a.groupBy("psp").agg(F.count("*").alias("attempts"),
                                      F.avg("success").alias("attempt_rate"))
    purchases = P.collapse_attempts(raw).where(F.col("psp").isNotNull())
    by_purchase = purchases.groupBy("psp").agg(F.count("*").alias("purchases"),
                                               F.avg("success").alias("purchase_rate"))
    return (by_attempt.join(by_purchase, "psp", "left")
            .select("psp", "attempts", "attempt_rate",
                    F.coalesce("purchases", F.lit(0)).alias("purchases"), "purchase_rate"))


PROVIDER_SUCCESS_RATES_SQL = "WITH " + PURCHASES + """,
att AS (SELECT psp, count(*) AS attempts, avg(success) AS attempt_rate FROM first_attempts
        WHERE psp IS NOT NULL AND success IS NOT NULL GROUP BY psp),
pur AS (SELECT psp, count(*) AS purchases, avg(success) AS purchase_rate FROM purchases
        WHERE psp IS NOT NULL GROUP BY psp)
SELECT att.psp, att.attempts, att.attempt_rate, coalesce(pur.purchases, 0) AS purchases, pur.purchase_rate
FROM att LEFT JOIN pur USING (psp)"""


def purchase_preview(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """The first ``n`` purchases in group-key text order (a top-k, not a sort)."""
    p = P.collapse_attempts(tables.attempts(spark, data_dir))
    p = p.withColumn("group_key", group_key("minute", "country", "amount"))
    top = p.orderBy("group_key").limit(n)
    return top.select(F.row_number().over(Window.orderBy("group_key")).cast("int").alias("rank"),
                      "group_key", "minute", "country", "attempt_count")


PURCHASE_PREVIEW_SQL = "WITH " + PURCHASES + """
SELECT CAST(row_number() OVER (ORDER BY gk) AS INTEGER) AS rank, gk AS group_key, minute, country, attempt_count
FROM (SELECT *, """ + GROUP_KEY + """ AS gk FROM purchases ORDER BY gk LIMIT 6)"""


def row_at_position(spark: SparkSession, data_dir: str, grain: str = "purchase",
                    position: int | None = None) -> DataFrame:
    """The payment at a 0-based position: purchases in group-key order, attempts in row_id order."""
    raw = tables.attempts(spark, data_dir)
    if grain == "purchase":
        pos = 19 if position is None else position
        p = P.collapse_attempts(raw).withColumn("_order", group_key("minute", "country", "amount"))
        rows = p.select(F.col("first_row_id").alias("row_id"), "_order")
    elif grain == "attempt":
        pos = 80 if position is None else position
        rows = first_deliveries(raw).select("row_id", F.col("row_id").alias("_order"))
    else:
        raise ValueError("grain must be 'attempt' or 'purchase'")
    from routewise.operators.dims import row_at
    return row_at(rows, "_order", pos).select("row_id", F.lit(pos).cast("int").alias("position"))


ROW_AT_POSITION_SQL = "WITH " + PURCHASES + """
SELECT first_row_id AS row_id, CAST(19 AS INTEGER) AS position FROM purchases
ORDER BY """ + GROUP_KEY + """ LIMIT 1 OFFSET 19"""


def retry_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescue of failed first attempts by later retries, per first provider."""
    return P.retry_recovery(tables.attempts(spark, data_dir))


RETRY_RECOVERY_SQL = "WITH " + KEYED_ATTEMPTS + """,
p AS (
  SELECT arg_min(success, row_id) AS first_success, arg_min_null(psp, row_id) AS first_psp,
         arg_min(psp, row_id) FILTER (WHERE success = 1) AS rescue_psp, count(*) AS attempt_count
  FROM keyed GROUP BY minute, country, amount),
f AS (SELECT * FROM p WHERE first_success = 0),
g AS (SELECT first_psp, rescue_psp, count(*) AS purchases, avg(attempt_count) AS mean_attempts
      FROM f GROUP BY first_psp, rescue_psp)
SELECT first_psp, rescue_psp, purchases,
       purchases / sum(purchases) OVER (PARTITION BY first_psp) AS share, mean_attempts FROM g"""


def hot_amounts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` amounts with the most purchases (a top-k report)."""
    p = P.collapse_attempts(tables.attempts(spark, data_dir))
    by_amount = p.groupBy("amount").agg(F.count("*").alias("purchases"),
                                        F.sum("attempt_count").alias("attempts"),
                                        F.avg("success").alias("success_rate"))
    total = p.agg(F.count("*")).scalar()
    top = by_amount.orderBy(F.desc("purchases"), "amount").limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("purchases"), "amount")).cast("int").alias("rank"),
                      "amount", "purchases", "attempts", "success_rate",
                      (F.col("purchases") / total).alias("share"))


HOT_AMOUNTS_SQL = "WITH " + PURCHASES + """,
g AS (SELECT amount, count(*) AS purchases, CAST(sum(attempt_count) AS BIGINT) AS attempts,
             avg(success) AS success_rate FROM purchases GROUP BY amount),
t AS (SELECT count(*) AS total FROM purchases)
SELECT CAST(row_number() OVER (ORDER BY purchases DESC, amount) AS INTEGER) AS rank, amount, purchases, attempts,
       success_rate, purchases / total AS share
FROM g, t ORDER BY purchases DESC, amount LIMIT 10"""


def cross_minute_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: purchases, retries split by the minute boundary, and
    purchases that merged unrelated payments.

    Split pairs are found with an equi-join on (country, amount, minute + 1)
    rather than a window, so no group is larger than one key.
    """
    a = P.purchase_attempts(tables.attempts(spark, data_dir))
    p = a.groupBy(*P.KEY).agg(F.min("tmsp").alias("t_first"), F.max("tmsp").alias("t_last"),
                              F.sum("success").alias("successes"))
    merged = (F.timestamp_diff("MICROSECOND", "t_first", "t_last") > F.lit(45_000_000)) | (F.col("successes") >= 2)
    later = p.select(F.col("country").alias("_c"), F.col("amount").alias("_a"),
                     F.col("minute").alias("_m"), F.col("t_first").alias("_t_first"))
    pairs = (p.join(later, (p["country"] == later["_c"]) & (p["amount"] == later["_a"])
                    & (later["_m"] == p["minute"] + F.expr("INTERVAL 1 MINUTE")))
             .where(F.col("_t_first") <= F.col("t_last") + F.expr("INTERVAL 60 SECONDS"))
             .groupBy("country").agg(F.count("*").alias("split_pairs")))
    per_country = p.groupBy("country").agg(F.count("*").alias("purchases"),
                                           count_where(merged).alias("merged_purchases"))
    return (per_country.join(pairs, "country", "left")
            .select("country", "purchases", F.coalesce("split_pairs", F.lit(0)).alias("split_pairs"),
                    "merged_purchases"))


CROSS_MINUTE_RETRIES_SQL = "WITH " + KEYED_ATTEMPTS + """,
p AS (SELECT minute, country, amount, min(tmsp) AS t_first, max(tmsp) AS t_last, sum(success) AS successes
      FROM keyed GROUP BY minute, country, amount),
pairs AS (SELECT a.country, count(*) AS split_pairs FROM p a JOIN p b
          ON a.country = b.country AND a.amount = b.amount AND b.minute = a.minute + INTERVAL 1 MINUTE
          WHERE b.t_first <= a.t_last + INTERVAL 60 SECOND GROUP BY a.country),
pc AS (SELECT country, count(*) AS purchases,
              count(*) FILTER (WHERE epoch_us(t_last) - epoch_us(t_first) > 45000000 OR successes >= 2) AS merged_purchases
       FROM p GROUP BY country)
SELECT pc.country, pc.purchases, coalesce(pairs.split_pairs, 0) AS split_pairs, pc.merged_purchases
FROM pc LEFT JOIN pairs USING (country)"""


def approx_daily_purchases(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per day: exact attempts and HyperLogLog++ estimates of distinct
    purchase keys and distinct amounts (one pass, mergeable sketches)."""
    a = drop_nulls(first_deliveries(tables.attempts(spark, data_dir)), "tmsp", "country", "amount")
    from routewise.functions.time import minute_floor
    return (a.groupBy(day_of("tmsp").alias("day"))
            .agg(F.count("*").alias("attempts"),
                 F.approx_count_distinct(F.struct(minute_floor("tmsp"), "country", "amount"), rsd).alias("purchases_est"),
                 F.approx_count_distinct("amount", rsd).alias("amounts_est")))
