"""Jobs on single attempts: cleaning, enrichment, audits and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routewise import domain
from routewise.functions.fees import fee_charged
from routewise.functions.numbers import count_where, ratio_or_null
from routewise.functions.time import (days_since, hour_of, is_weekend, minute_floor, month_of,
                                      weekday_of)
from routewise.operators import attempts as A
from routewise.operators.dims import broadcast_if_small
from routewise.plans.common_sql import FIRST_ATTEMPTS
from routewise.session import data_work_dir
from routewise.sources import store, tables


def _first(spark, data_dir):
    return A.first_deliveries(tables.attempts(spark, data_dir))


def _fees(spark, data_dir):
    return broadcast_if_small(tables.fees(spark, data_dir).select("psp", "success_fee", "failure_fee", "priority"))


def validate_attempts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Label every delivered row as clean or quarantined, with the reason.

    Writes one table partitioned by ``status`` (``clean`` rows form the
    attempts table, ``quarantine`` rows keep their reason) and a count per
    reason, then returns (row_id, batch_id, reason) read from the written
    table.
    """
    labelled = A.validation_reasons(tables.attempts(spark, data_dir), tables.fees(spark, data_dir))
    labelled = labelled.withColumn("status", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
    base = out_dir or data_work_dir(spark, data_dir, "validate_attempts")
    path = f"{base}/rows/{store.new_version_name()}"
    labelled.write.mode("errorifexists").partitionBy("status").parquet(path)
    written = spark.read.parquet(path)
    store.write_version(written.groupBy("status", "reason").count(), f"{base}/reason_counts")
    return written.select("row_id", "batch_id", "reason")


VALIDATED_ATTEMPTS_SQL = """WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY batch_id) AS delivery FROM payment_attempts)
SELECT row_id, batch_id,
  CASE WHEN tmsp IS NULL OR country IS NULL OR amount IS NULL THEN 'null_key'
       WHEN success IS NULL THEN 'null_label'
       WHEN psp IS NULL OR psp NOT IN (SELECT psp FROM psp_fees) THEN 'unknown_psp'
       WHEN delivery > 1 THEN 'repeat' END AS reason
FROM o"""


def attempts_with_fees(spark: SparkSession, data_dir: str, rejected_dir: str | None = None) -> DataFrame:
    """Both fees of the handling provider on every attempt with a known provider.

    Attempts with a null or unknown provider go to a rejected-rows table
    (row_id, psp) below ``rejected_dir``.
    """
    a = _first(spark, data_dir).select("row_id", "psp", "success")
    f = _fees(spark, data_dir).select(F.col("psp").alias("_fee_psp"), "success_fee", "failure_fee")
    joined = a.join(f, a["psp"] == f["_fee_psp"], "left")
    rejected = joined.where(F.col("_fee_psp").isNull()).select("row_id", "psp")
    base = rejected_dir or data_work_dir(spark, data_dir, "attempts_with_fees", "rejected")
    store.write_version(rejected, base)
    return (joined.where(F.col("_fee_psp").isNotNull())
            .select("row_id", "psp", "success_fee", "failure_fee", fee_charged().alias("fee_charged")))


ATTEMPTS_WITH_FEES_SQL = "WITH " + FIRST_ATTEMPTS + """
SELECT a.row_id, a.psp, f.success_fee, f.failure_fee,
       CASE WHEN a.success = 1 THEN f.success_fee WHEN a.success = 0 THEN f.failure_fee END AS fee_charged
FROM first_attempts a JOIN psp_fees f ON a.psp = f.psp"""


def attempts_with_provider_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each attempt with its provider's success rate over all attempts."""
    a = _first(spark, data_dir).select("row_id", "psp", "success")
    rates = a.where(F.col("psp").isNotNull()).groupBy("psp").agg(F.avg("success").alias("psp_success_rate"))
    return a.join(broadcast_if_small(rates), "psp", "left").select("row_id", "psp", "psp_success_rate")


ATTEMPTS_WITH_PROVIDER_RATE_SQL = "WITH " + FIRST_ATTEMPTS + """,
r AS (SELECT psp, avg(success) AS rate FROM first_attempts WHERE psp IS NOT NULL GROUP BY psp)
SELECT a.row_id, a.psp, r.rate AS psp_success_rate FROM first_attempts a LEFT JOIN r ON a.psp = r.psp"""


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute, hour, weekday, weekend flag and month of every attempt."""
    a = _first(spark, data_dir)
    return a.select("row_id", minute_floor("tmsp").alias("minute"), hour_of("tmsp").alias("hour"),
                    weekday_of("tmsp").alias("weekday"), is_weekend("tmsp").alias("is_weekend"),
                    month_of("tmsp").alias("month"))


TIME_FEATURES_SQL = "WITH " + FIRST_ATTEMPTS + """
SELECT row_id, date_trunc('minute', tmsp) AS minute, CAST(hour(tmsp) AS INTEGER) AS hour,
       CAST(isodow(tmsp) - 1 AS INTEGER) AS weekday, CAST(isodow(tmsp) >= 6 AS INTEGER) AS is_weekend,
       CAST(date_trunc('month', tmsp) AS DATE) AS month
FROM first_attempts"""


def country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two integer codes per country value: alphabetical and first-seen order.

    The vocabulary is aggregated first, so the ranking windows run over
    one row per distinct value.
    """
    a = _first(spark, data_dir).where(F.col("country").isNotNull())
    vocab = a.groupBy("country").agg(F.min("row_id").alias("first_row_id"), F.count("*").alias("n"))
    return vocab.select(
        "country",
        (F.row_number().over(Window.orderBy("country")) - 1).cast("int").alias("sorted_code"),
        (F.row_number().over(Window.orderBy("first_row_id")) - 1).cast("int").alias("first_seen_code"),
        "first_row_id", "n")


COUNTRY_CODES_SQL = "WITH " + FIRST_ATTEMPTS + """,
v AS (SELECT country, min(row_id) AS first_row_id, count(*) AS n FROM first_attempts
      WHERE country IS NOT NULL GROUP BY country)
SELECT country, CAST(row_number() OVER (ORDER BY country) - 1 AS INTEGER) AS sorted_code,
       CAST(row_number() OVER (ORDER BY first_row_id) - 1 AS INTEGER) AS first_seen_code, first_row_id, n
FROM v"""


def provider_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers in order of first appearance in the attempt file."""
    a = _first(spark, data_dir).where(F.col("psp").isNotNull())
    vocab = a.groupBy("psp").agg(F.min("row_id").alias("first_row_id"), F.count("*").alias("n"))
    return vocab.select("psp", "first_row_id",
                        (F.row_number().over(Window.orderBy("first_row_id")) - 1).cast("int").alias("position"),
                        "n")


PROVIDER_FIRST_SEEN_SQL = "WITH " + FIRST_ATTEMPTS + """,
v AS (SELECT psp, min(row_id) AS first_row_id, count(*) AS n FROM first_attempts WHERE psp IS NOT NULL GROUP BY psp)
SELECT psp, first_row_id, CAST(row_number() OVER (ORDER BY first_row_id) - 1 AS INTEGER) AS position, n FROM v"""


def trainable_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which fee-table providers have at least two rows of each class."""
    from routewise.operators.sampling import class_counts
    a = _first(spark, data_dir).where(F.col("success").isNotNull())
    return class_counts(a, tables.fees(spark, data_dir))


TRAINABLE_PROVIDERS_SQL = "WITH " + FIRST_ATTEMPTS + """,
c AS (SELECT psp, count(*) AS n, count(*) FILTER (WHERE success = 0) AS n_fail,
             count(*) FILTER (WHERE success = 1) AS n_success
      FROM first_attempts WHERE success IS NOT NULL GROUP BY psp)
SELECT f.psp, coalesce(c.n, 0) AS n, coalesce(c.n_fail, 0) AS n_fail, coalesce(c.n_success, 0) AS n_success,
       CAST((coalesce(c.n_fail, 0) > 0)::INT + (coalesce(c.n_success, 0) > 0)::INT AS INTEGER) AS n_classes,
       coalesce(c.n_fail, 0) >= 2 AND coalesce(c.n_success, 0) >= 2 AS trainable
FROM psp_fees f LEFT JOIN c ON c.psp = f.psp"""


def late_arrivals(spark: SparkSession, data_dir: str, origin: str = "2025-01-01") -> DataFrame:
    """Per delivery batch: attempts, late attempts and the largest lateness in days."""
    a = _first(spark, data_dir).where(F.col("tmsp").isNotNull())
    lateness = F.col("batch_id") - days_since(F.to_date("tmsp"), origin)
    late = lateness > 0
    return (a.groupBy("batch_id").agg(
        F.count("*").alias("n"),
        count_where(late).alias("n_late"),
        F.coalesce(F.max(F.when(late, lateness)), F.lit(0)).cast("long").alias("max_lateness_days"))
        .withColumn("late_share", F.col("n_late") / F.col("n")))


LATE_ARRIVALS_SQL = "WITH " + FIRST_ATTEMPTS + """,
l AS (SELECT batch_id, batch_id - (CAST(tmsp AS DATE) - DATE '2025-01-01') AS lateness
      FROM first_attempts WHERE tmsp IS NOT NULL)
SELECT batch_id, count(*) AS n, count(*) FILTER (WHERE lateness > 0) AS n_late,
       CAST(coalesce(max(lateness) FILTER (WHERE lateness > 0), 0) AS BIGINT) AS max_lateness_days,
       count(*) FILTER (WHERE lateness > 0) / count(*) AS late_share
FROM l GROUP BY batch_id"""


def replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: rows delivered, repeats of earlier deliveries and their consistency."""
    return A.replay_summary(tables.attempts(spark, data_dir))


REPLAY_AUDIT_SQL = """WITH o AS (
  SELECT *, row_number() OVER w AS n, lag(batch_id) OVER w AS prev_batch,
         first_value(struct_pack(tmsp, country, amount, success, psp, secured_3d, card)) OVER w AS first_copy
  FROM payment_attempts WINDOW w AS (PARTITION BY row_id ORDER BY batch_id))
SELECT batch_id, count(*) AS n_rows, count(*) FILTER (WHERE n > 1) AS n_repeats,
       count(*) FILTER (WHERE n > 1 AND prev_batch = batch_id) AS n_same_batch,
       count(*) FILTER (WHERE n > 1 AND prev_batch <> batch_id) AS n_from_earlier,
       coalesce(bool_and(struct_pack(tmsp, country, amount, success, psp, secured_3d, card)
                         IS NOT DISTINCT FROM first_copy) FILTER (WHERE n > 1), true) AS consistent
FROM o GROUP BY batch_id"""


def batch_volume(spark: SparkSession, data_dir: str, minimum_new: int = domain.MIN_NEW_ROWS) -> DataFrame:
    """Rows, new row_ids, running total and the volume gate per delivery batch."""
    return A.batch_volume(tables.attempts(spark, data_dir), minimum_new)


BATCH_VOLUME_SQL = """WITH b AS (SELECT batch_id, count(*) AS n_rows FROM payment_attempts GROUP BY batch_id),
f AS (SELECT row_id, min(batch_id) AS batch_id FROM payment_attempts GROUP BY row_id),
n AS (SELECT batch_id, count(*) AS n_new FROM f GROUP BY batch_id),
j AS (SELECT b.batch_id, b.n_rows, coalesce(n.n_new, 0) AS n_new FROM b LEFT JOIN n USING (batch_id))
SELECT batch_id, n_rows, n_new, CAST(sum(n_new) OVER (ORDER BY batch_id) AS BIGINT) AS n_total, n_new >= 100 AS enough
FROM j"""


def country_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw country, provider and card values with counts and a normalized form."""
    a = _first(spark, data_dir)
    canon = {"country": domain.COUNTRIES, "psp": domain.PROVIDERS, "card": domain.CARDS}
    parts = []
    for field, names in canon.items():
        parts.append(a.groupBy(F.col(field).alias("value")).agg(F.count("*").alias("n"))
                     .select(F.lit(field).alias("field"), "value", "n",
                             F.lower(F.regexp_replace("value", r"(?U)^\s+|\s+$", "")).alias("normalized"),
                             F.coalesce(F.col("value").isin(*names), F.lit(False)).alias("canonical")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


COUNTRY_VALUE_AUDIT_SQL = "WITH " + FIRST_ATTEMPTS + """,
v AS (SELECT 'country' AS field, country AS value, count(*) AS n FROM first_attempts GROUP BY country
      UNION ALL SELECT 'psp', psp, count(*) FROM first_attempts GROUP BY psp
      UNION ALL SELECT 'card', card, count(*) FROM first_attempts GROUP BY card)
SELECT field, value, n, lower(regexp_replace(value, '^\\s+|\\s+$', '', 'g')) AS normalized,
       coalesce(CASE field WHEN 'country' THEN value IN ('Austria', 'Germany', 'Switzerland')
                           WHEN 'psp' THEN value IN ('Simplecard', 'UK_Card', 'Moneycard', 'Goldcard')
                           ELSE value IN ('Visa', 'Master', 'Diners') END, false) AS canonical
FROM v"""


def provider_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly attempts, traffic share, success rate and fees per handling provider."""
    a = A.drop_nulls(_first(spark, data_dir), "tmsp", "success", "psp")
    f = _fees(spark, data_dir).select(F.col("psp").alias("_fee_psp"), "success_fee", "failure_fee")
    a = a.join(f, a["psp"] == f["_fee_psp"], "left")
    g = a.groupBy(month_of("tmsp").alias("month"), "psp").agg(
        F.count("*").alias("attempts"), F.avg("success").alias("success_rate"),
        F.sum(fee_charged()).alias("fees"))
    # The share window runs over the aggregated (month, psp) rows only.
    return g.select("month", "psp", "attempts",
                    (F.col("attempts") / F.sum("attempts").over(Window.partitionBy("month"))).alias("share"),
                    "success_rate", "fees")


PROVIDER_MONTHLY_SHARE_SQL = "WITH " + FIRST_ATTEMPTS + """,
g AS (SELECT CAST(date_trunc('month', a.tmsp) AS DATE) AS month, a.psp, count(*) AS attempts,
             avg(a.success) AS success_rate,
             sum(CASE WHEN a.success = 1 THEN f.success_fee ELSE f.failure_fee END) AS fees
      FROM first_attempts a LEFT JOIN psp_fees f ON a.psp = f.psp
      WHERE a.tmsp IS NOT NULL AND a.success IS NOT NULL AND a.psp IS NOT NULL GROUP BY 1, 2)
SELECT month, psp, attempts, attempts / sum(attempts) OVER (PARTITION BY month) AS share, success_rate, fees FROM g"""


def hourly_success_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success rate per provider, weekday and hour, with lift over the provider's rate."""
    a = A.drop_nulls(_first(spark, data_dir), "tmsp", "success", "psp")
    g = a.groupBy("psp", weekday_of("tmsp").alias("weekday"), hour_of("tmsp").alias("hour")).agg(
        F.count("*").alias("attempts"), F.sum("success").cast("long").alias("successes"))
    w = Window.partitionBy("psp")
    overall = F.sum("successes").over(w) / F.sum("attempts").over(w)
    return g.select("psp", "weekday", "hour", "attempts", "successes",
                    (F.col("successes") / F.col("attempts")).alias("success_rate"),
                    ratio_or_null(F.col("successes") / F.col("attempts"), overall).alias("lift"))


HOURLY_SUCCESS_PROFILE_SQL = "WITH " + FIRST_ATTEMPTS + """,
g AS (SELECT psp, CAST(isodow(tmsp) - 1 AS INTEGER) AS weekday, CAST(hour(tmsp) AS INTEGER) AS hour,
             count(*) AS attempts, CAST(sum(success) AS BIGINT) AS successes
      FROM first_attempts WHERE tmsp IS NOT NULL AND success IS NOT NULL AND psp IS NOT NULL GROUP BY 1, 2, 3)
SELECT psp, weekday, hour, attempts, successes, successes / attempts AS success_rate,
       CASE WHEN sum(successes) OVER (PARTITION BY psp) = 0 THEN NULL
            ELSE (successes / attempts) / (sum(successes) OVER (PARTITION BY psp) / sum(attempts) OVER (PARTITION BY psp)) END AS lift
FROM g"""


def cost_per_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fees paid per successful attempt by provider, country and 3-D Secure use."""
    a = _first(spark, data_dir).where(F.col("success").isNotNull())
    a = a.join(_fees(spark, data_dir).drop("priority"), "psp")
    return (a.groupBy("psp", "country", "secured_3d").agg(
        F.count("*").alias("attempts"), F.sum("success").cast("long").alias("successes"),
        F.sum(fee_charged()).alias("fees"))
        .withColumn("cost_per_success", ratio_or_null("fees", "successes")))


COST_PER_SUCCESS_SQL = "WITH " + FIRST_ATTEMPTS + """
SELECT a.psp, a.country, a.secured_3d, count(*) AS attempts, CAST(sum(a.success) AS BIGINT) AS successes,
       sum(CASE WHEN a.success = 1 THEN f.success_fee ELSE f.failure_fee END) AS fees,
       CASE WHEN sum(a.success) = 0 THEN NULL
            ELSE sum(CASE WHEN a.success = 1 THEN f.success_fee ELSE f.failure_fee END) / sum(a.success) END AS cost_per_success
FROM first_attempts a JOIN psp_fees f ON a.psp = f.psp WHERE a.success IS NOT NULL
GROUP BY a.psp, a.country, a.secured_3d"""


def secure_3d_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success rate with and without 3-D Secure per provider and country."""
    a = A.drop_nulls(_first(spark, data_dir), "success", "psp", "country", "secured_3d")
    s3 = F.col("secured_3d") == 1
    plain = F.col("secured_3d") == 0
    g = a.groupBy("psp", "country").agg(
        count_where(s3).alias("attempts_3d"), F.avg(F.when(s3, F.col("success"))).alias("rate_3d"),
        count_where(plain).alias("attempts_plain"), F.avg(F.when(plain, F.col("success"))).alias("rate_plain"))
    return g.withColumn("lift", F.col("rate_3d") - F.col("rate_plain"))


SECURE_3D_EFFECT_SQL = "WITH " + FIRST_ATTEMPTS + """
SELECT psp, country, count(*) FILTER (WHERE secured_3d = 1) AS attempts_3d,
       avg(success) FILTER (WHERE secured_3d = 1) AS rate_3d,
       count(*) FILTER (WHERE secured_3d = 0) AS attempts_plain,
       avg(success) FILTER (WHERE secured_3d = 0) AS rate_plain,
       avg(success) FILTER (WHERE secured_3d = 1) - avg(success) FILTER (WHERE secured_3d = 0) AS lift
FROM first_attempts WHERE success IS NOT NULL AND psp IS NOT NULL AND country IS NOT NULL AND secured_3d IS NOT NULL
GROUP BY psp, country"""


def monthly_rate_drift(spark: SparkSession, data_dir: str,
                       threshold: float = domain.DRIFT_THRESHOLD) -> DataFrame:
    """Month-over-month success rate per provider, flagging moves above the threshold.

    The previous calendar month is found by an equi-join on the aggregated
    (psp, month) table, so a month without attempts is not skipped over.
    """
    a = A.drop_nulls(_first(spark, data_dir), "tmsp", "success", "psp")
    g = a.groupBy("psp", month_of("tmsp").alias("month")).agg(
        F.count("*").alias("attempts"), F.avg("success").alias("rate"))
    prev = g.select(F.col("psp").alias("_psp"), F.add_months("month", 1).alias("_month"),
                    F.col("rate").alias("previous_rate"))
    out = g.join(prev, (g["psp"] == prev["_psp"]) & (g["month"] == prev["_month"]), "left")
    change = F.col("rate") - F.col("previous_rate")
    return out.select("psp", "month", "attempts", "rate", "previous_rate", change.alias("change"),
                      F.coalesce(F.abs(change) > F.lit(threshold), F.lit(False)).alias("flagged"))


MONTHLY_RATE_DRIFT_SQL = "WITH " + FIRST_ATTEMPTS + """,
g AS (SELECT psp, CAST(date_trunc('month', tmsp) AS DATE) AS month, count(*) AS attempts, avg(success) AS rate
      FROM first_attempts WHERE tmsp IS NOT NULL AND success IS NOT NULL AND psp IS NOT NULL GROUP BY 1, 2)
SELECT g.psp, g.month, g.attempts, g.rate, p.rate AS previous_rate, g.rate - p.rate AS change,
       coalesce(abs(g.rate - p.rate) > CAST(0.05 AS DOUBLE), false) AS flagged
FROM g LEFT JOIN g p ON p.psp = g.psp AND p.month + INTERVAL 1 MONTH = g.month"""


def approx_amount_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th amount percentiles per provider and country.

    ``percentile_approx`` keeps a mergeable quantile sketch per group
    (relative rank error 1 / accuracy), so a hot group costs no more than
    its sketch.
    """
    a = A.drop_nulls(_first(spark, data_dir), "amount", "psp", "country")
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (a.groupBy("psp", "country").agg(F.count("*").alias("n"), q.alias("_q"))
            .select("psp", "country", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def amount_band_rates(spark: SparkSession, data_dir: str, bands: int = 5, accuracy: int = 10_000) -> DataFrame:
    """Attempts, success rate and fees per provider and amount band, to set
    amount bands for routing rules.

    Band edges are the approximate 1/bands, 2/bands, ... quantiles of the
    amount over all first-delivered attempts with a label and a provider,
    taken from one mergeable sketch (a handful of numbers reach the
    driver).  Band i holds amounts from edge i (inclusive) up to edge i + 1
    (exclusive); band 0 has no lower edge and the last band no upper edge.
    Equal edges (a hot price point) merge, so a band never is empty by
    construction.
    """
    a = A.drop_nulls(_first(spark, data_dir), "amount", "success", "psp")
    a = a.withColumn("_amount", F.col("amount").cast("double"))
    qs = [i / bands for i in range(1, bands)]
    cuts = a.agg(F.percentile_approx("_amount", qs, accuracy)).first()[0] if qs else []
    cuts = sorted(set(float(c) for c in (cuts or [])))
    band = F.lit(0)
    for c in cuts:
        band = band + F.when(F.col("_amount") >= F.lit(c), 1).otherwise(0)
    edges = F.array(*[F.lit(c) for c in cuts]) if cuts else F.array().cast("array<double>")
    f = broadcast_if_small(tables.fees(spark, data_dir).select("psp", "success_fee", "failure_fee"))
    x = a.join(f, "psp", "left").withColumn("band", band.cast("int"))
    g = x.groupBy("psp", "band").agg(
        F.count("*").alias("attempts"), F.avg("success").alias("success_rate"),
        F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount"),
        F.sum(fee_charged()).alias("fees"))
    return g.select("psp", "band",
                    F.when(F.col("band") > 0, F.get(edges, F.col("band") - 1)).alias("band_low"),
                    F.get(edges, F.col("band")).alias("band_high"),
                    "attempts", "success_rate", "min_amount", "max_amount", "fees")
