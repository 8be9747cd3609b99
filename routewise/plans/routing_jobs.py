"""Routing jobs: send each payment to the cheapest provider whose success
chance is within the tolerance of the best, and report the effect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise import domain
from routewise.functions import routing as R
from routewise.functions.fees import expected_fee, fee_charged
from routewise.functions.numbers import percent, ratio_or_null
from routewise.functions.time import month_label, month_of
from routewise.operators import routing as RO
from routewise.operators.attempts import drop_nulls, first_deliveries
from routewise.operators.dims import broadcast_if_small, collect_small
from routewise.plans.common_sql import FIRST_ATTEMPTS, ROUTED
from routewise.session import data_work_dir
from routewise.sources import store, tables


def route_scored_attempts(spark: SparkSession, data_dir: str,
                          tolerance: float = domain.TOLERANCE) -> DataFrame:
    """Routing decision for every payment that has stored scores."""
    routed = RO.route_scores(tables.scores(spark, data_dir), tables.fees(spark, data_dir), tolerance)
    return routed.select("row_id", "n_candidates", "best_p", "chosen_psp", "chosen_p")


ROUTED_PAYMENTS_SQL = "WITH " + ROUTED + """
SELECT row_id, n_candidates, best_p, chosen_psp, chosen_p FROM routed_p"""


def _routed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed payments joined to their first-delivered attempt with a label
    and a known provider, with observed and expected outcome and fee.

    Both sides are keyed by row_id (an aggregation and a window on it), so
    the join reuses their partitioning.
    """
    fees = tables.fees(spark, data_dir)
    routed = RO.route_scores(tables.scores(spark, data_dir), fees)
    a = first_deliveries(tables.attempts(spark, data_dir)).where(F.col("success").isNotNull())
    f = broadcast_if_small(fees.select("psp", "success_fee", "failure_fee"))
    a = a.join(f, "psp")  # handling provider must have a fee row
    x = routed.join(a.select("row_id", "psp", "success", "tmsp", "success_fee", "failure_fee"), "row_id")
    chosen_fees = f.select(F.col("psp").alias("chosen_psp"), F.col("success_fee").alias("_c_sf"),
                           F.col("failure_fee").alias("_c_ff"))
    x = x.join(chosen_fees, "chosen_psp", "left")
    p_chosen = F.coalesce(F.col("chosen_p"), F.lit(0.0))
    own_p = F.get(F.transform(F.filter("candidates", lambda c: c["psp"] == F.col("psp")), lambda c: c["p"]), 0)
    return x.select("row_id", "psp", "success", "tmsp", "chosen_psp", "chosen_p", "candidates",
                    p_chosen.alias("p_chosen"), own_p.alias("own_p"),
                    fee_charged().alias("observed_fee"),
                    expected_fee(p_chosen, "_c_sf", "_c_ff").alias("expected_fee"))


_PAYMENTS_SQL = ROUTED + """,
""" + FIRST_ATTEMPTS + """,
pay AS (
  SELECT r.row_id, a.psp, a.success, a.tmsp, r.chosen_psp, r.chosen_p, coalesce(r.chosen_p, 0.0) AS p_chosen,
         CASE WHEN a.success = 1 THEN f.success_fee ELSE f.failure_fee END AS observed_fee,
         coalesce(r.chosen_p, 0.0) * cf.success_fee + (1 - coalesce(r.chosen_p, 0.0)) * cf.failure_fee AS expected_fee
  FROM routed_p r JOIN first_attempts a ON a.row_id = r.row_id JOIN psp_fees f ON f.psp = a.psp
  LEFT JOIN psp_fees cf ON cf.psp = r.chosen_psp
  WHERE a.success IS NOT NULL)"""


def routing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chosen provider: payments, moved payments, observed against
    expected success rate and fee."""
    x = _routed_payments(spark, data_dir)
    return x.groupBy("chosen_psp").agg(
        F.count("*").alias("payments"),
        F.count_if(F.col("chosen_psp") != F.col("psp")).alias("moved"),
        F.avg("success").alias("observed_rate"), F.avg("p_chosen").alias("expected_rate"),
        F.avg("observed_fee").alias("observed_fee"), F.avg("expected_fee").alias("expected_fee"))


ROUTING_SUMMARY_SQL = "WITH " + _PAYMENTS_SQL + """
SELECT chosen_psp, count(*) AS payments, count(*) FILTER (WHERE chosen_psp <> psp) AS moved,
       avg(success) AS observed_rate, avg(p_chosen) AS expected_rate, avg(observed_fee) AS observed_fee,
       avg(expected_fee) AS expected_fee
FROM pay GROUP BY chosen_psp"""


def monthly_impact_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    x = _routed_payments(spark, data_dir).where(F.col("tmsp").isNotNull())
    g = x.groupBy(month_of("tmsp").alias("month")).agg(
        F.count("*").alias("payments"), F.avg("success").alias("rate_before"),
        F.avg("p_chosen").alias("rate_after"), F.avg("observed_fee").alias("cost_before"),
        F.avg("expected_fee").alias("cost_after"))
    return g.select("month", month_label("month").alias("label"), "payments", "rate_before", "rate_after",
                    "cost_before", "cost_after")


def monthly_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly success rate and mean fee, observed before routing and
    estimated after routing."""
    return monthly_impact_frame(spark, data_dir)


MONTHLY_IMPACT_SQL = "WITH " + _PAYMENTS_SQL + """
SELECT CAST(date_trunc('month', tmsp) AS DATE) AS month, strftime(date_trunc('month', tmsp), '%b %Y') AS label,
       count(*) AS payments, avg(success) AS rate_before, avg(p_chosen) AS rate_after,
       avg(observed_fee) AS cost_before, avg(expected_fee) AS cost_after
FROM pay WHERE tmsp IS NOT NULL GROUP BY 1, 2"""


def monthly_report_range(spark: SparkSession, data_dir: str, start: str = "2025-03-01", end: str = "2025-08-01",
                         out_dir: str | None = None) -> DataFrame:
    """The monthly impact report for a month range, in percent, exported.

    Writes the report as CSV (with header) and as Parquet, each as a new
    version below a folder named for its format; the newest is current.
    """
    m = monthly_impact_frame(spark, data_dir)
    m = m.where(F.col("month").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    report = m.select("month", "label",
                      percent("rate_before").alias("rate_before_pct"), percent("rate_after").alias("rate_after_pct"),
                      F.bround("cost_before", 2).alias("cost_before"), F.bround("cost_after", 2).alias("cost_after"),
                      F.bround(F.col("cost_before") - F.col("cost_after"), 2).alias("saving"))
    base = out_dir or data_work_dir(spark, data_dir, "monthly_report")
    report = report.coalesce(1).cache()  # a handful of monthly rows
    path = store.write_version(report, f"{base}/parquet")
    store.write_version(report, f"{base}/csv", "csv", header="true")
    report.unpersist()
    return spark.read.parquet(path)


MONTHLY_REPORT_RANGE_SQL = "WITH " + _PAYMENTS_SQL + """,
m AS (SELECT CAST(date_trunc('month', tmsp) AS DATE) AS month, strftime(date_trunc('month', tmsp), '%b %Y') AS label,
             avg(success) AS rb, avg(p_chosen) AS ra, avg(observed_fee) AS cb, avg(expected_fee) AS ca
      FROM pay WHERE tmsp IS NOT NULL GROUP BY 1, 2)
SELECT month, label, round_even(rb * 100, 2) AS rate_before_pct, round_even(ra * 100, 2) AS rate_after_pct,
       round_even(cb, 2) AS cost_before, round_even(ca, 2) AS cost_after, round_even(cb - ca, 2) AS saving
FROM m WHERE month BETWEEN DATE '2025-03-01' AND DATE '2025-08-01'"""


def dashboard_report(spark: SparkSession, data_dir: str, seconds_each: int = 30, out_dir: str | None = None) -> DataFrame:
    """The monthly impact report without gaps, with the working time saved.

    A month without payments between the first and the last one has 0
    payments and no rates.  The report is exported as one CSV file with a
    header, months in order; the newest version is current.
    """
    impact = monthly_impact_frame(spark, data_dir).cache()
    months = impact.agg(F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month")).alias("months"))
    x = months.select(F.explode("months").alias("month")).join(impact.drop("label"), "month", "left")
    payments = F.coalesce(F.col("payments"), F.lit(0)).cast("long")
    report = x.select("month", month_label("month").alias("label"), payments.alias("payments"), "rate_before",
                      "rate_after", "cost_before", "cost_after",
                      (payments * seconds_each / 3600.0).alias("hours_saved"))
    report = report.coalesce(1).sortWithinPartitions("month")  # one row per month
    base = out_dir or data_work_dir(spark, data_dir, "dashboard_report")
    path = store.write_version(report, f"{base}/parquet")
    stored = spark.read.parquet(path).orderBy("month")
    store.write_version(stored.coalesce(1), f"{base}/csv", "csv", header="true")
    impact.unpersist()
    return stored


DASHBOARD_REPORT_SQL = "WITH " + _PAYMENTS_SQL + """,
m AS (SELECT CAST(date_trunc('month', tmsp) AS DATE) AS month, count(*) AS payments, avg(success) AS rate_before,
             avg(p_chosen) AS rate_after, avg(observed_fee) AS cost_before, avg(expected_fee) AS cost_after
      FROM pay WHERE tmsp IS NOT NULL GROUP BY 1),
spine AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m)
SELECT month, strftime(month, '%b %Y') AS label, coalesce(payments, 0) AS payments, rate_before, rate_after,
       cost_before, cost_after, coalesce(payments, 0) * 30 / 3600.0 AS hours_saved
FROM spine LEFT JOIN m USING (month)"""


def time_saved(spark: SparkSession, data_dir: str, seconds_each: int = 30) -> DataFrame:
    """Manual routing effort avoided per month: seconds_each per routed payment."""
    ids = tables.scores(spark, data_dir).select("row_id").distinct()
    a = first_deliveries(tables.attempts(spark, data_dir)).where(F.col("tmsp").isNotNull()).select("row_id", "tmsp")
    x = ids.join(a, "row_id")
    g = x.groupBy(month_of("tmsp").alias("month")).agg(F.count("*").alias("payments"))
    return g.select("month", "payments", (F.col("payments") * seconds_each / 60.0).alias("minutes"),
                    (F.col("payments") * seconds_each / 3600.0).alias("hours"))


TIME_SAVED_SQL = "WITH " + FIRST_ATTEMPTS + """,
x AS (SELECT a.tmsp FROM (SELECT DISTINCT row_id FROM provider_scores) s JOIN first_attempts a USING (row_id)
      WHERE a.tmsp IS NOT NULL)
SELECT CAST(date_trunc('month', tmsp) AS DATE) AS month, count(*) AS payments, count(*) * 30 / 60.0 AS minutes,
       count(*) * 30 / 3600.0 AS hours FROM x GROUP BY 1"""


def routing_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest: observed success where the handling provider matched the
    recommendation against where it did not."""
    x = _routed_payments(spark, data_dir)
    return x.groupBy("psp", "chosen_psp").agg(
        F.count("*").alias("payments"), F.avg("success").alias("success_rate"),
        F.avg("own_p").alias("mean_own_p")).withColumn("agree", F.col("psp") == F.col("chosen_psp"))


ROUTING_AGREEMENT_SQL = "WITH " + _PAYMENTS_SQL + """
SELECT pay.psp, chosen_psp, count(*) AS payments, avg(success) AS success_rate, avg(s.p) AS mean_own_p,
       pay.psp = chosen_psp AS agree
FROM pay LEFT JOIN provider_scores s ON s.row_id = pay.row_id AND s.psp = pay.psp
GROUP BY pay.psp, chosen_psp"""


def _models_and_fees(spark, data_dir):
    models = RO.load_linear_models(tables.weights(spark, data_dir))
    fee_rows = collect_small(tables.fees(spark, data_dir).select("psp", "priority"), what="psp_fees")
    return models, fee_rows


def score_all_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every attempt scored under every provider's linear success model.

    The models are a few dozen weights, so they become column expressions:
    scoring is a projection with no shuffle beyond the attempt dedup.
    """
    models = RO.load_linear_models(tables.weights(spark, data_dir))
    a = drop_nulls(first_deliveries(tables.attempts(spark, data_dir)), "tmsp", "amount")
    return a.select("row_id", RO.score_array(models, RO.attempt_inputs()).alias("candidates"))


_WEIGHTED = """fv AS (
  SELECT x.*, w.psp AS model, w.weight * CASE
      WHEN w.feature = 'intercept' THEN 1.0
      WHEN w.feature = 'amount' THEN CAST(x.amount AS DOUBLE)
      WHEN w.feature = 'hour' THEN x.hour
      WHEN w.feature = 'secured_3d' THEN x.s3d
      WHEN w.feature = 'is_weekend' THEN x.wk
      WHEN w.feature LIKE 'country\\_%' ESCAPE '\\' THEN CAST(coalesce(x.country = substr(w.feature, 9), false) AS INTEGER)
      WHEN w.feature LIKE 'card\\_%' ESCAPE '\\' THEN CAST(coalesce(x.card = substr(w.feature, 6), false) AS INTEGER)
    END AS term
  FROM x, score_weights w),
probs AS (SELECT {key}, model AS psp, 1 / (1 + exp(-sum(term))) AS p FROM fv GROUP BY {key}, model)"""

SCORED_ALL_PROVIDERS_SQL = "WITH " + FIRST_ATTEMPTS + """,
x AS (SELECT row_id, amount, hour(tmsp) AS hour, coalesce(secured_3d, 0) AS s3d, CAST(isodow(tmsp) >= 6 AS INTEGER) AS wk,
             country, card FROM first_attempts WHERE tmsp IS NOT NULL AND amount IS NOT NULL),
""" + _WEIGHTED.format(key="row_id") + """
SELECT row_id, list(struct_pack(psp := psp, p := p) ORDER BY psp) AS candidates FROM probs GROUP BY row_id"""


def recommendation_rows(requests: DataFrame, models: dict, fee_rows: list,
                        tolerance: float = domain.TOLERANCE) -> DataFrame:
    """Requests with their provider scores (array ordered by name), candidates
    and the routing decision."""
    scores = RO.score_array(models, RO.request_inputs())
    x = requests.withColumn("scores", scores)
    x = x.withColumn("candidates", RO.with_priorities(F.col("scores"), fee_rows))
    chosen_psp, chosen_p = R.route(F.col("candidates"), tolerance)
    return x.withColumn("chosen_psp", chosen_psp).withColumn("chosen_p", chosen_p) \
        .withColumn("best_p", R.best_p(F.col("candidates")))


def recommend_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each provider's success chance in percent and the recommended provider, per request."""
    models, fee_rows = _models_and_fees(spark, data_dir)
    x = recommendation_rows(tables.requests(spark, data_dir), models, fee_rows)
    x = x.select("request_id", "chosen_psp", F.inline("scores"))
    return x.select("request_id", "psp", "p", percent("p").alias("percent"),
                    (F.col("psp") == F.col("chosen_psp")).alias("chosen"))


_REQUEST_X = """x AS (SELECT request_id, amount, coalesce(hour, 0) AS hour, coalesce(secured_3d, 0) AS s3d,
             CAST(isodow(requested_at) >= 6 AS INTEGER) AS wk, country, CAST(NULL AS VARCHAR) AS card
      FROM routing_requests)"""

_REQUEST_ROUTED = _REQUEST_X + """,
""" + _WEIGHTED.format(key="request_id") + """,
cand AS (SELECT p.request_id, p.psp, p.p, f.priority FROM probs p JOIN psp_fees f ON f.psp = p.psp WHERE p.p IS NOT NULL),
best AS (SELECT request_id, max(p) AS best_p, bool_and(p = 0) AS all_zero, count(*) AS n FROM cand GROUP BY request_id),
pick AS (SELECT c.request_id, arg_min(c.psp, c.priority) AS psp FROM cand c JOIN best b USING (request_id)
         WHERE c.p = b.best_p OR b.best_p - c.p < CAST(0.1 AS DOUBLE) GROUP BY c.request_id),
ids AS (SELECT request_id FROM routing_requests),
choice AS (SELECT ids.request_id, b.best_p,
                  CASE WHEN b.n IS NULL OR b.all_zero THEN 'Simplecard' ELSE pick.psp END AS chosen_psp
           FROM ids LEFT JOIN best b USING (request_id) LEFT JOIN pick USING (request_id)),
choice_p AS (SELECT choice.*, cand.p AS chosen_p FROM choice LEFT JOIN cand
             ON cand.request_id = choice.request_id AND cand.psp = choice.chosen_psp)"""

RECOMMENDATIONS_SQL = "WITH " + _REQUEST_ROUTED + """
SELECT p.request_id, p.psp, p.p, round_even(p.p * 100, 2) AS percent, p.psp = c.chosen_psp AS chosen
FROM probs p JOIN choice c USING (request_id)"""


def request_routing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routing recommendations for incoming requests by country and chosen provider."""
    models, fee_rows = _models_and_fees(spark, data_dir)
    x = recommendation_rows(tables.requests(spark, data_dir), models, fee_rows)
    return x.groupBy("country", "chosen_psp").agg(
        F.count("*").alias("requests"), F.avg("chosen_p").alias("mean_chosen_p"),
        F.avg(F.col("best_p") - F.col("chosen_p")).alias("mean_best_gap"),
        F.sum("amount").alias("amount_total"))


REQUEST_ROUTING_SUMMARY_SQL = "WITH " + _REQUEST_ROUTED + """
SELECT r.country, c.chosen_psp, count(*) AS requests, avg(c.chosen_p) AS mean_chosen_p,
       avg(c.best_p - c.chosen_p) AS mean_best_gap, CAST(sum(r.amount) AS DECIMAL(28, 2)) AS amount_total
FROM routing_requests r JOIN choice_p c USING (request_id) GROUP BY r.country, c.chosen_psp"""


def route_spot_check(spark: SparkSession, data_dir: str, grain: str = "purchase",
                     position: int | None = None) -> DataFrame:
    """Score the spot-check payment under every provider's model and name
    the chosen provider, with each provider's percent.

    The payment is one row, whatever the size of the table, so its copies are
    picked from the attempts before the first delivery is looked for.
    """
    from routewise.plans.purchase_jobs import row_at_position
    models, fee_rows = _models_and_fees(spark, data_dir)
    pick = row_at_position(spark, data_dir, grain, position).select("row_id")
    copies = tables.attempts(spark, data_dir).join(F.broadcast(pick), "row_id")
    x = drop_nulls(first_deliveries(copies), "tmsp", "amount")
    x = x.withColumn("scores", RO.score_array(models, RO.attempt_inputs()))
    x = x.withColumn("candidates", RO.with_priorities(F.col("scores"), fee_rows))
    chosen_psp, _ = R.route(F.col("candidates"))
    x = x.select(chosen_psp.alias("chosen_psp"), F.inline("scores"))
    return x.select("psp", "p", percent("p").alias("percent"), (F.col("psp") == F.col("chosen_psp")).alias("chosen"))


def provider_fee_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per handling provider and month: fees paid against the fees expected
    had every payment gone to its recommended provider.

    The saving is the size of the cost cut that routing promises, broken
    down to where the money is spent today.
    """
    x = _routed_payments(spark, data_dir).where(F.col("tmsp").isNotNull())
    g = x.groupBy("psp", month_of("tmsp").alias("month")).agg(
        F.count("*").alias("payments"),
        F.count_if(F.col("chosen_psp") != F.col("psp")).alias("moved"),
        F.sum("observed_fee").alias("fees_paid"),
        F.sum("expected_fee").alias("fees_expected"))
    return g.select("psp", "month", "payments", "moved", "fees_paid", "fees_expected",
                    (F.col("fees_paid") - F.col("fees_expected")).alias("saving"))


PROVIDER_FEE_SAVINGS_SQL = "WITH " + _PAYMENTS_SQL + """
SELECT psp, CAST(date_trunc('month', tmsp) AS DATE) AS month, count(*) AS payments,
       count(*) FILTER (WHERE chosen_psp <> psp) AS moved, sum(observed_fee) AS fees_paid,
       sum(expected_fee) AS fees_expected, sum(observed_fee) - sum(expected_fee) AS saving
FROM pay WHERE tmsp IS NOT NULL GROUP BY 1, 2"""

def _fee_map(spark: SparkSession, data_dir: str) -> F.Column:
    """Literal map psp -> struct(sf, ff) of the fee table (checked small)."""
    fee_rows = collect_small(tables.fees(spark, data_dir).select("psp", "success_fee", "failure_fee"),
                             what="psp_fees")
    pairs = [x for r in sorted(fee_rows, key=lambda r: r["psp"])
             for x in (F.lit(r["psp"]), F.struct(F.lit(float(r["success_fee"])).alias("sf"),
                                                  F.lit(float(r["failure_fee"])).alias("ff")))]
    return F.create_map(*pairs) if pairs else F.create_map().cast("map<string,struct<sf:double,ff:double>>")


SWEEP_TOLERANCES = (0.05, 0.1, 0.15, 0.2)


def routing_tolerance_sweep(spark: SparkSession, data_dir: str,
                            tolerances: tuple = SWEEP_TOLERANCES) -> DataFrame:
    """Share of payments moved, expected success and expected fee for each
    tolerance of the routing rule, to choose the tolerance from data.

    Candidates are gathered once per payment; every tolerance is one more
    array expression on the same row and one more set of aggregates, so the
    sweep costs a single pass with no extra shuffle.  Fees of the chosen
    provider come from a checked-small map of the fee table.
    """
    fee_map = _fee_map(spark, data_dir)
    x = _routed_payments(spark, data_dir)
    aggs = []
    for i, t in enumerate(tolerances):
        psp_t, p_t = R.route(F.col("candidates"), float(t))
        p_t = F.coalesce(p_t, F.lit(0.0))
        fee_t = F.try_element_at(fee_map, psp_t)
        aggs += [F.count_if(psp_t != F.col("psp")).alias(f"moved_{i}"),
                 F.avg(p_t).alias(f"rate_{i}"),
                 F.avg(expected_fee(p_t, fee_t["sf"], fee_t["ff"])).alias(f"fee_{i}")]
    g = x.agg(F.count("*").alias("payments"), F.avg("success").alias("observed_rate"),
              F.avg("observed_fee").alias("observed_fee"), *aggs)
    rows = F.array(*[F.struct(F.lit(float(t)).alias("tolerance"), F.col(f"moved_{i}").alias("moved"),
                              F.col(f"rate_{i}").alias("expected_rate"), F.col(f"fee_{i}").alias("expected_fee"))
                     for i, t in enumerate(tolerances)])
    out = g.select("payments", "observed_rate", "observed_fee", F.inline(rows))
    return out.select("tolerance", "payments", "moved", ratio_or_null("moved", "payments").alias("moved_share"),
                      "expected_rate", "expected_fee", "observed_rate", "observed_fee")


ROUTING_TOLERANCE_SWEEP_SQL = "WITH " + FIRST_ATTEMPTS + """,
tol AS (SELECT CAST(t AS DOUBLE) AS tolerance FROM (VALUES (0.05), (0.1), (0.15), (0.2)) v(t)),
cand AS (
  SELECT s.row_id, s.psp, s.p, f.priority
  FROM provider_scores s JOIN psp_fees f ON s.psp = f.psp WHERE s.p IS NOT NULL),
best AS (
  SELECT row_id, count(*) AS n, max(p) AS best_p, bool_and(p = 0) AS all_zero FROM cand GROUP BY row_id),
pick AS (
  SELECT t.tolerance, c.row_id, arg_min(c.psp, c.priority) AS psp
  FROM cand c JOIN best b USING (row_id), tol t
  WHERE c.p = b.best_p OR b.best_p - c.p < t.tolerance
  GROUP BY t.tolerance, c.row_id),
ids AS (SELECT DISTINCT row_id FROM provider_scores),
routed AS (
  SELECT t.tolerance, ids.row_id,
         CASE WHEN b.n IS NULL OR b.all_zero THEN 'Simplecard' ELSE pk.psp END AS chosen_psp
  FROM ids CROSS JOIN tol t LEFT JOIN best b ON b.row_id = ids.row_id
  LEFT JOIN pick pk ON pk.row_id = ids.row_id AND pk.tolerance = t.tolerance),
pay AS (
  SELECT r.tolerance, r.row_id, a.psp, a.success, r.chosen_psp, coalesce(c.p, 0.0) AS p_chosen,
         CASE WHEN a.success = 1 THEN f.success_fee ELSE f.failure_fee END AS observed_fee,
         coalesce(c.p, 0.0) * cf.success_fee + (1 - coalesce(c.p, 0.0)) * cf.failure_fee AS expected_fee
  FROM routed r JOIN first_attempts a ON a.row_id = r.row_id JOIN psp_fees f ON f.psp = a.psp
  LEFT JOIN cand c ON c.row_id = r.row_id AND c.psp = r.chosen_psp
  LEFT JOIN psp_fees cf ON cf.psp = r.chosen_psp
  WHERE a.success IS NOT NULL)
SELECT tolerance, count(*) AS payments, count(*) FILTER (WHERE chosen_psp <> psp) AS moved,
       count(*) FILTER (WHERE chosen_psp <> psp) / count(*) AS moved_share,
       avg(p_chosen) AS expected_rate, avg(expected_fee) AS expected_fee,
       avg(success) AS observed_rate, avg(observed_fee) AS observed_fee
FROM pay GROUP BY tolerance"""


def routing_regret(spark: SparkSession, data_dir: str, tolerance: float = domain.TOLERANCE) -> DataFrame:
    """Per month: how much expected success the tolerance gives up, and how
    much fee it saves, against sending every payment to its best provider.

    The best provider is the routing rule with tolerance 0 (the cheapest
    among providers tied at the best score, with the same default), so the
    comparison isolates the effect of the tolerance.  Both decisions come
    from the candidate array gathered once per payment.
    """
    fee_map = _fee_map(spark, data_dir)
    x = _routed_payments(spark, data_dir).where(F.col("tmsp").isNotNull())
    best_psp, best_p = R.route(F.col("candidates"), 0.0)
    chosen_psp, chosen_p = R.route(F.col("candidates"), float(tolerance))
    best_p, chosen_p = F.coalesce(best_p, F.lit(0.0)), F.coalesce(chosen_p, F.lit(0.0))
    best_fee, chosen_fee = F.try_element_at(fee_map, best_psp), F.try_element_at(fee_map, chosen_psp)
    x = x.select(month_of("tmsp").alias("month"), (best_psp != chosen_psp).alias("_moved"),
                 (best_p - chosen_p).alias("_regret"),
                 expected_fee(best_p, best_fee["sf"], best_fee["ff"]).alias("_fee_best"),
                 expected_fee(chosen_p, chosen_fee["sf"], chosen_fee["ff"]).alias("_fee_chosen"))
    g = x.groupBy("month").agg(
        F.count("*").alias("payments"), F.count_if("_moved").alias("moved_from_best"),
        F.avg("_regret").alias("mean_regret"), F.max("_regret").alias("max_regret"),
        F.avg("_fee_best").alias("fee_best"), F.avg("_fee_chosen").alias("fee_chosen"))
    return g.withColumn("fee_saving", F.col("fee_best") - F.col("fee_chosen"))


ROUTING_REGRET_SQL = "WITH " + _PAYMENTS_SQL + """,
top AS (
  SELECT c.row_id, arg_min(c.psp, c.priority) AS psp
  FROM cand c JOIN best b USING (row_id) WHERE c.p = b.best_p GROUP BY c.row_id),
bestroute AS (
  SELECT ids.row_id,
         CASE WHEN b.n IS NULL OR b.all_zero THEN 'Simplecard' ELSE t.psp END AS best_psp
  FROM ids LEFT JOIN best b USING (row_id) LEFT JOIN top t USING (row_id)),
x AS (
  SELECT CAST(date_trunc('month', pay.tmsp) AS DATE) AS month, br.best_psp <> pay.chosen_psp AS moved,
         coalesce(cb.p, 0.0) - pay.p_chosen AS regret,
         coalesce(cb.p, 0.0) * fb.success_fee + (1 - coalesce(cb.p, 0.0)) * fb.failure_fee AS fee_best,
         pay.expected_fee AS fee_chosen
  FROM pay JOIN bestroute br USING (row_id)
  LEFT JOIN cand cb ON cb.row_id = pay.row_id AND cb.psp = br.best_psp
  LEFT JOIN psp_fees fb ON fb.psp = br.best_psp
  WHERE pay.tmsp IS NOT NULL)
SELECT month, count(*) AS payments, count(*) FILTER (WHERE moved) AS moved_from_best,
       avg(regret) AS mean_regret, max(regret) AS max_regret, avg(fee_best) AS fee_best,
       avg(fee_chosen) AS fee_chosen, avg(fee_best) - avg(fee_chosen) AS fee_saving
FROM x GROUP BY month"""
