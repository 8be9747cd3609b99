import pytest
from pyspark.sql import functions as F

from routewise.functions import routing as R
from routewise.plans import routing_jobs as J
from tests.oracle import assert_same, duck

CASES = [
    (J.route_scored_attempts, J.ROUTED_PAYMENTS_SQL),
    (J.routing_summary, J.ROUTING_SUMMARY_SQL),
    (J.monthly_impact, J.MONTHLY_IMPACT_SQL),
    (J.monthly_report_range, J.MONTHLY_REPORT_RANGE_SQL),
    (J.dashboard_report, J.DASHBOARD_REPORT_SQL),
    (J.time_saved, J.TIME_SAVED_SQL),
    (J.routing_agreement, J.ROUTING_AGREEMENT_SQL),
    (J.score_all_providers, J.SCORED_ALL_PROVIDERS_SQL),
    (J.recommend_requests, J.RECOMMENDATIONS_SQL),
    (J.request_routing_summary, J.REQUEST_ROUTING_SUMMARY_SQL),
    (J.provider_fee_savings, J.PROVIDER_FEE_SAVINGS_SQL),
    (J.routing_tolerance_sweep, J.ROUTING_TOLERANCE_SWEEP_SQL),
    (J.routing_regret, J.ROUTING_REGRET_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), duck(data_dir), sql)


PRIORITY = {"Simplecard": 1, "UK_Card": 2, "Moneycard": 3, "Goldcard": 4}
HAND = [
    ((0, 0, 0, 0), "Simplecard"),
    ((None, None, None, None), "Simplecard"),
    ((None, 0, 0, 0), "Simplecard"),
    ((0.5, 0.5, 0.5, 0.5), "Simplecard"),
    ((0.45, 0.5, 0.3, 0.2), "Simplecard"),
    ((0.2, 0.45, 0.3, 0.5), "UK_Card"),
    ((0.2, 0.25, 0.45, 0.5), "Moneycard"),
    ((0.1, 0.2, 0.3, 0.6), "Goldcard"),
    ((0.8, 0.9, 0.1, 0.1), "Simplecard"),
    ((0.7, 0.8, 0.1, 0.1), "UK_Card"),
    ((None, 0.3, 0.35, 0.2), "UK_Card"),
]


def test_routing_rule_hand_cases(spark):
    names = ["Simplecard", "UK_Card", "Moneycard", "Goldcard"]
    rows = []
    for i, (ps, _) in enumerate(HAND):
        for name, p in zip(names, ps):
            if p is not None:
                rows.append((i, name, float(p), PRIORITY[name]))
    df = spark.createDataFrame(rows, "case int, psp string, p double, priority int")
    cand = df.groupBy("case").agg(F.collect_list(F.struct("psp", "p", "priority")).alias("c"))
    ids = spark.range(len(HAND)).select(F.col("id").cast("int").alias("case"))
    x = ids.join(cand, "case", "left").withColumn(
        "c", F.coalesce("c", F.array().cast("array<struct<psp:string,p:double,priority:int>>")))
    chosen, chosen_p = R.route(F.col("c"))
    got = {r.case: r.chosen for r in x.select("case", chosen.alias("chosen")).collect()}
    assert got == {i: want for i, (_, want) in enumerate(HAND)}


def test_chosen_within_tolerance(spark, data_dir):
    r = J.route_scored_attempts(spark, data_dir)
    bad = r.where(F.col("chosen_p").isNotNull() & (F.col("chosen_p") < F.col("best_p") - 0.1)).count()
    assert bad == 0


def test_spot_check_picks_one_provider(spark, data_dir):
    rows = J.route_spot_check(spark, data_dir).collect()
    assert len(rows) == 4 and sum(r.chosen for r in rows) == 1
    assert J.route_spot_check(spark, data_dir, "attempt", 10 ** 9).count() == 0


def test_spot_check_looks_at_the_copies_of_one_payment(spark, data_dir):
    plan = J.route_spot_check(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Window [") < plan.index("BroadcastHashJoin")      # the payment is picked below its window


def test_spot_check_scores_the_first_delivery(spark, data_dir, tmp_path):
    for name in ("psp_fees", "score_weights"):
        spark.read.parquet(f"{data_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    attempt = (spark.read.parquet(f"{data_dir}/payment_attempts.parquet").drop("row_id", "batch_id", "amount")
               .where("tmsp is not null and country is not null and success is not null").limit(1))
    copies = [(1, 1, 10), (1, 1, 10), (1, 2, 500), (2, 1, None), (2, 2, 20), (3, 1, 500)]
    ids = spark.createDataFrame(copies, "row_id long, batch_id long, amount long").withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    ids.crossJoin(attempt).write.parquet(f"{tmp_path}/payment_attempts.parquet")
    first, empty, other = ([r.p for r in J.route_spot_check(spark, str(tmp_path), "attempt", i).orderBy("psp").collect()] for i in range(3))
    assert len(first) == len(other) == 4 and first != other and empty == []
    # Of the purchases over 10 and 500, the first in order of their text.
    assert [r.p for r in J.route_spot_check(spark, str(tmp_path), "purchase", 0).orderBy("psp").collect()] == first


def test_sweep_agrees_with_routing_at_default_tolerance(spark, data_dir):
    sweep = {r.tolerance: r for r in J.routing_tolerance_sweep(spark, data_dir).collect()}
    summary = J.routing_summary(spark, data_dir).collect()
    at_default = sweep[0.1]
    assert at_default.payments == sum(r.payments for r in summary)
    assert at_default.moved == sum(r.moved for r in summary)
    # A wider tolerance can only admit cheaper providers, so expected success never rises.
    rates = [sweep[t].expected_rate for t in sorted(sweep)]
    assert all(a >= b - 1e-12 for a, b in zip(rates, rates[1:]))


def test_fee_savings_add_up_to_monthly_impact(spark, data_dir):
    savings = J.provider_fee_savings(spark, data_dir)
    by_month = {r.month: r for r in savings.groupBy("month").agg(
        F.sum("payments").alias("payments"), F.sum("fees_paid").alias("paid"),
        F.sum("fees_expected").alias("expected")).collect()}
    for m in J.monthly_impact(spark, data_dir).collect():
        s = by_month[m.month]
        assert s.payments == m.payments
        assert abs(s.paid / s.payments - m.cost_before) < 1e-9
        assert abs(s.expected / s.payments - m.cost_after) < 1e-9


def test_regret_is_never_negative_and_vanishes_at_zero_tolerance(spark, data_dir):
    rows = J.routing_regret(spark, data_dir).collect()
    assert rows and all(r.mean_regret >= 0 and r.max_regret >= 0 for r in rows)
    strict = J.routing_regret(spark, data_dir, tolerance=0.0).collect()
    assert all(r.moved_from_best == 0 and r.max_regret == 0 for r in strict)


def test_dashboard_report_fills_months_without_payments(spark, data_dir, tmp_path):
    for name in ("payment_attempts", "provider_scores", "psp_fees"):
        x = spark.read.parquet(f"{data_dir}/{name}.parquet")
        if name == "payment_attempts":
            x = x.where("month(tmsp) NOT IN (4, 5)")
        x.write.parquet(f"{tmp_path}/{name}.parquet")
    rows = J.dashboard_report(spark, str(tmp_path)).collect()
    assert [r.month.month for r in rows] == list(range(1, 13))
    assert [(r.payments, r.rate_before, r.hours_saved) for r in rows[3:5]] == [(0, None, 0.0)] * 2
