import pytest
from pyspark.sql import functions as F

from routewise.plans import feature_jobs as J
from tests.oracle import assert_same, duck

CASES = [
    (J.study_features, J.STUDY_FEATURES_SQL),
    (J.purchase_features, J.PURCHASE_FEATURES_SQL),
    (J.standardize_features, J.STANDARDIZED_FEATURES_SQL),
    (J.holdout_rates, J.HOLDOUT_RATES_SQL),
    (J.baseline_metrics, J.BASELINE_METRICS_SQL),
    (J.export_features, J.EXPORTED_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_split_meets_quotas_and_matches_holdout(spark, data_dir):
    split = J.stratified_split(spark, data_dir)
    got = {(r.psp, r.success): r["count"] for r in split.where("is_test").groupBy("psp", "success").count().collect()}
    want = {(r.psp, r.success): r.test_rows for r in J.holdout_rates(spark, data_dir).collect()}
    assert got == want
    assert split.count() == split.select("row_id").distinct().count()


def test_split_is_independent_of_partitioning(spark, data_dir):
    a = J.stratified_split(spark, data_dir).where("is_test").select("row_id")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = J.stratified_split(spark, data_dir).where("is_test").select("row_id")
        assert sorted(r.row_id for r in a.collect()) == sorted(r.row_id for r in b.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_other_seed_gives_other_split(spark, data_dir):
    a = {r.row_id for r in J.stratified_split(spark, data_dir, seed=42).where("is_test").collect()}
    b = {r.row_id for r in J.stratified_split(spark, data_dir, seed=7).where("is_test").collect()}
    assert a != b and len(a) == len(b)


def test_folds_are_balanced(spark, data_dir):
    folds = J.assign_folds(spark, data_dir)
    sizes = folds.groupBy("psp", "success", "fold").count().groupBy("psp", "success").agg(
        F.min("count").alias("lo"), F.max("count").alias("hi"), F.count("*").alias("k")).collect()
    for r in sizes:
        assert r.hi - r.lo <= 1


def test_target_encoding_uses_training_rows_only(spark, data_dir):
    enc = J.target_encode(spark, data_dir)
    con = duck(data_dir)
    rows = enc.select("row_id", "is_test").collect()
    test_ids = [r.row_id for r in rows if r.is_test]
    n = len(rows)
    assert len(test_ids) == (3 * n + 9) // 10
    # Changing the label of a test row must not change any rate: the rates
    # equal those computed from training rows alone.
    con.execute("CREATE TEMP TABLE t AS SELECT unnest(?) AS row_id", [test_ids])
    want = dict(con.execute("""
      WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY batch_id) rn
                 FROM payment_attempts) WHERE rn = 1 AND success IS NOT NULL)
      SELECT coalesce(psp, '<null>'), avg(success) FROM f WHERE row_id NOT IN (SELECT row_id FROM t)
      GROUP BY 1""").fetchall())
    mean = con.execute("""
      WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY batch_id) rn
                 FROM payment_attempts) WHERE rn = 1 AND success IS NOT NULL)
      SELECT avg(success) FROM f WHERE row_id NOT IN (SELECT row_id FROM t)""").fetchone()[0]
    for r in enc.select("psp", "psp_success_rate").distinct().collect():
        expected = want.get(r.psp if r.psp is not None else "<null>", mean)
        assert abs(r.psp_success_rate - expected) < 1e-12


def test_hand_quota_case(spark):
    from routewise.operators.sampling import test_quotas
    counts = spark.createDataFrame([(0, 80), (1, 20)], "success int, n_c long")
    q = {r.success: r.quota for r in test_quotas(counts, [], "success", 0.3).collect()}
    assert q == {0: 24, 1: 6}
