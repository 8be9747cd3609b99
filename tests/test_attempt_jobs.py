import math

import pytest
from pyspark.sql import functions as F

from routewise.plans import attempt_jobs as J
from tests.oracle import assert_same, duck

CASES = [
    (J.validate_attempts, J.VALIDATED_ATTEMPTS_SQL),
    (J.attempts_with_fees, J.ATTEMPTS_WITH_FEES_SQL),
    (J.attempts_with_provider_rate, J.ATTEMPTS_WITH_PROVIDER_RATE_SQL),
    (J.time_features, J.TIME_FEATURES_SQL),
    (J.country_codes, J.COUNTRY_CODES_SQL),
    (J.provider_first_seen, J.PROVIDER_FIRST_SEEN_SQL),
    (J.trainable_providers, J.TRAINABLE_PROVIDERS_SQL),
    (J.late_arrivals, J.LATE_ARRIVALS_SQL),
    (J.replay_audit, J.REPLAY_AUDIT_SQL),
    (J.batch_volume, J.BATCH_VOLUME_SQL),
    (J.country_value_audit, J.COUNTRY_VALUE_AUDIT_SQL),
    (J.provider_monthly_share, J.PROVIDER_MONTHLY_SHARE_SQL),
    (J.hourly_success_profile, J.HOURLY_SUCCESS_PROFILE_SQL),
    (J.cost_per_success, J.COST_PER_SUCCESS_SQL),
    (J.secure_3d_effect, J.SECURE_3D_EFFECT_SQL),
    (J.monthly_rate_drift, J.MONTHLY_RATE_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_validation_laws(spark, data_dir):
    out = J.validate_attempts(spark, data_dir)
    n_in = duck(data_dir).execute("SELECT count(*) FROM payment_attempts").fetchone()[0]
    assert out.count() == n_in
    clean = out.where(F.col("reason").isNull())
    assert clean.count() == clean.select("row_id").distinct().count()


def test_amount_quantiles_within_rank_error(spark, data_dir):
    got = {(r.psp, r.country): r for r in J.approx_amount_quantiles(spark, data_dir).collect()}
    con = duck(data_dir)
    rows = con.execute("""
      WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY batch_id) rn
                 FROM payment_attempts) WHERE rn = 1 AND amount IS NOT NULL AND psp IS NOT NULL AND country IS NOT NULL)
      SELECT psp, country, list(CAST(amount AS DOUBLE) ORDER BY amount) FROM f GROUP BY psp, country""").fetchall()
    assert len(rows) == len(got)
    for psp, country, values in rows:
        r = got[(psp, country)]
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, "estimate must be a value of the group"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_amount_bands_cover_every_attempt_once(spark, data_dir):
    out = J.amount_band_rates(spark, data_dir).collect()
    con = duck(data_dir)
    want = dict(con.execute(
        "WITH " + J.FIRST_ATTEMPTS + " SELECT psp, count(*) FROM first_attempts "
        "WHERE amount IS NOT NULL AND success IS NOT NULL AND psp IS NOT NULL GROUP BY psp").fetchall())
    got = {}
    for r in out:
        got[r.psp] = got.get(r.psp, 0) + r.attempts
        assert 0.0 <= r.success_rate <= 1.0
        if r.band_low is not None:
            assert float(r.min_amount) >= r.band_low
        if r.band_high is not None:
            assert float(r.max_amount) < r.band_high
    assert got == want
    bands = sorted({(r.band, r.band_low, r.band_high) for r in out})
    for (b0, _, hi), (b1, lo, _) in zip(bands, bands[1:]):
        assert b1 == b0 + 1 and hi == lo
