import pytest

from routewise.plans import purchase_jobs as J
from tests.oracle import assert_same, duck

CASES = [
    (J.collapse_attempts, J.COLLAPSED_PURCHASES_SQL),
    (J.first_provider_summary, J.FIRST_PROVIDER_SUMMARY_SQL),
    (J.attempt_counts, J.ATTEMPT_COUNTS_SQL),
    (J.attempt_numbers, J.ATTEMPT_NUMBERS_SQL),
    (J.provider_success_rates, J.PROVIDER_SUCCESS_RATES_SQL),
    (J.purchase_preview, J.PURCHASE_PREVIEW_SQL),
    (J.row_at_position, J.ROW_AT_POSITION_SQL),
    (J.retry_recovery, J.RETRY_RECOVERY_SQL),
    (J.hot_amounts, J.HOT_AMOUNTS_SQL),
    (J.cross_minute_retries, J.CROSS_MINUTE_RETRIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_attempt_counts_sum_to_attempts(spark, data_dir):
    p = J.collapse_attempts(spark, data_dir)
    total = p.agg({"attempt_count": "sum"}).first()[0]
    con = duck(data_dir)
    want = con.execute("SELECT count(DISTINCT row_id) FROM payment_attempts WHERE tmsp IS NOT NULL "
                       "AND country IS NOT NULL AND amount IS NOT NULL AND success IS NOT NULL").fetchone()[0]
    # Filters apply to the first copy; count distinct row_ids of first copies instead.
    first = con.execute(
        "SELECT count(*) FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY batch_id) rn "
        "FROM payment_attempts) WHERE rn = 1 AND tmsp IS NOT NULL AND country IS NOT NULL "
        "AND amount IS NOT NULL AND success IS NOT NULL").fetchone()[0]
    assert total == first
    assert want >= first
