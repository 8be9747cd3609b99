"""The model ledger over the first deliveries: waiting, an open gate, closed gates, restarts."""

import pytest
from pyspark.sql import functions as F

from routewise.plans import refresh_jobs as R
from routewise.session import fresh_dir
from routewise.sources import store

LAST = 11


def outcomes(ledger):
    return {r.batch_id: (r.action, r.model_batch, r.unseen, r.rate_gate) for r in ledger.collect()}


@pytest.fixture(scope="module")
def one_run(spark, data_dir):
    where = fresh_dir(spark, "test_ledger")
    return where, R.refresh_models(spark, data_dir, batch=LAST, store_dir=where)


def test_first_models_wait_for_enough_attempts(spark, data_dir, one_run):
    where, ledger = one_run
    got = outcomes(ledger)
    assert list(sorted(got)) == list(range(LAST + 1))
    fitted = [b for b, o in got.items() if o[0] == "retrained"]
    first = min(fitted)
    assert all(got[b][0] == "no model" and got[b][2] < 100 for b in range(first)) and got[first][2] >= 100
    # Gates stay closed until 100 attempts are new to the models, whatever drifts.
    assert all(got[b][0] == "evaluated" and got[b][1] == first for b in range(first + 1, LAST + 1))
    assert ledger.where("action = 'evaluated' and n > 0 and mean_p is null").count() == 0
    # The first models are compared with the given snapshot, in which a provider is missing.
    assert ledger.where(F.col("batch_id") == first).select("probability_gate").first()[0]


def test_run_that_stopped_goes_on_at_the_next_batch(spark, data_dir, one_run, monkeypatch):
    where = fresh_dir(spark, "test_ledger_stop")
    R.refresh_models(spark, data_dir, batch=4, store_dir=where)
    commit = R.ModelLedger._commit

    def stop(self, decided, quality):
        raise KeyboardInterrupt

    monkeypatch.setattr(R.ModelLedger, "_commit", stop)      # after the models are saved
    with pytest.raises(KeyboardInterrupt):
        R.refresh_models(spark, data_dir, batch=LAST, store_dir=where)
    monkeypatch.setattr(R.ModelLedger, "_commit", commit)
    assert outcomes(R.refresh_models(spark, data_dir, batch=LAST, store_dir=where)) == outcomes(one_run[1])
    before = store.table_versions(spark, f"{where}/ledger")
    R.refresh_models(spark, data_dir, batch=LAST, store_dir=where)
    assert store.table_versions(spark, f"{where}/ledger") == before


def test_drift_refits_once_enough_attempts_are_new(spark, data_dir, one_run):
    """Outcomes of later batches made up for the test: all payments succeed."""
    where, ledger = one_run
    first = ledger.where("action = 'retrained'").agg(F.min("batch_id")).first()[0]
    changed = fresh_dir(spark, "test_ledger_data")
    for name in ("payment_attempts", "psp_fees", "prob_snapshot"):
        rows = spark.read.parquet(f"{data_dir}/{name}.parquet")
        if name == "payment_attempts":
            later = F.col("batch_id") > LAST
            rows = rows.where(F.col("batch_id") <= LAST + 12).withColumn("success", F.when(later, 1).otherwise(F.col("success")))
        rows.write.parquet(f"{changed}/{name}.parquet")
    got = outcomes(R.refresh_models(spark, changed, store_dir=where))
    again = min(b for b, o in got.items() if o[0] == "retrained" and b > first)
    assert got[again][2] >= 100 and got[again][1] == again
    assert all(o[1] == again for b, o in got.items() if b > again and o[0] == "evaluated")
