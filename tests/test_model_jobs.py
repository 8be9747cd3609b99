from pyspark.sql import functions as F
from routewise.plans import model_jobs as MJ
from routewise.session import fresh_dir
from routewise.sources import store


def _one_chosen(table, key_order):
    by = {}
    for r in table.collect():
        by.setdefault(r.psp, []).append(r)
    for psp, rows in by.items():
        chosen = [r for r in rows if r.chosen]
        assert len(chosen) == 1
        best = max(r.mean_auc for r in rows)
        first_best = sorted((r for r in rows if r.mean_auc == best), key=key_order)[0]
        assert chosen[0] == first_best
        assert all(0 <= r.mean_auc <= 1 for r in rows)
    return by


def test_tune_logistic_grid(spark, data_dir):
    grid = [(0.1, "l1"), (0.1, "l2"), (1.0, "l1"), (1.0, "l2"), (10.0, "l1"), (10.0, "l2"), (100.0, "l1"), (100.0, "l2")]
    by = _one_chosen(MJ.tune_logistic(spark, data_dir), lambda r: grid.index((r.c, r.penalty)))
    assert by and all(len(v) == 8 for v in by.values())


def test_train_logistic_holdout(spark, data_dir):
    out = MJ.train_logistic_per_provider(spark, data_dir, out_dir=fresh_dir(spark, "t_lr"))
    rows = out.collect()
    assert rows and all(0 <= r.p <= 1 and r.prediction == int(r.p > 0.5) for r in rows)
    assert len({r.first_row_id for r in rows}) == len(rows)


def test_logistic_no_history_routes_every_purchase(spark, data_dir):
    out = MJ.logistic_no_history_job(spark, data_dir, out_dir=fresh_dir(spark, "t_lnh"))
    assert out.where(F.col("chosen_psp").isNull()).count() == 0
    assert out.count() == out.select("first_row_id").distinct().count()


def test_logistic_history_job_gate_and_rerun(spark, data_dir):
    where = fresh_dir(spark, "t_lh")
    last = spark.read.parquet(f"{data_dir}/payment_attempts.parquet").agg(F.max("batch_id")).first()[0]
    first = MJ.logistic_history_job(spark, data_dir, batch=last - 1, store_dir=where)
    again = MJ.logistic_history_job(spark, data_dir, batch=last - 1, store_dir=where)
    assert sorted(first.collect()) == sorted(again.collect())
    newest = MJ.logistic_history_job(spark, data_dir, batch=last, store_dir=where)
    # The gate stays closed, so the models of the batch before route this one too.
    assert newest.where("retrained").count() == 0
    assert [n for n in store.list_children(spark, f"{where}/models")] == [f"batch={last - 1}"]
    assert abs(newest.agg(F.sum("routed_share")).first()[0] - 1.0) < 1e-9


def test_backtest_ignores_later_months(spark, data_dir, tmp_path):
    whole = {(r.month, r.psp): r for r in MJ.walk_forward_backtest(spark, data_dir).collect()}
    for name in ("payment_attempts", "psp_fees"):
        x = spark.read.parquet(f"{data_dir}/{name}.parquet")
        if name == "payment_attempts":
            x = x.where("tmsp < timestamp_ntz'2025-07-01 00:00:00'")
        x.write.parquet(f"{tmp_path}/{name}.parquet")
    half = MJ.walk_forward_backtest(spark, str(tmp_path)).collect()
    assert half and {r.month.month for r in half} <= set(range(2, 7))
    for r in half:
        same = whole[(r.month, r.psp)]
        assert (r.train_rows, r.test_rows) == (same.train_rows, same.test_rows)
        assert abs(r.mean_p - same.mean_p) < 1e-6
