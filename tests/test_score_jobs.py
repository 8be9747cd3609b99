import pytest


def test_metric_hand_cases(spark):
    from routewise.operators import metrics as M
    rows = [("a", 0, 0.2), ("a", 0, 0.5), ("a", 1, 0.5), ("a", 1, 0.9),
            ("b", 0, 0.25), ("b", 0, 0.25), ("b", 0, 0.25), ("b", 1, 0.25)]
    df = spark.createDataFrame(rows, "psp string, success int, p double")
    conf = {r.psp: r for r in M.with_rates(M.confusion(df, ["psp"])).collect()}
    a, b = conf["a"], conf["b"]
    assert (a.tn, a.fp, a.fn, a.tp) == (1, 1, 0, 2)
    assert a.accuracy == 0.75 and abs(a.precision - 2 / 3) < 1e-12 and a.recall == 1 and abs(a.f1 - 0.8) < 1e-12
    assert (b.tn, b.fp, b.fn, b.tp) == (3, 0, 1, 0)
    assert b.accuracy == 0.75 and b.precision == 0 and b.recall == 0 and b.f1 == 0
    auc = {r.psp: r.auc for r in M.roc_auc(df, ["psp"]).collect()}
    assert auc == {"a": 0.875, "b": 0.5}


def test_roc_totals_count_every_label(spark):
    from pyspark.sql import functions as F
    from routewise.operators import metrics as M
    rows = [("a", 0, 0.2), ("a", 1, 0.2), ("a", 2, 0.7), ("a", 1, 0.9), ("b", 2, 0.25), ("b", 2, float("nan")), (None, 1, 0.5)]
    df = spark.createDataFrame(rows, "psp string, success int, p double")
    plain = df.where("psp is not null").groupBy("psp").agg(F.count("*"), F.avg("p"), F.avg("success")).collect()
    got = M.roc_auc(df, ["psp"], totals=True)
    assert {str(tuple(r)) for r in plain} == {str(tuple(r)) for r in got.select("psp", "n", "mean_p", "observed_rate").collect()}
    assert {r.psp: r.auc for r in got.collect()} == {"a": 0.75, "b": 0.5}
