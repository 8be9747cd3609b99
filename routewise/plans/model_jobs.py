"""Per-provider success models: logistic regression with tuning, and the
whole training-and-routing jobs built on it."""

from __future__ import annotations

import operator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routewise import domain
from routewise.functions import routing as R
from routewise.models import logistic as LG
from routewise.models.selection import fit_chosen, score_held_out, tune
from routewise.operators import features as FE
from routewise.operators import metrics as M
from routewise.operators import refresh as RF
from routewise.operators import sampling as S
from routewise.operators.dims import broadcast_if_small, collect_small
from routewise.plans.score_jobs import provider_metrics_from
from routewise.session import data_work_dir, ensure_checkpoint_dir, written_once
from routewise.sources import history as H
from routewise.sources import store, tables

BASE_FEATURES = ["secured_3d", "amount", "hour", "attempt_count", "country_Germany"]
RATE = "psp_success_rate"


def model_purchases(attempts: DataFrame, fees: DataFrame, seed: int = domain.SEED,
                    test_share: float = domain.TEST_SHARE) -> DataFrame:
    """Purchase model rows with a known provider and complete features,
    split 70/30 per provider, folds on the training rows, and the provider
    rate learned on training rows only."""
    p = FE.purchase_features(attempts, fees)
    known = broadcast_if_small(fees.select("psp").distinct())
    p = p.join(known, "psp")
    for c in BASE_FEATURES:
        p = p.where(F.col(c).isNotNull())
    # The split, the folds and the encoding each read these rows several
    # times (class counts, bucket offsets, ranks, rates): they are written once.
    p = written_once(p.withColumnRenamed("first_row_id", "row_id"), "model_purchases")
    p = FE.target_encode(S.stratified_split(p, ["psp"], "success", test_share, seed))
    train = S.assign_folds(p.where(~F.col("is_test")), ["psp", "success"], 5, seed + 1)
    test = p.where(F.col("is_test")).withColumn("fold", F.lit(-2))
    return train.unionByName(test).cache()


def trainable(rows: DataFrame, fees: DataFrame) -> tuple[list[str], DataFrame]:
    """Providers with at least two rows of each class, and the reason table."""
    counts = S.class_counts(rows, fees)
    status = counts.withColumn("reason", F.when(F.col("n") == 0, "no_rows")
                               .when(F.col("n_classes") < 2, "one_class")
                               .when(~F.col("trainable"), "class_too_small"))
    names = sorted(r["psp"] for r in status.where("trainable").select("psp").collect())
    return names, status


def train_logistic(rows: DataFrame, providers: list[str], features: list[str]):
    train = LG.distinct_rows(rows.where(~F.col("is_test")), features).cache()
    cv, chosen = tune(train, features, providers)
    models = fit_chosen(train, features, chosen)
    train.unpersist()
    return cv, models


def tune_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated AUC of every penalty candidate per trainable provider."""
    fees = tables.fees(spark, data_dir)
    rows = model_purchases(tables.attempts(spark, data_dir), fees)
    providers, _ = trainable(rows, fees)
    train = LG.distinct_rows(rows.where(~F.col("is_test")), BASE_FEATURES + [RATE]).cache()
    cv, _ = tune(train, BASE_FEATURES + [RATE], providers)
    train.unpersist()
    return cv


def train_logistic_per_provider(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit, evaluate and save one tuned logistic model per trainable provider.

    Writes below ``out_dir``: ``models`` (parameters, scaling and feature
    list per provider), ``metrics`` (holdout metrics as in provider_metrics)
    and ``skipped`` (providers without a model and why).  Returns the holdout
    predictions.
    """
    fees = tables.fees(spark, data_dir)
    rows = model_purchases(tables.attempts(spark, data_dir), fees)
    providers, status = trainable(rows, fees)
    features = BASE_FEATURES + [RATE]
    cv, models = train_logistic(rows, providers, features)
    holdout = LG.score(rows.where(F.col("is_test") & F.col("psp").isin(providers)), models)
    out = holdout.select(F.col("row_id").alias("first_row_id"), "psp", "p",
                         (F.col("p") > 0.5).cast("int").alias("prediction"))
    base = f"{out_dir or data_work_dir(spark, data_dir, 'logistic')}/{store.new_version_name()}"
    LG.save_models(spark, models, f"{base}/models", {"vocabulary": {"country": ["Germany"]}})
    provider_metrics_from(holdout.select("psp", "success", "p"), fees.select("psp")) \
        .write.mode("errorifexists").parquet(f"{base}/metrics")
    status.where(~F.col("trainable")).write.mode("errorifexists").parquet(f"{base}/skipped")
    cv.write.mode("errorifexists").parquet(f"{base}/cv")
    result = out.cache()
    result.write.mode("errorifexists").parquet(f"{base}/holdout")
    rows.unpersist()
    return spark.read.parquet(f"{base}/holdout")


def route_with_models(rows: DataFrame, models: list[LG.LogisticModel], fee_rows: list,
                      tolerance: float = domain.TOLERANCE) -> DataFrame:
    """Score every row under every provider's model and route it."""
    prio = {r["psp"]: int(r["priority"]) for r in fee_rows}
    cands = F.array(*[F.struct(F.lit(m.psp).alias("psp"), m.probability().alias("p"),
                               F.lit(prio[m.psp]).alias("priority"))
                      for m in sorted(models, key=lambda m: m.psp) if m.psp in prio])
    if not models:
        cands = F.array().cast("array<struct<psp:string,p:double,priority:int>>")
    chosen_psp, chosen_p = R.route(cands, tolerance)
    return rows.withColumn("candidates", cands).withColumn("chosen_psp", chosen_psp) \
        .withColumn("chosen_p", chosen_p).withColumn("best_p", R.best_p(F.col("candidates")))


def logistic_no_history_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Evaluate per-provider logistic models on purchases, refit them with the
    train-only provider rate, and route every purchase."""
    fees = tables.fees(spark, data_dir)
    rows = model_purchases(tables.attempts(spark, data_dir), fees)
    providers, status = trainable(rows, fees)
    _, eval_models = train_logistic(rows, providers, BASE_FEATURES)
    _, route_models = train_logistic(rows, providers, BASE_FEATURES + [RATE])
    fee_rows = collect_small(fees.select("psp", "priority"), what="psp_fees")
    scored = LG.score(rows, eval_models, "p_eval")
    routed = route_with_models(scored, route_models, fee_rows)
    out = routed.select(F.col("row_id").alias("first_row_id"), "psp", "is_test", "p_eval", "chosen_psp", "chosen_p")
    base = f"{out_dir or data_work_dir(spark, data_dir, 'logistic_no_history')}/{store.new_version_name()}"
    holdout = scored.where("is_test AND p_eval IS NOT NULL").select("psp", "success", F.col("p_eval").alias("p"))
    provider_metrics_from(holdout, fees.select("psp")).write.mode("errorifexists").parquet(f"{base}/metrics")
    status.where(~F.col("trainable")).write.mode("errorifexists").parquet(f"{base}/skipped")
    LG.save_models(spark, eval_models, f"{base}/eval_models")
    LG.save_models(spark, route_models, f"{base}/route_models")
    out.write.mode("errorifexists").parquet(f"{base}/routed")
    rows.unpersist()
    return spark.read.parquet(f"{base}/routed")


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test success models month by month, each fitted on earlier months only.

    One row per month and provider with purchases to test and at least two of
    each outcome before it.  All models are fitted together: a month is a fold
    and each model trains on the folds before its own.
    """
    fees = tables.fees(spark, data_dir)
    p = FE.purchase_features(tables.attempts(spark, data_dir), fees).where("secured_3d IS NOT NULL")
    ensure_checkpoint_dir(spark)
    month = F.year("minute") * 12 + F.month("minute") - 1
    rows = p.join(broadcast_if_small(fees.select("psp").distinct()), "psp") \
        .select("psp", "success", month.cast("int").alias("fold"), *BASE_FEATURES).checkpoint()
    before = Window.partitionBy("psp").orderBy("fold").rowsBetween(Window.unboundedPreceding, -1)
    monthly = rows.groupBy("psp", "fold").agg(F.count("*").alias("n"), F.sum("success").alias("s"))
    monthly = monthly.select("psp", "fold", F.sum("n").over(before).alias("train_rows"),
                             F.sum("s").over(before).alias("_s"), F.col("n").alias("test_rows"),
                             (F.col("s") / F.col("n")).alias("test_rate"))
    tested = monthly.where("_s >= 2 AND train_rows - _s >= 2").withColumn("train_rate", F.col("_s") / F.col("train_rows"))
    tested = tested.checkpoint()  # one row per month and provider
    models = [LG.LogisticModel(r["psp"], r["fold"], 0, 1.0, "l2", list(BASE_FEATURES)) for r in tested.collect()]
    if not models:
        return spark.createDataFrame([], BACKTEST_SCHEMA)
    LG.fit(rows, BASE_FEATURES, models, trains_on=operator.lt)
    scored = score_held_out(rows, BASE_FEATURES, models).select("psp", "k", "success", "p")
    # The model's psp column is the row's: the join is on equality.
    auc = M.roc_auc(scored, ["psp", "k"])
    means = scored.groupBy("psp", "k").agg(F.avg("p").alias("mean_p"))
    x = tested.withColumnRenamed("fold", "k").join(auc, ["psp", "k"]).join(means, ["psp", "k"])
    first_day = F.make_date(F.floor(F.col("k") / 12).cast("int"), F.pmod("k", F.lit(12)) + 1, F.lit(1))
    return x.select(first_day.alias("month"), "psp", "train_rows", "train_rate", "test_rows", "test_rate",
                    F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("auc")).alias("auc"), "mean_p")


BACKTEST_SCHEMA = ("month date, psp string, train_rows long, train_rate double, test_rows long, test_rate double, "
                   "auc double, mean_p double")


def logistic_history_job(spark: SparkSession, data_dir: str, batch: int | None = None,
                         store_dir: str | None = None) -> DataFrame:
    """Append batch B to the history, let the drift gate decide on a refit,
    then evaluate the per-provider logistic models and route all purchases.

    The gate decision is written before any fit.  Models are fitted when the
    gate opens or none are saved from an earlier batch; otherwise the newest
    saved ones stay in use.  A rerun for the same batch reuses the stored
    decision and models and adds no second history copy.
    """
    base = store_dir or data_work_dir(spark, data_dir, "logistic_history")
    attempts = tables.attempts(spark, data_dir)
    b = int(batch if batch is not None else attempts.agg(F.max("batch_id")).first()[0])
    batch_ids = sorted(int(r[0]) for r in attempts.where(F.col("batch_id") <= b).select("batch_id").distinct().collect())
    H.apply_batches(spark, attempts, f"{base}/history", batch_ids)
    hist = H.read_history(spark, f"{base}/history").where(F.col("batch_id") <= b)
    gate_dir = f"{base}/gate"
    store.write_steps(RF.rate_drift(hist, b).withColumn("batch", F.lit(b).cast("long")), gate_dir, "batch", [b])
    gate = store.read_steps(spark, gate_dir, "batch", GATE_SCHEMA).where(F.col("batch") == b).cache()
    retrain = bool(gate.agg(F.bool_or("any_retrain")).first()[0])
    fees = tables.fees(spark, data_dir)
    rates = hist.where(F.col("psp").isNotNull()).groupBy("psp").agg(F.avg("success").alias("_r"))
    rows = model_purchases(hist, fees).join(broadcast_if_small(rates), "psp", "left").withColumn(RATE, F.col("_r")).drop("_r")
    saved = {int(name.split("=")[1]) for name in store.list_children(spark, f"{base}/models")
             if store.exists(spark, f"{base}/models/{name}/_SUCCESS")}
    earlier = [k for k in saved if k < b]
    if b in saved or (earlier and not retrain):
        models = LG.load_models(spark, f"{base}/models/batch={b if b in saved else max(earlier)}")
    else:
        providers, _ = trainable(rows, fees)
        _, models = train_logistic(rows, providers, BASE_FEATURES + [RATE])
        LG.save_models(spark, models, f"{base}/models/batch={b}")
    holdout = LG.score(rows.where(F.col("is_test") & F.col("psp").isin([m.psp for m in models])), models)
    quality = M.holdout_quality(holdout.select("psp", "success", "p"), ["psp"]) \
        .select("psp", F.col("n").alias("holdout_rows"), F.col("auc").alias("holdout_auc"))
    fee_rows = collect_small(fees.select("psp", "priority"), what="psp_fees")
    routed = route_with_models(rows, models, fee_rows).groupBy("chosen_psp").agg(F.count("*").alias("_n"))
    share = routed.select(F.col("chosen_psp").alias("psp"),
                          (F.col("_n") / F.sum("_n").over(Window.partitionBy())).alias("routed_share"))
    out = (gate.join(quality, "psp", "left").join(share, "psp", "left")
           .select("psp", "old_rate", "new_rate", F.lit(retrain).alias("retrained"), "holdout_rows", "holdout_auc",
                   F.coalesce("routed_share", F.lit(0.0)).alias("routed_share")))
    return spark.read.parquet(store.write_version(out, f"{base}/results"))


GATE_SCHEMA = T.StructType([T.StructField("psp", T.StringType()), T.StructField("old_rate", T.DoubleType()),
                            T.StructField("new_rate", T.DoubleType()), T.StructField("any_retrain", T.BooleanType()),
                            T.StructField("batch", T.LongType())])
