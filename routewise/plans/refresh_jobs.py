"""Keeping the success models up to date, delivery by delivery.

The ledger holds one committed step for each delivery batch: what was decided,
from which gates, and how well the models in force did on the batch.  The
next batch starts from there, so a run that stopped goes on at the first batch
without an outcome.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routewise import domain
from routewise.operators import metrics as M
from routewise.operators import sampling as S
from routewise.plans.history_jobs import RefreshLog
from routewise.plans.kernel_jobs import fit_kernel_models, kernel_rows, score_saved
from routewise.plans.model_jobs import trainable
from routewise.session import data_work_dir, ensure_checkpoint_dir
from routewise.sources import history as H
from routewise.sources import store, tables

LEDGER_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("psp", T.StringType()), T.StructField("action", T.StringType()),
    T.StructField("model_batch", T.LongType()), T.StructField("n_new", T.LongType()), T.StructField("unseen", T.LongType()),
    T.StructField("rate_gate", T.BooleanType()), T.StructField("probability_gate", T.BooleanType()),
    T.StructField("n", T.LongType()), T.StructField("auc", T.DoubleType()), T.StructField("mean_p", T.DoubleType()),
    T.StructField("observed_rate", T.DoubleType())])


@dataclass
class Outcome:
    """What was decided for a batch, and what the next one starts from."""

    batch: int
    action: str
    model: int | None            # the batch whose models are in force
    n_new: int
    unseen: int                  # attempts since those were fitted
    rate_gate: bool
    probability_gate: bool = False

    def mark(self) -> str:
        return json.dumps({"model": self.model, "unseen": 0 if self.action == "retrained" else self.unseen})


class ModelLedger:
    def __init__(self, spark: SparkSession, base: str, fees: DataFrame, first_snapshot: DataFrame,
                 minimum: int = domain.MIN_NEW_ROWS, threshold: float = domain.DRIFT_THRESHOLD):
        self.spark, self.base, self.fees = spark, base, fees
        self.first_snapshot = first_snapshot
        self.minimum, self.threshold = minimum, threshold
        self.log = RefreshLog(spark, f"{base}/refresh", minimum, threshold)
        self.ledger = f"{base}/ledger"

    def read(self) -> DataFrame:
        return store.read_steps(self.spark, self.ledger, "batch_id", LEDGER_SCHEMA)

    def follow(self, attempts: DataFrame, batches: list[int]) -> None:
        """Decide every batch without an outcome, in order."""
        self.log.apply(attempts, batches)
        gates = {r[0]: (r[1], r[2]) for r in self.log.read().groupBy("batch_id").agg(F.max("n_new"), F.bool_or("drift")).collect()}
        while pending := self._undecided(batches):
            self._advance(pending, gates)

    def _undecided(self, batches: list[int]) -> list[int]:
        return sorted(set(batches) - store.committed_steps(self.spark, self.ledger).keys())

    def _advance(self, pending: list[int], gates: dict[int, tuple[int, bool]]) -> None:
        """Decide the batches up to the next one where a gate opens, and refit there.

        All of them are scored at once, by the models in force.
        """
        decided = {b: s for b, s in store.step_locations(self.spark, self.ledger).items() if b < pending[0]}
        state = json.loads(decided[max(decided)].mark) if decided else {"model": None, "unseen": 0}
        model, unseen = state["model"], state["unseen"]
        outcomes = []
        for b in pending:
            n_new, drift = gates.get(b, (0, False))
            unseen += n_new
            opens = unseen >= self.minimum and (model is None or drift)
            outcomes.append(Outcome(b, "retrained" if opens else "evaluated" if model is not None else "no model", model, n_new, unseen, drift))
            if opens:
                break
        scored = None
        if model is not None:
            scored = self._score(model, [o.batch for o in outcomes]).persist()
            outcomes = self._probability_gates(scored, model, outcomes)
        last = outcomes[-1]
        retrained = self._refit(last) if last.action == "retrained" else None
        closed = [o for o in outcomes if o.action != "retrained"]
        quality = self._quality(scored.where(F.col("batch_id").isin([o.batch for o in closed]))) if scored is not None and closed else None
        self._commit(outcomes, [q for q in (quality, retrained) if q is not None])
        if scored is not None:
            scored.unpersist()

    def _score(self, model: int, batches: list[int]) -> DataFrame:
        rows = H.read_history(self.spark, self.log.history, batches=set(batches))
        params = json.loads(self.spark.read.parquet(self._saved("models", model)).first()["params"])
        return score_saved(kernel_rows(rows, self.fees, ("batch_id",)), params, ("row_id", "psp", "success", "batch_id"))

    def _saved(self, kind: str, batch: int) -> str:
        return store.latest_version(self.spark, f"{self.base}/{kind}/batch={batch}")

    def _probability_gates(self, scored: DataFrame, model: int, outcomes: list[Outcome]) -> list[Outcome]:
        """Cut the outcomes at the first batch up to which some provider's mean
        probability over all its attempts has left that of the snapshot."""
        start = {r["psp"]: (r["success_probability"], r["n"]) for r in self.spark.read.parquet(self._saved("snapshots", model)).collect()}
        sums = {(r[0], r[1]): (r[2], r[3]) for r in scored.groupBy("batch_id", "psp").agg(F.sum("p"), F.count("p")).collect()}
        before = self.read().where((F.col("model_batch") == model) & (F.col("batch_id") != model)) \
            .groupBy("psp").agg(F.sum(F.col("mean_p") * F.col("n")), F.sum("n")).collect()
        totals = {p: [mean * n, n] for p, (mean, n) in start.items()}
        for psp, total, n in before:
            if psp in totals and n:
                totals[psp] = [totals[psp][0] + total, totals[psp][1] + n]
        for i, o in enumerate(outcomes):
            for psp, total in totals.items():
                more = sums.get((o.batch, psp), (0.0, 0))
                total[0], total[1] = total[0] + (more[0] or 0.0), total[1] + more[1]
            o.probability_gate = any(abs(t / n - start[p][0]) > self.threshold for p, (t, n) in totals.items())
            if o.probability_gate and o.unseen >= self.minimum:
                o.action = "retrained"
                return outcomes[:i + 1]
        return outcomes

    def _refit(self, o: Outcome) -> DataFrame | None:
        """Fit on the history up to the batch; save the models and their snapshot."""
        ensure_checkpoint_dir(self.spark)
        rows = kernel_rows(H.read_history(self.spark, self.log.history).where(F.col("batch_id") <= o.batch), self.fees).checkpoint()
        providers, _ = trainable(rows, self.fees)
        if not providers:                                       # the attempts wait for more of their kind
            o.action = "evaluated" if o.model is not None else "no model"
            return None
        split = S.stratified_split(rows, ["psp"], "success", domain.TEST_SHARE, domain.SEED)
        scored, params, inputs = fit_kernel_models(split, providers)
        scored = scored.persist()
        means = scored.groupBy("psp").agg(F.avg("p").alias("success_probability"), F.count("p").alias("n"))
        new = {r["psp"]: r["success_probability"] for r in means.collect()}
        if o.model is None:
            old = {r["psp"]: r["success_probability"] for r in self.first_snapshot.select("psp", "success_probability").collect()}
            o.probability_gate = any(abs(p - old.get(psp, 0.0)) > self.threshold for psp, p in new.items())
        store.write_version(means.withColumn("saved_at", F.localtimestamp()), f"{self.base}/snapshots/batch={o.batch}")
        store.write_version(self.spark.createDataFrame([(json.dumps(params),)], "params string").coalesce(1), f"{self.base}/models/batch={o.batch}")
        o.model = o.batch
        quality = self._quality(scored.where("is_test").withColumn("batch_id", F.lit(o.batch).cast("long")))
        quality = self.spark.createDataFrame(quality.collect(), quality.schema)      # one row for each provider
        scored.unpersist()
        inputs.unpersist()
        return quality

    @staticmethod
    def _quality(scored: DataFrame) -> DataFrame:
        keys = ["batch_id", "psp"]
        stats = scored.groupBy(*keys).agg(F.count("*").alias("n"), F.avg("p").alias("mean_p"), F.avg("success").alias("observed_rate"))
        return stats.join(M.roc_auc(scored, keys).select(*keys, "auc"), keys, "left").select(*keys, "n", "mean_p", "observed_rate", "auc")

    def _commit(self, outcomes: list[Outcome], quality: list[DataFrame]) -> None:
        """One row for each batch and provider seen by then, with the quality on the batch."""
        batches = [o.batch for o in outcomes]
        decided = self.spark.createDataFrame(
            [(o.batch, o.action, o.model, o.unseen, o.rate_gate, o.probability_gate) for o in outcomes],
            "batch_id long, action string, model_batch long, unseen long, rate_gate boolean, probability_gate boolean")
        rows = self.log.read().where(F.col("batch_id").isin(batches)).select("batch_id", "psp", "n_new").join(F.broadcast(decided), "batch_id")
        empty = self.spark.createDataFrame([], "batch_id long, psp string, n long, mean_p double, observed_rate double, auc double")
        for q in quality:
            empty = empty.unionByName(q)
        store.write_steps(rows.join(empty, ["batch_id", "psp"], "left").select(*LEDGER_SCHEMA.names), self.ledger, "batch_id", batches,
                          folders=False, marks={o.batch: o.mark() for o in outcomes})


def refresh_models(spark: SparkSession, data_dir: str, batch: int | None = None, store_dir: str | None = None) -> DataFrame:
    """Take the routing models through every delivery batch, up to ``batch`` if given.

    A batch refits the kernel models on all attempts up to it when at least 100
    attempts are new to them and a gate is open: there are no models yet, a
    provider's success rate moved, or its mean predicted probability left that of
    the snapshot saved with the models.  The first models are compared with the
    given ``prob_snapshot``.  Otherwise the models in force are only evaluated on
    the batch.  Models and snapshots are kept per batch.  Returns the ledger:
    one row per batch and provider.
    """
    attempts = tables.attempts(spark, data_dir)
    ledger = ModelLedger(spark, store_dir or data_work_dir(spark, data_dir, "refresh_models"), tables.fees(spark, data_dir),
                         tables.snapshot(spark, data_dir))
    known = attempts if batch is None else attempts.where(F.col("batch_id") <= batch)
    ledger.follow(attempts, sorted(int(r[0]) for r in known.select("batch_id").distinct().collect()))
    return ledger.read()
