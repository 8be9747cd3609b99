"""Evaluation of success scores: confusion counts, exact ROC area, PR
curve, per-class report, calibration.

Every operator takes grouping columns, so one job evaluates every provider
(or fold, or candidate model) at once.  Inputs are scored rows with a 0/1
``label`` column and a score ``p``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise.functions.numbers import count_where, ratio_or_null, ratio_or_zero
from routewise.operators.prefix import running_sums

ALL = "ALL"


def confusion(scored: DataFrame, groups: list[str], label: str = "success", p: str = "p",
              threshold: float = 0.5, inclusive: bool = True) -> DataFrame:
    pred = (F.col(p) >= threshold) if inclusive else (F.col(p) > threshold)
    y = F.col(label) == 1
    aggs = [F.count("*").alias("n"),
            count_where(~pred & ~y).alias("tn"), count_where(pred & ~y).alias("fp"),
            count_where(~pred & y).alias("fn"), count_where(pred & y).alias("tp")]
    return scored.groupBy(*groups).agg(*aggs) if groups else scored.agg(*aggs)


def with_rates(conf: DataFrame) -> DataFrame:
    tp, tn, fp, fn = (F.col(c) for c in ("tp", "tn", "fp", "fn"))
    return conf.select("*",
                       ratio_or_zero(tp + tn, F.col("n")).alias("accuracy"),
                       ratio_or_zero(tp, tp + fp).alias("precision"),
                       ratio_or_zero(tp, tp + fn).alias("recall"),
                       ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1"))


def score_counts(scored: DataFrame, groups: list[str], label: str = "success", p: str = "p",
                 weight: str | None = None, totals: bool = False) -> DataFrame:
    """Positives and negatives per (group, distinct score); ``weight`` names
    the number of rows that one row stands for.  ``totals`` adds the rows and
    the sum of their labels, whatever the labels are."""
    n = F.col(weight).cast("long") if weight else F.lit(1)
    aggs = [F.sum(F.when(F.col(label) == y, n).otherwise(0)).alias(name) for name, y in (("pos", 1), ("neg", 0))]
    if totals:
        aggs += [F.sum(n).alias("rows"), F.sum(F.col(label) * n).alias("labels")]
    return scored.groupBy(*groups, p).agg(*aggs)


def add_all_group(counts: DataFrame, group: str, p: str = "p", label: str = ALL) -> DataFrame:
    """Append an overall group to per-group score counts (merged by score)."""
    overall = counts.groupBy(p).agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    return counts.unionByName(overall.withColumn(group, F.lit(label)))


def auc_from_counts(counts: DataFrame, groups: list[str], p: str = "p", totals: bool = False) -> DataFrame:
    """Exact ROC area per group from (group, score, pos, neg) rows.

    AUC = sum over scores of pos x (negatives scored lower + half the
    negatives with the same score) / (P x N); 0.5 when a class is empty.
    Counts with ``totals`` also give each group's rows, mean score and
    observed rate.
    """
    r = running_sums(counts, groups, p, ["neg"])
    below = F.col("cum_neg") - F.col("neg")
    agg = [F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
           F.sum(F.col("pos").cast("double") * (below.cast("double") + F.col("neg") / 2.0)).alias("_u")]
    if totals:
        agg += [F.sum("rows").alias("n"), ratio_or_null(F.sum(F.col(p) * F.col("rows")), F.sum("rows")).alias("mean_p"),
                ratio_or_null(F.sum("labels"), F.sum("rows")).alias("observed_rate")]
    g = r.groupBy(*groups).agg(*agg) if groups else r.agg(*agg)
    pn = F.col("n_pos").cast("double") * F.col("n_neg").cast("double")
    return g.select(*groups, F.col("n_pos").cast("long").alias("n_pos"), F.col("n_neg").cast("long").alias("n_neg"),
                    F.when(pn == 0, F.lit(0.5)).otherwise(F.col("_u") / pn).alias("auc"),
                    *(["n", "mean_p", "observed_rate"] if totals else []))


def roc_auc(scored: DataFrame, groups: list[str], label: str = "success", p: str = "p",
            weight: str | None = None, totals: bool = False) -> DataFrame:
    """Exact ROC area per group; with ``totals`` also its rows, mean score and
    observed rate, from the same pass over ``scored``."""
    return auc_from_counts(score_counts(scored, groups, label, p, weight, totals), groups, p, totals)


def holdout_quality(scored: DataFrame, groups: list[str]) -> DataFrame:
    """Rows, confusion counts, accuracy, exact ROC area and mean probability per group."""
    conf = with_rates(confusion(scored, groups)).select(*groups, "n", "tn", "fp", "fn", "tp", "accuracy")
    means = scored.groupBy(*groups).agg(F.avg("p").alias("mean_p"), F.avg("success").alias("observed_rate"))
    return conf.join(roc_auc(scored, groups).select(*groups, "auc"), groups).join(means, groups)


def pr_curve(scored: DataFrame, groups: list[str], label: str = "success", p: str = "p") -> DataFrame:
    """One (threshold, precision, recall) point per distinct score per group
    with at least one positive, plus the end point (null, 1, 0)."""
    counts = score_counts(scored, groups, label, p).withColumn("n_c", F.col("pos") + F.col("neg"))
    r = running_sums(counts, groups, p, ["pos", "n_c"], descending=True)
    totals = counts.groupBy(*groups).agg(F.sum("pos").alias("_P"))
    r = r.join(totals, groups).where(F.col("_P") > 0)
    points = r.select(*groups, F.col(p).alias("threshold"),
                      (F.col("cum_pos") / F.col("cum_n_c")).alias("precision"),
                      (F.col("cum_pos") / F.col("_P")).alias("recall"))
    ends = totals.where(F.col("_P") > 0).select(*groups, F.lit(None).cast("double").alias("threshold"),
                                                 F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return points.unionByName(ends)


def classification_report(conf: DataFrame, groups: list[str]) -> DataFrame:
    """Per-class precision, recall, F1 and support plus accuracy, macro and
    weighted averages, from confusion counts."""
    tp, tn, fp, fn, n = (F.col(c) for c in ("tp", "tn", "fp", "fn", "n"))

    def prf(correct, predicted, true):
        prec = ratio_or_zero(correct, predicted)
        rec = ratio_or_zero(correct, true)
        f1 = ratio_or_zero(2 * prec * rec, prec + rec)
        return prec, rec, f1

    p0, r0, f0 = prf(tn, tn + fn, tn + fp)
    p1, r1, f1 = prf(tp, tp + fp, tp + fn)
    s0, s1 = tn + fp, tp + fn
    acc = ratio_or_zero(tp + tn, n)
    w0 = ratio_or_zero(s0, n)
    w1 = ratio_or_zero(s1, n)

    def row(lbl, a, b, c, s):
        return F.struct(F.lit(lbl).alias("label"), a.alias("precision"), b.alias("recall"), c.alias("f1"),
                        s.cast("long").alias("support"))

    rows = F.array(
        row("0", p0, r0, f0, s0), row("1", p1, r1, f1, s1), row("accuracy", acc, acc, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f0 * w0 + f1 * w1, n))
    return conf.select(*groups, F.inline(rows))


def calibration_bins(scored: DataFrame, groups: list[str], label: str = "success", p: str = "p",
                     bins: int = 10) -> DataFrame:
    b = F.least(F.floor(F.col(p) * bins), F.lit(bins - 1)).cast("int")
    g = scored.groupBy(*groups, b.alias("bin")).agg(
        F.count("*").alias("n"), F.avg(p).alias("mean_p"), F.avg(label).alias("observed_rate"))
    return g.withColumn("gap", F.col("observed_rate") - F.col("mean_p"))
