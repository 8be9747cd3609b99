"""Exact stratified sampling that scales.

Train/test splits and cross-validation folds must meet exact quotas per
stratum (provider and label) and must not depend on partitioning.  Rows
are ordered inside their stratum by a seeded 64-bit hash of ``row_id``.
Ranking a whole stratum in one window would put a third of all rows into
one task, so the rank is computed in two levels: rows are grouped into
hash-prefix buckets, bucket sizes are summed into offsets (a table of at
most strata x buckets rows), and only rows of one bucket share a window.
A split needs no ranks, only the last test row of each stratum, and moves no
rows between tasks.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routewise.operators.dims import broadcast_if_small

BUCKET_BITS = 12  # 4,096 buckets per stratum


def hash_order(seed: int, col: str = "row_id") -> F.Column:
    return F.xxhash64(F.lit(int(seed)), F.col(col))


def _in_buckets(df: DataFrame, seed: int, bucket_bits: int) -> DataFrame:
    """Add each row's hash ``_h`` and the bucket ``_b`` of its leading bits."""
    return df.withColumn("_h", hash_order(seed)).withColumn("_b", F.shiftright(F.col("_h"), 64 - bucket_bits))


def exact_ranks(df: DataFrame, strata: list[str], seed: int, rank_col: str = "_rank",
                bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """Add the 1-based rank of each row inside its stratum, ordered by
    (hash(seed, row_id), row_id).  Strata columns must be non-null."""
    x = _in_buckets(df, seed, bucket_bits)
    sizes = x.groupBy(*strata, "_b").agg(F.count("*").alias("_bn"))
    w = Window.partitionBy(*strata).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*strata, "_b", F.coalesce(F.sum("_bn").over(w), F.lit(0)).alias("_off"))
    x = x.join(broadcast_if_small(offsets), [*strata, "_b"])
    wr = Window.partitionBy(*strata, "_b").orderBy("_h", "row_id")
    return (x.withColumn(rank_col, F.col("_off") + F.row_number().over(wr))
            .drop("_h", "_b", "_off"))


def _fraction(share: float) -> Fraction:
    return Fraction(str(share))


def test_quotas(class_counts: DataFrame, groups: list[str], label: str, test_share: float) -> DataFrame:
    """Test rows per (group, class): ceil(share x n) per group, shared among
    classes by largest remainder, ties to the larger class.

    ``class_counts`` has one row per (group, class) with count ``n_c``; all
    arithmetic is on integers so that 0.3 x 10 gives 3, not 4.
    """
    fr = _fraction(test_share)
    num, den = fr.numerator, fr.denominator
    wg = Window.partitionBy(*groups) if groups else Window.partitionBy()
    x = class_counts.withColumn("_n", F.sum("n_c").over(wg))
    x = x.withColumn("_t", F.floor((F.col("_n") * num + (den - 1)) / den).cast("long"))
    prod = F.col("_t") * F.col("n_c")
    x = (x.withColumn("_base", F.floor(prod / F.col("_n")).cast("long"))
         .withColumn("_rem", F.pmod(prod, F.col("_n"))))
    x = x.withColumn("_extra", F.col("_t") - F.sum("_base").over(wg))
    order = Window.partitionBy(*groups) if groups else Window.partitionBy()
    order = order.orderBy(F.desc("_rem"), F.desc("n_c"), F.col(label))
    x = x.withColumn("_pos", F.row_number().over(order))
    quota = F.col("_base") + F.when(F.col("_pos") <= F.col("_extra"), 1).otherwise(0)
    return x.select(*groups, label, "n_c", quota.cast("long").alias("quota"))


def stratified_split(df: DataFrame, groups: list[str], label: str = "success",
                     test_share: float = 0.3, seed: int = 42) -> DataFrame:
    """Add ``is_test``: an exact, seeded split per group that keeps class shares.

    Membership is a function of the seed and ``row_id`` only.  The test rows of
    a stratum are the first in hash order, so only the bucket in which its quota
    ends is sorted, and each row is compared with the last test row.
    """
    strata = [*groups, label]
    x = _in_buckets(df, seed, BUCKET_BITS)
    sizes = broadcast_if_small(x.groupBy(*strata, "_b").agg(F.count("*").alias("_bn")))
    quotas = test_quotas(sizes.groupBy(*strata).agg(F.sum("_bn").alias("n_c")), groups, label, test_share)
    upto = F.sum("_bn").over(Window.partitionBy(*strata).orderBy("_b"))
    ends = sizes.withColumn("_upto", upto).join(quotas.select(*strata, "quota"), strata) \
        .where((F.col("quota") <= F.col("_upto")) & (F.col("quota") > F.col("_upto") - F.col("_bn"))) \
        .select(*strata, "_b", (F.col("quota") - F.col("_upto") + F.col("_bn")).alias("_place"))
    in_order = F.row_number().over(Window.partitionBy(*strata).orderBy("_h", "row_id"))
    last = x.select(*strata, "_b", "_h", "row_id").join(broadcast_if_small(ends), [*strata, "_b"]) \
        .withColumn("_n", in_order).where(F.col("_n") == F.col("_place")) \
        .select(*strata, F.col("_h").alias("_last_h"), F.col("row_id").alias("_last_id"))
    # Strata without test rows have no last one.
    last = broadcast_if_small(quotas.select(*strata).join(last, strata, "left"))
    is_test = (F.col("_h") < F.col("_last_h")) | ((F.col("_h") == F.col("_last_h")) & (F.col("row_id") <= F.col("_last_id")))
    return (x.join(last, strata).withColumn("is_test", F.coalesce(is_test, F.lit(False)))
            .drop("_h", "_b", "_last_h", "_last_id"))


def assign_folds(df: DataFrame, strata: list[str], k: int = 5, seed: int = 42,
                 fold_col: str = "fold") -> DataFrame:
    """Add a fold number 0..k-1; every stratum's folds differ in size by at most one."""
    ranked = exact_ranks(df, strata, seed)
    return ranked.withColumn(fold_col, F.pmod(F.col("_rank") - 1, F.lit(k)).cast("int")).drop("_rank")


def class_counts(df: DataFrame, fees: DataFrame, label: str = "success") -> DataFrame:
    """Per fee-table provider: rows, rows per class and whether a model can be fitted.

    A class with a single row cannot be stratified, so both classes need at
    least two rows.
    """
    c = df.groupBy("psp").agg(
        F.count("*").alias("n"),
        F.count_if(F.col(label) == 0).alias("n_fail"),
        F.count_if(F.col(label) == 1).alias("n_success"))
    providers = broadcast_if_small(fees.select("psp").distinct())
    out = providers.join(c, "psp", "left").fillna(0, ["n", "n_fail", "n_success"])
    return out.select(
        "psp", "n", "n_fail", "n_success",
        ((F.col("n_fail") > 0).cast("int") + (F.col("n_success") > 0).cast("int")).alias("n_classes"),
        ((F.col("n_fail") >= 2) & (F.col("n_success") >= 2)).alias("trainable"))
