"""Attempt-level cleaning: one row per attempt, replays and quarantine.

A delivery batch can resend an attempt with the same ``row_id``, in the
same batch (an exact copy) or in a later one.  Every analysis uses the
first delivered copy: the one with the smallest ``batch_id``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routewise.functions.numbers import count_where
from routewise.operators.dims import broadcast_if_small


def first_deliveries(attempts: DataFrame) -> DataFrame:
    """One row per ``row_id``: the copy from the smallest ``batch_id``.

    Planned as a ``row_number() = 1`` window, which Spark runs with a
    partial group limit before the shuffle on ``row_id`` (a near-unique
    key, so the shuffle is even).  Copies within one batch are identical.
    """
    w = Window.partitionBy("row_id").orderBy("batch_id")
    return (attempts.withColumn("_delivery", F.row_number().over(w))
            .where(F.col("_delivery") == 1).drop("_delivery"))


def drop_nulls(df: DataFrame, *cols: str) -> DataFrame:
    cond = None
    for c in cols:
        e = F.col(c).isNotNull()
        cond = e if cond is None else cond & e
    return df if cond is None else df.where(cond)


def with_file_order(attempts: DataFrame) -> DataFrame:
    """Add ``_pos``: the delivery position of each row, ordered by batch,
    then file, then row within the file.

    The position comes from the Parquet scan's hidden metadata; a frame
    that is not a plain file scan falls back to the batch and a row id that
    is unique but not tied to file order.
    """
    try:
        return attempts.withColumn("_pos", F.struct(
            F.col("batch_id"), F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row")))
    except AnalysisException:
        return attempts.withColumn("_pos", F.struct(
            F.col("batch_id"), F.lit("").alias("file"), F.monotonically_increasing_id().alias("row")))


def with_repeat_flag(attempts: DataFrame) -> DataFrame:
    """Add ``repeat``: true for every copy of a row_id after its first.

    The first position per row_id is an aggregation (partial sums before
    the shuffle, so a row_id sent a billion times is still one small
    group), joined back on row_id; a hot row_id on the large side of that
    join is split by adaptive skew-join handling.
    """
    x = with_file_order(attempts)
    firsts = x.groupBy(F.col("row_id").alias("_first_id")).agg(F.min("_pos").alias("_first_pos"))
    x = x.join(firsts, x["row_id"].eqNullSafe(firsts["_first_id"]))
    return x.withColumn("repeat", F.col("_pos") != F.col("_first_pos")).drop("_pos", "_first_pos", "_first_id")


REASONS = ["null_key", "null_label", "unknown_psp", "repeat"]


def validation_reasons(attempts: DataFrame, fees: DataFrame) -> DataFrame:
    """Every input row with the first reason that makes it unusable.

    Order of checks: null key column, null label, unknown provider (exact
    match on the fee table), repeat of an earlier delivery (smaller batch,
    or the same batch and earlier in the file).  ``reason`` is null for
    clean rows.  Values are compared as stored.
    """
    known = fees.select(F.col("psp").alias("_known_psp")).distinct()
    known = broadcast_if_small(known)
    x = with_repeat_flag(attempts)
    x = x.join(known, x["psp"] == known["_known_psp"], "left")
    reason = (F.when(F.col("tmsp").isNull() | F.col("country").isNull() | F.col("amount").isNull(), "null_key")
              .when(F.col("success").isNull(), "null_label")
              .when(F.col("_known_psp").isNull(), "unknown_psp")
              .when(F.col("repeat"), "repeat"))
    return x.withColumn("reason", reason).drop("_known_psp", "repeat")


REPEATED_IDS = 2_000_000         # row_ids with several copies that every task may hold
REPLAY_CONTENT = ["tmsp", "country", "amount", "success", "psp", "secured_3d", "card"]


def replay_summary(attempts: DataFrame) -> DataFrame:
    """Per batch: rows, repeats and whether every repeat equals its first copy.

    Copies are ordered by batch, then file order; a repeat is any copy
    after the first.  A repeat counts as same-batch when the copy just
    before it is in the same batch: in a row_id's first batch every copy
    but the first is such a repeat, in a later batch every copy but the
    first of that batch.  Everything therefore follows from per (row_id,
    batch) counts and content bounds plus the first copy per row_id: two
    aggregations that combine partially, so no group of copies, however
    large, reaches one task.  Only row_ids with several copies go through them;
    they are found by their number alone.
    """
    content = F.struct(*REPLAY_CONTENT)
    several = attempts.groupBy(F.col("row_id").alias("_id")).agg(F.count("*").alias("_n")).where("_n > 1").select("_id")
    several = broadcast_if_small(several, REPEATED_IDS)
    x = with_file_order(attempts)
    x = x.join(several, x["row_id"].eqNullSafe(several["_id"]), "left_semi")
    per_batch = x.groupBy("row_id", "batch_id").agg(
        F.count("*").alias("_c"), F.min(content).alias("_lo"), F.max(content).alias("_hi"))
    per_id = x.groupBy("row_id").agg(F.min("batch_id").alias("_first_batch"),
                                    F.min_by(content, F.col("_pos")).alias("_first"))
    j = per_batch.join(per_id, per_batch["row_id"].eqNullSafe(per_id["row_id"]))
    is_first = F.col("batch_id").eqNullSafe(F.col("_first_batch"))
    repeats = F.col("_c") - is_first.cast("long")
    same = F.col("_lo").eqNullSafe(F.col("_hi")) & F.col("_lo").eqNullSafe(F.col("_first"))
    j = j.select("batch_id", "_c", repeats.alias("_r"), is_first.alias("_is_first"), same.alias("_same"))
    repeated = j.groupBy(F.col("batch_id").alias("_batch")).agg(
        F.sum("_r").alias("n_repeats"),
        F.sum(F.col("_c") - 1).alias("n_same_batch"),
        count_where(~F.col("_is_first")).alias("n_from_earlier"),
        F.bool_and(F.when(F.col("_r") > 0, F.col("_same"))).alias("consistent"))
    rows = attempts.groupBy("batch_id").agg(F.count("*").alias("n_rows"))
    out = rows.join(repeated, rows["batch_id"].eqNullSafe(repeated["_batch"]), "left").drop("_batch")
    return out.fillna(0, ["n_repeats", "n_same_batch", "n_from_earlier"]).fillna(True, ["consistent"])


def batch_volume(attempts: DataFrame, minimum_new: int = 100) -> DataFrame:
    """Rows, new row_ids and running total of row_ids per delivery batch."""
    per_batch = attempts.groupBy("batch_id").agg(F.count("*").alias("n_rows"))
    first_batch = attempts.groupBy("row_id").agg(F.min("batch_id").alias("batch_id"))
    new = first_batch.groupBy("batch_id").agg(F.count("*").alias("n_new"))
    out = per_batch.join(new, "batch_id", "left").fillna(0, ["n_new"])
    # Running total over the batch list: one row per batch, small.
    w = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (out.withColumn("n_total", F.sum("n_new").over(w))
            .withColumn("enough", F.col("n_new") >= F.lit(minimum_new))
            .select("batch_id", "n_rows", "n_new", "n_total", "enough"))
