"""Purchases: retries merged on (minute, country, amount).

A purchase is retried up to three times within seconds, possibly through
another provider.  Attempts that share the minute (timestamp rounded down),
the country and the amount form one purchase.  "First" means file order
(smallest ``row_id``), not time.  Country and amount are compared as
stored.  A retry that crosses a minute boundary becomes its own purchase,
and unrelated equal payments in one minute merge: these are the known
limits of the key (see :func:`cross_minute_report`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routewise.functions.numbers import count_where
from routewise.functions.time import group_key, minute_floor
from routewise.operators.attempts import drop_nulls, first_deliveries
from routewise.operators.dims import broadcast_if_small

KEY = ["minute", "country", "amount"]


def first_non_null(col: str) -> F.Column:
    """First non-null value of a column in row_id order (null if all null)."""
    return F.min_by(F.col(col), F.when(F.col(col).isNotNull(), F.col("row_id")))


def purchase_attempts(attempts: DataFrame) -> DataFrame:
    """First deliveries with a usable key and label, plus the minute."""
    a = drop_nulls(first_deliveries(attempts), "tmsp", "country", "amount", "success")
    return a.withColumn("minute", minute_floor("tmsp"))


def collapse(keyed: DataFrame, extra_aggs: list | None = None) -> DataFrame:
    """One row per purchase key from attempts that carry ``minute``.

    A single aggregation with map-side partial aggregation; the key holds
    the minute, so even the hottest amount spreads over many groups.
    """
    aggs = [
        F.min("row_id").alias("first_row_id"),
        F.count("*").alias("attempt_count"),
        F.max("success").alias("success"),
        first_non_null("psp").alias("psp"),
        first_non_null("secured_3d").alias("secured_3d"),
        first_non_null("card").alias("card"),
    ]
    return keyed.groupBy(*KEY).agg(*(aggs + list(extra_aggs or [])))


def collapse_attempts(attempts: DataFrame) -> DataFrame:
    return collapse(purchase_attempts(attempts)).select(
        "minute", "country", "amount", "first_row_id", "attempt_count", "success",
        "psp", "secured_3d", "card")


def attempt_counts(attempts: DataFrame) -> DataFrame:
    """Group size of each attempt's (minute, country, amount) key.

    The sizes are an aggregation (partial counts before the shuffle) joined
    back on the key, rather than a window: a window would hold a hot key's
    rows in one task, while the join's large side is split by adaptive
    skew-join handling.
    """
    a = drop_nulls(first_deliveries(attempts), "tmsp", "country", "amount")
    a = a.withColumn("minute", minute_floor("tmsp"))
    sizes = a.groupBy(*KEY).agg(F.count("*").alias("attempt_count"))
    return a.join(sizes, KEY).select("row_id", "minute", group_key("minute", "country", "amount").alias("group_key"),
                                     "attempt_count")


def attempt_numbers(attempts: DataFrame) -> DataFrame:
    """Running number of attempts sharing the exact timestamp, country and amount."""
    a = drop_nulls(first_deliveries(attempts), "tmsp", "country", "amount")
    return with_attempt_number(a).select("row_id", "attempt_number")


EXACT_KEY = ["tmsp", "country", "amount"]

# Keys with more attempts than this are numbered in row_id slices.
HOT_KEY_ROWS = 100_000


def with_attempt_number(a: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Add ``attempt_number``: 1, 2, ... in row_id order within rows that
    share the exact timestamp, country and amount (non-null key columns,
    unique row_id).

    Ordinary keys hold a few rows and are numbered by a window.  A key with
    more than ``hot_rows`` rows is numbered in two levels, so no task holds
    more than ``hot_rows`` of its rows: its row_ids are cut into slices of
    ``hot_rows`` consecutive ids, slice sizes give each slice's offset (a
    table of at most rows / hot_rows entries per hot key), and the window
    runs inside slices only.  Hot keys are found first by one
    partial-aggregated count; when there are none, the plan is the plain
    window alone.
    """
    from routewise.operators.dims import MAX_BROADCAST_ROWS
    sizes = a.groupBy(*EXACT_KEY).agg(F.count("*").alias("_n"))
    hot_keys = sizes.where(F.col("_n") > hot_rows).select(*EXACT_KEY)
    found = hot_keys.limit(MAX_BROADCAST_ROWS + 1).collect()
    by_key = Window.partitionBy(*EXACT_KEY).orderBy("row_id")
    if not found:
        return a.withColumn("attempt_number", F.row_number().over(by_key).cast("long"))
    if len(found) <= MAX_BROADCAST_ROWS:
        hot = F.broadcast(a.sparkSession.createDataFrame(found, hot_keys.schema))
    else:
        hot = hot_keys
    cold = a.join(hot, EXACT_KEY, "left_anti").withColumn(
        "attempt_number", F.row_number().over(by_key).cast("long"))
    warm = a.join(hot, EXACT_KEY, "left_semi").withColumn("_slice", F.floor(F.col("row_id") / F.lit(hot_rows)))
    slices = warm.groupBy(*EXACT_KEY, "_slice").agg(F.count("*").alias("_sn"))
    before = Window.partitionBy(*EXACT_KEY).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(*EXACT_KEY, "_slice", F.coalesce(F.sum("_sn").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(*EXACT_KEY, "_slice").orderBy("row_id")
    warm = (warm.join(broadcast_if_small(offsets), [*EXACT_KEY, "_slice"])
            .withColumn("attempt_number", (F.col("_off") + F.row_number().over(inside)).cast("long"))
            .drop("_slice", "_off"))
    return cold.unionByName(warm)


def first_provider_summary(attempts: DataFrame, fees: DataFrame) -> DataFrame:
    """Purchases per first provider with successes, attempts and fees."""
    f = broadcast_if_small(fees.select("psp", "success_fee", "failure_fee"))
    a = purchase_attempts(attempts)
    a = (a.join(f.withColumnRenamed("psp", "_fee_psp"), a["psp"] == F.col("_fee_psp"), "left")
         .withColumn("_fee", F.when(F.col("success") == 1, F.col("success_fee")).otherwise(F.col("failure_fee")))
         .withColumn("_unknown", F.col("_fee_psp").isNull()))
    p = collapse(a, [F.sum(F.coalesce(F.col("_fee"), F.lit(0.0))).alias("fees"),
                     count_where(F.col("_unknown")).alias("unknown_fee_attempts")])
    return (p.groupBy("psp").agg(
        F.count("*").alias("purchases"),
        count_where(F.col("success") == 1).alias("successful_purchases"),
        F.sum("attempt_count").alias("attempts"),
        F.sum("fees").cast("double").alias("fees"),
        F.sum("unknown_fee_attempts").alias("unknown_fee_attempts")))


def retry_recovery(attempts: DataFrame) -> DataFrame:
    """Which provider rescues a purchase whose first attempt failed."""
    a = purchase_attempts(attempts)
    first = F.min_by(F.struct("success", "psp"), F.col("row_id"))
    rescue = F.min_by(F.col("psp"), F.when(F.col("success") == 1, F.col("row_id")))
    p = (a.groupBy(*KEY).agg(first.alias("_first"), F.min("row_id").alias("_first_row"),
                            F.min_by("row_id", F.when(F.col("success") == 1, F.col("row_id"))).alias("_ok_row"),
                            rescue.alias("_rescue_psp"), F.count("*").alias("attempt_count"))
         .where(F.col("_first.success") == 0)
         .select(F.col("_first.psp").alias("first_psp"),
                 F.when(F.col("_ok_row") > F.col("_first_row"), F.col("_rescue_psp")).alias("rescue_psp"),
                 "attempt_count"))
    counts = p.groupBy("first_psp", "rescue_psp").agg(
        F.count("*").alias("purchases"), F.avg("attempt_count").alias("mean_attempts"))
    w = Window.partitionBy("first_psp")
    return counts.select("first_psp", "rescue_psp", "purchases",
                         (F.col("purchases") / F.sum("purchases").over(w)).alias("share"),
                         "mean_attempts")
