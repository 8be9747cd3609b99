"""Running sums over a sorted column, per group, without a window that
holds a whole group.

A window ``partitionBy(group).orderBy(x)`` sends every row of a group to
one task; with four providers that is four tasks for all the data.  Here
the order column is cut into ranges of about equally many rows, whose borders
come from a quantile sketch, so clustered values are cut as finely as spread
ones.  Range totals (a small table) give each range's offset, and the running
sum is finished inside ranges only.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routewise.operators.dims import broadcast_if_small
from routewise.session import written_once

RANGE_ROWS = 100_000
BORDER_ROWS = 1_000              # rows of each range that its borders are estimated from
MAX_RANGES = 10_000              # beyond RANGE_ROWS times as many rows, ranges grow instead


def with_range(df: DataFrame, order_col: str, range_col: str, range_rows: int | None = None) -> DataFrame:
    """Add a range number that never decreases as ``order_col`` grows.

    Ranges hold about ``range_rows`` rows each; only equal values are never
    cut apart.  ``df`` is read twice, so it should be stored.  The borders of
    large tables come from some of the rows: they settle how evenly the rows are
    dealt, not what is computed from them.
    """
    n = df.count()
    ranges = min(n // (range_rows or RANGE_ROWS) + 1, MAX_RANGES)
    borders = []
    if ranges > 1:
        values = df.select(F.col(order_col).cast("double").alias("x"))
        if n > 2 * ranges * BORDER_ROWS:
            values = values.sample(ranges * BORDER_ROWS / n, seed=0)
        borders = values.approxQuantile("x", [i / ranges for i in range(1, ranges)], 1 / (4 * ranges))
    if not borders:
        return df.withColumn(range_col, F.lit(0.0))
    splits = [-float("inf"), *sorted(set(borders) - {float("inf"), -float("inf")}), float("inf")]
    return Bucketizer(splits=splits, inputCol=order_col, outputCol=range_col, handleInvalid="keep").transform(df)


def running_sums(df: DataFrame, groups: list[str], order_col: str, value_cols: list[str],
                 descending: bool = False, prefix: str = "cum_") -> DataFrame:
    """Add inclusive running sums ``cum_<v>`` of ``value_cols`` per group,
    in ascending (or descending) order of ``order_col``.

    ``df`` must have one row per (group, order value), e.g. after a
    group-by on the score, so that ties are already merged.  It is computed
    and written once.
    """
    b = "_range"
    x = with_range(written_once(df, "running_sums"), order_col, b)
    if descending:
        x = x.withColumn(b, -F.col(b))
    totals = x.groupBy(*groups, b).agg(*[F.sum(v).alias(f"_bt_{v}") for v in value_cols])
    wg = (Window.partitionBy(*groups) if groups else Window.partitionBy()).orderBy(b) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*groups, b, *[F.coalesce(F.sum(f"_bt_{v}").over(wg), F.lit(0)).alias(f"_off_{v}")
                                          for v in value_cols])
    x = x.join(broadcast_if_small(offsets), [*groups, b])
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    wb = Window.partitionBy(*groups, b).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for v in value_cols:
        x = x.withColumn(f"{prefix}{v}", F.col(f"_off_{v}") + F.sum(v).over(wb))
    return x.drop(b, *[f"_off_{v}" for v in value_cols])


def id_ranks(df: DataFrame, id_col: str = "row_id", rank_col: str = "rank") -> DataFrame:
    """1-based rank of each row by a unique integer id, without a global window."""
    r = running_sums(df.withColumn("_one", F.lit(1)), [], id_col, ["_one"])
    return r.withColumnRenamed("cum__one", rank_col).drop("_one")


def values_at(df: DataFrame, col: str, positions: list[int]) -> list:
    """Values of a unique column at 0-based positions in ascending order.

    Only the ranges that hold the positions are sorted.  ``df`` should be stored.
    """
    x = with_range(df.select(col), col, "_range")
    sizes = sorted((r["_range"], r["count"]) for r in x.groupBy("_range").count().collect())
    found = []
    for position in positions:
        for number, size in sizes:
            if position < size:
                found.append(x.where(F.col("_range") == number).orderBy(col).offset(position).first()[0])
                break
            position -= size
    return found
