"""Small dimension tables (fees, weights, vocabularies).

A dimension is broadcast only after its size is checked: the check fetches
at most ``max_rows + 1`` rows, and when they fit, those fetched rows are
what is broadcast, so the table is computed once.  Beyond the bound the
table is returned as it is and the planner (with adaptive execution)
chooses the join strategy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 100_000


def local_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame | None:
    """``df`` computed once and held as a local table, or None when it has
    more than ``max_rows`` rows.

    The rows travel as Arrow batches.  A later plan that joins the local
    table does not compute ``df`` (an aggregate of a large input) again.
    """
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        return None
    return df.sparkSession.createDataFrame(table, schema=df.schema)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """A broadcast copy of ``df`` when it has at most ``max_rows`` rows, else
    ``df`` itself (the planner, with adaptive execution, then picks the join)."""
    local = local_if_small(df, max_rows)
    return F.broadcast(local) if local is not None else df


def collect_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, what: str = "table") -> list:
    """Collect a table that must be small (model parameters, fee rows)."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; it cannot be used as a parameter table")
    return rows


TOP_K_LIMIT = 100_000


def row_at(df: DataFrame, order_col: str, position: int, parts: int | None = None,
           top_k_limit: int = TOP_K_LIMIT) -> DataFrame:
    """The row at a 0-based position in ``order_col`` order (empty if past the end).

    Small positions use a top-k (each task keeps at most position + 1
    rows).  Large positions range-partition the rows by ``order_col``,
    checkpoint that layout (so that the counting job and the picking job
    see the same partitions), count rows per partition (one number per
    partition reaches the driver) and number rows inside the one partition
    that holds the position.
    """
    if position < 0:
        raise ValueError("position must be >= 0")
    if position < top_k_limit:
        return df.orderBy(order_col).offset(position).limit(1)
    spark = df.sparkSession
    from routewise.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(spark)
    n = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, order_col).sortWithinPartitions(order_col)
              .withColumn("_part", F.spark_partition_id()).checkpoint())
    counts = sorted((r["_part"], r["n"]) for r in ranged.groupBy("_part").agg(F.count("*").alias("n")).collect())
    before = 0
    for part, size in counts:
        if position < before + size:
            w = Window.partitionBy("_part").orderBy(order_col)
            inside = ranged.where(F.col("_part") == part).withColumn("_k", F.row_number().over(w))
            return inside.where(F.col("_k") == position - before + 1).drop("_part", "_k")
        before += size
    return ranged.limit(0).drop("_part")
