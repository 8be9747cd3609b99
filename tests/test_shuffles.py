"""Stored tables are kept up with few shuffles of the attempts."""

from pyspark.sql import functions as F
from routewise.operators import sampling as S
from routewise.sources import tables


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_split_moves_no_rows(spark):
    rows = spark.range(5_000).select(F.col("id").alias("row_id"), (F.col("id") % 3).cast("string").alias("psp"),
                                     (F.col("id") % 7 < 2).cast("int").alias("success"))
    split = S.stratified_split(rows, ["psp"], "success", 0.3, 42)
    assert shuffles(split) == 0
    ranked = S.exact_ranks(split, ["psp", "success"], 42)
    last = ranked.groupBy("psp", "success").agg(F.max(F.when(F.col("is_test"), F.col("_rank"))).alias("last"),
                                                F.count_if("is_test").alias("n"))
    # 30% of 1,667, 1,667 and 1,666 rows, each rounded up.
    assert last.where("last = n").count() == 6 and last.agg(F.sum("n")).first()[0] == 501 + 501 + 500
