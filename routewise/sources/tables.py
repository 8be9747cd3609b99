"""Access to the stored tables of a data folder.

Every table is one Parquet file (or folder) named after the table.  Readers
are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ATTEMPTS = "payment_attempts"
SCORES = "provider_scores"
REQUESTS = "routing_requests"
SHEET_LINES = "sheet_lines"
FEES = "psp_fees"
WEIGHTS = "score_weights"
SNAPSHOT = "prob_snapshot"

ATTEMPT_COLUMNS = ["row_id", "tmsp", "country", "amount", "success", "psp",
                   "secured_3d", "card"]

ATTEMPT_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("tmsp", T.TimestampNTZType()),
    T.StructField("country", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("success", T.IntegerType()),
    T.StructField("psp", T.StringType()),
    T.StructField("secured_3d", T.IntegerType()),
    T.StructField("card", T.StringType()),
])

HISTORY_SCHEMA = T.StructType(ATTEMPT_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("psp", T.StringType()),
    T.StructField("success_probability", T.DoubleType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ATTEMPTS)


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SCORES)


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REQUESTS)


def sheet_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SHEET_LINES)


def fees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEES)


def weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WEIGHTS)


def snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SNAPSHOT)
