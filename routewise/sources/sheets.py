"""Ingest of exported attempt sheets delivered as raw text lines.

Each file's first line is its header; the separator is ';' when the header
contains one, else ','.  Fields map to columns by header name, so files
with another column order parse alike.  Every line is classified once:

* ``header``   - line 1 of its file
* ``repeated_header`` - a later line equal to the header (skipped)
* ``blank``    - an empty line (quarantined)
* ``good``     - the header's field count, a valid timestamp
  ('yyyy-MM-dd HH:mm:ss' or with 'T'), an amount with at most two
  decimals, success and 3-D Secure flags of 0 or 1
* ``bad``      - anything else (quarantined with the first failed check)

Parsing is pure column expressions on executors; the per-file header is a
small table (one row per file) joined on the file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routewise.operators.dims import broadcast_if_small

# Header names of the export and the attempt column each one fills.
HEADER_TO_COLUMN = {"tmsp": "tmsp", "country": "country", "amount": "amount", "success": "success",
                    "PSP": "psp", "3D_secured": "secured_3d", "card": "card"}

TS_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})$"
AMOUNT_PATTERN = r"^-?\d+(\.\d{1,2})?$"
FLAG_PATTERN = r"^[01]$"

ROW_ID_LINE_BITS = 31  # row_id = file number << 31 | line number


def _field(fields: F.Column, header: F.Column, name: str) -> F.Column:
    pos = F.array_position(header, F.lit(name))
    return F.when(pos > 0, F.get(fields, (pos - 1).cast("int")))


def parse_timestamp(text: F.Column) -> F.Column:
    """Strict wall-clock timestamp; null when the text or the date is invalid."""
    part = [F.regexp_extract(text, TS_PATTERN, i).cast("int") for i in range(1, 7)]
    ok = text.rlike(TS_PATTERN) & (part[3] < 24) & (part[4] < 60) & (part[5] < 60)
    return F.when(ok, F.try_make_timestamp_ntz(*part))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its file's header, separator, status, reason and
    typed attempt columns (null unless the line is good)."""
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name", F.col("line").alias("header"))
    headers = headers.withColumn("separator", F.when(F.instr("header", ";") > 0, F.lit(";")).otherwise(F.lit(",")))
    headers = headers.withColumn("_names", F.split("header", F.col("separator"), -1))
    x = lines.join(broadcast_if_small(headers), "file_name", "left")
    fields = F.split(F.col("line"), F.col("separator"), -1)
    x = x.withColumn("_fields", fields)
    names = F.col("_names")
    raw = {col: _field(F.col("_fields"), names, hdr) for hdr, col in HEADER_TO_COLUMN.items()}
    ts = parse_timestamp(raw["tmsp"])
    amount_ok = raw["amount"].rlike(AMOUNT_PATTERN) & raw["amount"].try_cast("decimal(18,2)").isNotNull()
    reason = (F.when(F.col("line_no") == 1, F.lit(None))
              .when(F.col("line") == F.col("header"), F.lit(None))
              .when(F.col("line") == "", F.lit("blank"))
              .when(F.size("_fields") != F.size(names), F.lit("field_count"))
              .when(ts.isNull(), F.lit("bad_timestamp"))
              .when(~F.coalesce(amount_ok, F.lit(False)), F.lit("bad_amount"))
              .when(~F.coalesce(raw["success"].rlike(FLAG_PATTERN), F.lit(False)), F.lit("bad_success"))
              .when(~F.coalesce(raw["secured_3d"].rlike(FLAG_PATTERN), F.lit(False)), F.lit("bad_3d_secured")))
    status = (F.when(F.col("line_no") == 1, F.lit("header"))
              .when(F.col("line") == F.col("header"), F.lit("repeated_header"))
              .when(F.col("line") == "", F.lit("blank"))
              .when(reason.isNotNull(), F.lit("bad"))
              .otherwise(F.lit("good")))
    x = x.withColumn("status", status).withColumn("reason", reason)
    good = F.col("status") == "good"
    return x.select(
        "file_name", "line_no", "line", "header", "separator", "status", "reason",
        F.when(good, ts).alias("tmsp"),
        F.when(good, raw["country"]).alias("country"),
        F.when(good, raw["amount"].try_cast("decimal(18,2)")).alias("amount"),
        F.when(good, raw["success"].cast("int")).alias("success"),
        F.when(good, raw["psp"]).alias("psp"),
        F.when(good, raw["secured_3d"].cast("int")).alias("secured_3d"),
        F.when(good, raw["card"]).alias("card"))


def file_audit(classified: DataFrame) -> DataFrame:
    """Per file: header layout and how many lines were read, skipped or rejected."""
    st = F.col("status")
    return classified.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("header"))).alias("header"),
        F.max(F.when(F.col("line_no") == 1, F.col("separator"))).alias("separator"),
        F.count("*").alias("lines"),
        F.count_if(st == "good").alias("good"),
        F.count_if(st == "blank").alias("blank"),
        F.count_if(st == "repeated_header").alias("repeated_headers"),
        F.count_if(st == "bad").alias("bad"),
        F.min(F.when(st == "bad", F.col("line_no"))).alias("first_bad_line"))


def with_row_ids(good: DataFrame, registry: DataFrame) -> DataFrame:
    """row_id from the file's registered number and the line number: file
    order, then line order, stable across reruns."""
    return (good.join(broadcast_if_small(registry), "file_name")
            .withColumn("row_id", F.shiftleft(F.col("file_no"), ROW_ID_LINE_BITS) + F.col("line_no"))
            .drop("file_no"))


def extend_registry(registry: DataFrame | None, file_names: DataFrame) -> DataFrame:
    """Registry rows (file_name, file_no) for files not yet registered.

    New files get numbers after the largest registered one, in name order.
    The file list is one row per file.
    """
    names = file_names.select("file_name").distinct()
    start = 0
    if registry is not None:
        names = names.join(registry, "file_name", "left_anti")
        start = registry.agg(F.coalesce(F.max("file_no"), F.lit(-1))).first()[0] + 1
    w = Window.orderBy("file_name")
    return names.select("file_name", (F.row_number().over(w) - 1 + F.lit(start)).cast("long").alias("file_no"))
