"""Jobs on raw exported sheets: ingest into typed attempts, and audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routewise.functions.time import minute_floor
from routewise.operators import routing as RO
from routewise.operators.dims import collect_small
from routewise.session import data_work_dir
from routewise.sources import sheets as SH
from routewise.sources import store, tables
from routewise.sources.tables import HISTORY_SCHEMA

ATTEMPT_OUT = ["file_name", "line_no", "tmsp", "country", "amount", "success", "psp", "secured_3d", "card"]
INGEST = "ingest"
REGISTRY_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("file_no", T.LongType()),
                                T.StructField(INGEST, T.LongType())])
_TYPES = {f.name: f for f in HISTORY_SCHEMA.fields}
ATTEMPT_SCHEMA = T.StructType([_TYPES["row_id"], T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
                               *[_TYPES[c] for c in ATTEMPT_OUT[2:]]])


def ingest_sheet_lines(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Parse sheet lines into typed attempts with stable row ids.

    The store holds three tables, committed ingest by ingest: ``registry``
    (file_name, file_no), ``attempts`` (good rows with row_id) and
    ``quarantine`` (blank and bad lines with the reason).  The files of an ingest
    are registered before any of their rows is written, so a run that stopped
    is finished by the next one under the same numbers, whatever files have come
    since.  A file is ingested once; it must stay in place until then.
    Returns the good rows of the files in ``data_dir``.
    """
    base = store_dir or data_work_dir(spark, data_dir, "sheet_ingest")
    lines = tables.sheet_lines(spark, data_dir)
    registry, attempts, quarantine = (f"{base}/{name}" for name in ("registry", "attempts", "quarantine"))
    ingests = store.committed_steps(spark, registry)
    new_files = SH.extend_registry(store.read_steps(spark, registry, INGEST, REGISTRY_SCHEMA), lines)
    if not new_files.isEmpty():
        number = max(ingests, default=-1) + 1
        store.write_steps(new_files.withColumn(INGEST, F.lit(number).cast("long")), registry, INGEST, [number], folders=False)
        ingests = store.committed_steps(spark, registry)
    for table in (quarantine, attempts):
        pending = sorted(ingests.keys() - store.committed_steps(spark, table).keys())
        if pending:
            files = store.read_steps(spark, registry, INGEST, REGISTRY_SCHEMA, steps=set(pending))
            classified = SH.classify_lines(lines.join(files.select("file_name"), "file_name", "left_semi"))
            if table == attempts:
                rows = SH.with_row_ids(classified.where(F.col("status") == "good"), files).select("row_id", *ATTEMPT_OUT, INGEST)
            else:
                rows = (classified.where(F.col("status").isin("blank", "bad")).join(files, "file_name")
                        .select("file_name", "line_no", "line", "reason", INGEST))
            store.write_steps(rows, table, INGEST, pending, folders=False)
    stored = store.read_steps(spark, attempts, INGEST, ATTEMPT_SCHEMA)
    return stored.join(lines.select("file_name").distinct(), "file_name", "left_semi").select(*ATTEMPT_OUT)


def sheet_routing_job(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Parse the exported sheets, merge retries into purchases and route each
    purchase by the linear success models, on the values of its first line.

    The lines go through the store of ``ingest_sheet_lines``, which also keeps
    the quarantine; the routed purchases are a new version below ``routed``.
    """
    base = store_dir or data_work_dir(spark, data_dir, "sheet_routing")
    lines = ingest_sheet_lines(spark, data_dir, f"{base}/ingest")
    first = F.min_by(F.struct("file_name", "line_no", "psp", "tmsp", "secured_3d", "card"),
                     F.struct("file_name", "line_no"))
    purchases = (lines.groupBy(minute_floor("tmsp").alias("minute"), "country", "amount")
                 .agg(first.alias("first"), F.count("*").alias("attempt_count"), F.max("success").alias("success"))
                 .select("minute", "country", "amount", "attempt_count", "success", "first.*"))
    models = RO.load_linear_models(tables.weights(spark, data_dir))
    fee_rows = collect_small(tables.fees(spark, data_dir).select("psp", "priority"), what="psp_fees")
    scores = RO.score_array(models, RO.attempt_inputs())
    routed = RO.route_candidates(purchases.withColumn("candidates", RO.with_priorities(scores, fee_rows)))
    path = store.write_version(routed.select("minute", "country", "amount", "file_name", "line_no", "psp",
                                             "attempt_count", "success", "chosen_psp", "chosen_p"), f"{base}/routed")
    return spark.read.parquet(path)


def sheet_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: header, separator and counts of good, blank, repeated-header and bad lines."""
    return SH.file_audit(SH.classify_lines(tables.sheet_lines(spark, data_dir)))


_CLASSIFIED_SQL = r"""h AS (SELECT file_name, line AS header, CASE WHEN contains(line, ';') THEN ';' ELSE ',' END AS sep
      FROM sheet_lines WHERE line_no = 1),
x AS (SELECT s.file_name, s.line_no, s.line, h.header, h.sep, string_split(s.line, h.sep) AS f,
             string_split(h.header, h.sep) AS names FROM sheet_lines s JOIN h USING (file_name)),
v AS (SELECT *, f[list_position(names, 'tmsp')] AS t_raw, f[list_position(names, 'amount')] AS a_raw,
             f[list_position(names, 'success')] AS s_raw, f[list_position(names, '3D_secured')] AS d_raw,
             f[list_position(names, 'country')] AS country, f[list_position(names, 'PSP')] AS psp,
             f[list_position(names, 'card')] AS card FROM x),
p AS (SELECT *, CASE WHEN regexp_full_match(t_raw, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                     THEN try_strptime(replace(t_raw, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts FROM v),
c AS (SELECT *, CASE WHEN line_no = 1 THEN 'header' WHEN line = header THEN 'repeated_header'
                     WHEN line = '' THEN 'blank'
                     WHEN len(f) <> len(names) OR ts IS NULL OR NOT coalesce(regexp_full_match(a_raw, '-?\d+(\.\d{1,2})?'), false)
                          OR NOT coalesce(s_raw IN ('0', '1'), false) OR NOT coalesce(d_raw IN ('0', '1'), false) THEN 'bad'
                     ELSE 'good' END AS status FROM p)"""

INGESTED_ATTEMPTS_SQL = "WITH " + _CLASSIFIED_SQL + """
SELECT file_name, line_no, CAST(ts AS TIMESTAMP) AS tmsp, country, CAST(a_raw AS DECIMAL(18, 2)) AS amount,
       CAST(s_raw AS INTEGER) AS success, psp, CAST(d_raw AS INTEGER) AS secured_3d, card
FROM c WHERE status = 'good'"""

SHEET_FILE_AUDIT_SQL = "WITH " + _CLASSIFIED_SQL + """
SELECT file_name, max(header) AS header, max(sep) AS separator, count(*) AS lines,
       count(*) FILTER (WHERE status = 'good') AS good, count(*) FILTER (WHERE status = 'blank') AS blank,
       count(*) FILTER (WHERE status = 'repeated_header') AS repeated_headers,
       count(*) FILTER (WHERE status = 'bad') AS bad, min(line_no) FILTER (WHERE status = 'bad') AS first_bad_line
FROM c GROUP BY file_name"""

SHEET_PURCHASES_SQL = "WITH good AS (" + INGESTED_ATTEMPTS_SQL + """)
SELECT date_trunc('minute', tmsp) AS minute, country, amount,
       arg_min(file_name, (file_name, line_no)) AS file_name, arg_min(line_no, (file_name, line_no)) AS line_no,
       arg_min(psp, (file_name, line_no)) AS psp, count(*) AS attempt_count, max(success) AS success
FROM good GROUP BY 1, 2, 3"""
