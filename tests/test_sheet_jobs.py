import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routewise.plans import sheet_jobs as J
from routewise.session import fresh_dir
from routewise.sources import store
from tests.oracle import assert_same, duck

QUARANTINE = T.StructType([T.StructField(c, t()) for c, t in (
    ("file_name", T.StringType), ("line_no", T.LongType), ("line", T.StringType), ("reason", T.StringType))])


def test_ingest_matches_sql_and_is_idempotent(spark, data_dir):
    where = fresh_dir(spark, "test_ingest")
    first = J.ingest_sheet_lines(spark, data_dir, store_dir=where)
    assert_same(first, duck(data_dir), J.INGESTED_ATTEMPTS_SQL)
    ids1 = sorted(r.row_id for r in spark.read.parquet(where + "/attempts").select("row_id").collect())
    J.ingest_sheet_lines(spark, data_dir, store_dir=where)
    ids2 = sorted(r.row_id for r in spark.read.parquet(where + "/attempts").select("row_id").collect())
    assert ids1 == ids2 and len(ids1) == len(set(ids1))


def test_file_audit_matches_sql(spark, data_dir):
    assert_same(J.sheet_file_audit(spark, data_dir), duck(data_dir), J.SHEET_FILE_AUDIT_SQL)


def test_every_line_counted_once(spark, data_dir):
    audit = J.sheet_file_audit(spark, data_dir)
    bad = audit.where(F.col("good") + F.col("blank") + F.col("repeated_headers") + F.col("bad") + 1 != F.col("lines"))
    assert bad.count() == 0


def test_hand_lines(spark):
    # Made-up sheet lines for the test: a ';' file with reordered columns.
    rows = [("f.csv", 1, "country;tmsp;amount;PSP;success;card;3D_secured"),
            ("f.csv", 2, " GERMANY ;2025-01-05T10:00:00;19.99;UK_Card;1;Visa;0"),
            ("f.csv", 3, "Austria;2025-02-30 10:00:00;5.00;UK_Card;1;Visa;0"),
            ("f.csv", 4, "Austria;2025-02-03 10:00:00;n/a;UK_Card;1;Visa;0"),
            ("f.csv", 5, "Austria;2025-02-03 10:00:00;5.001;UK_Card;1;Visa;0"),
            ("f.csv", 6, "Austria;2025-02-03 10:00:00;5.5;UK_Card;;Visa;0"),
            ("f.csv", 7, ""),
            ("f.csv", 8, "country;tmsp;amount;PSP;success;card;3D_secured"),
            ("f.csv", 9, "Austria;2025-02-03 10:00:00;5.5;UK_Card;0;Visa")]
    from routewise.sources.sheets import classify_lines
    out = {r.line_no: r for r in classify_lines(spark.createDataFrame(rows, "file_name string, line_no long, line string")).collect()}
    assert [out[i].status for i in range(1, 10)] == ["header", "good", "bad", "bad", "bad", "bad", "blank",
                                                     "repeated_header", "bad"]
    assert out[2].country == " GERMANY " and str(out[2].amount) == "19.99" and out[2].tmsp.day == 5


def test_oversized_amount_is_quarantined(spark):
    # Sheet lines made up for this test.
    from routewise.sources.sheets import classify_lines
    header = "tmsp,country,amount,success,PSP,3D_secured,card"
    lines = [("f", 1, header), ("f", 2, "2025-01-01 10:00:00,Austria," + "9" * 20 + ",1,UK_Card,0,Visa")]
    rows = classify_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string")).collect()
    assert {r.line_no: r.reason for r in rows}[2] == "bad_amount"


@pytest.mark.parametrize("stop_at", [2, 3, 4, 5, 6])
def test_interrupted_ingest_goes_on_as_if_it_had_not_stopped(spark, data_dir, tmp_path, monkeypatch, stop_at):
    """A run stops before one of its writes; files with earlier names have come by the next run."""
    from pyspark.sql import DataFrameWriter
    lines = spark.read.parquet(f"{data_dir}/sheet_lines.parquet")
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    lines.where(F.col("file_name").isin(names[1::2])).write.parquet(f"{tmp_path}/first/sheet_lines.parquet")
    write, calls = DataFrameWriter.parquet, []

    def stopping(writer, *args, **options):
        calls.append(args)
        if len(calls) == stop_at:
            raise KeyboardInterrupt
        return write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", stopping)
    with pytest.raises(KeyboardInterrupt):
        J.ingest_sheet_lines(spark, f"{tmp_path}/first", store_dir=f"{tmp_path}/store")
    monkeypatch.undo()
    again = J.ingest_sheet_lines(spark, data_dir, store_dir=f"{tmp_path}/store")
    assert_same(again, duck(data_dir), J.INGESTED_ATTEMPTS_SQL)
    J.ingest_sheet_lines(spark, data_dir, store_dir=f"{tmp_path}/fresh")
    held = [store.read_steps(spark, f"{tmp_path}/{s}/quarantine", J.INGEST, QUARANTINE) for s in ("store", "fresh")]
    assert held[0].exceptAll(held[1]).count() == held[1].exceptAll(held[0]).count() == 0
    ids = store.read_steps(spark, f"{tmp_path}/store/attempts", J.INGEST, J.ATTEMPT_SCHEMA).select("row_id")
    assert ids.count() == ids.distinct().count() == again.count()


def test_routed_sheet_purchases_cover_every_good_line(spark, data_dir):
    where = fresh_dir(spark, "test_sheet_routing")
    routed = J.sheet_routing_job(spark, data_dir, store_dir=where)
    assert_same(routed.select("minute", "country", "amount", "file_name", "line_no", "psp", "attempt_count", "success"),
                duck(data_dir), J.SHEET_PURCHASES_SQL)
    assert routed.where("chosen_psp IS NULL").count() == 0
    again = J.sheet_routing_job(spark, data_dir, store_dir=where)
    assert again.exceptAll(routed).count() == 0 and again.count() == routed.count()
