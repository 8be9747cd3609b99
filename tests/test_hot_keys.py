"""Hot keys and large groups of copies give the same answers through the
paths that split them as through a plain window."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from routewise.operators import attempts as A
from routewise.operators import purchases as P
from routewise.sources import tables

SCHEMA = ("row_id long, tmsp timestamp_ntz, country string, amount decimal(18,2), success int, psp string, "
          "secured_3d int, card string, batch_id long")


def _hot_frame(spark):
    """Built rows: one exact key holds most rows, row_ids are sparse and out
    of order, and a few ordinary keys and a null card sit beside it."""
    t0 = dt.datetime(2025, 3, 1, 10, 0, 5)
    rows = []
    for i in range(60):
        rid = (i * 37) % 101 + 1000 * (i % 3)
        rows.append((rid, t0, "Germany", Decimal("89.00"), i % 2, "UK_Card", 1, "Visa", 1))
    for i in range(6):
        rows.append((5000 + i, t0 + dt.timedelta(seconds=i % 2), "Austria", Decimal("12.50"), 1, "Goldcard", 0,
                     None if i == 3 else "Master", 2))
    return spark.createDataFrame(rows, SCHEMA)


def _plain_numbers(a):
    w = Window.partitionBy(*P.EXACT_KEY).orderBy("row_id")
    return {r.row_id: r.n for r in a.select("row_id", F.row_number().over(w).alias("n")).collect()}


def test_attempt_numbers_split_hot_keys_exactly(spark):
    a = _hot_frame(spark)
    want = _plain_numbers(a)
    for hot_rows in (1, 4, 7, 1_000_000):
        got = {r.row_id: r.attempt_number for r in P.with_attempt_number(a, hot_rows).collect()}
        assert got == want, hot_rows


def test_attempt_numbers_on_tables_with_tiny_slices(spark, data_dir):
    a = A.drop_nulls(A.first_deliveries(tables.attempts(spark, data_dir)), "tmsp", "country", "amount")
    got = {r.row_id: r.attempt_number for r in P.with_attempt_number(a, 1).collect()}
    assert got == _plain_numbers(a)


def test_attempt_counts_equal_window_counts(spark, data_dir):
    out = P.attempt_counts(tables.attempts(spark, data_dir))
    a = A.drop_nulls(A.first_deliveries(tables.attempts(spark, data_dir)), "tmsp", "country", "amount")
    a = a.withColumn("minute", F.date_trunc("minute", "tmsp"))
    w = Window.partitionBy("minute", "country", "amount")
    want = {r.row_id: r.n for r in a.select("row_id", F.count("*").over(w).alias("n")).collect()}
    assert {r.row_id: r.attempt_count for r in out.collect()} == want


def _brute_replay(rows):
    """Replay summary by walking the copies in (batch, position) order."""
    cols = slice(1, 8)
    order = sorted(range(len(rows)), key=lambda i: (rows[i][8], i))
    first, prev_batch, out = {}, {}, {}
    for i in order:
        r = rows[i]
        rid, b = r[0], r[8]
        o = out.setdefault(b, {"n_rows": 0, "n_repeats": 0, "n_same_batch": 0, "n_from_earlier": 0,
                               "consistent": True})
        o["n_rows"] += 1
        if rid in first:
            o["n_repeats"] += 1
            o["n_same_batch" if prev_batch[rid] == b else "n_from_earlier"] += 1
            o["consistent"] &= r[cols] == first[rid][cols]
        else:
            first[rid] = r
        prev_batch[rid] = b
    return out


def test_replay_summary_with_a_huge_copy_group(spark, tmp_path):
    t = dt.datetime(2025, 4, 2, 8, 30)
    base = (7, t, "Switzerland", Decimal("101.10"), 0, "Moneycard", None, "Diners")
    rows = [base + (1,)] * 40 + [base + (2,)] * 25 + [base + (4,)]
    rows += [(7, t, "Switzerland", Decimal("101.10"), 1, "Moneycard", None, "Diners", 4)]  # a changed copy
    rows += [(8, t, "Germany", Decimal("5.00"), 1, "UK_Card", 1, "Visa", 2),
             (8, t, "Germany", Decimal("5.00"), 1, "UK_Card", 1, "Visa", 3),
             (9, None, None, None, None, None, None, None, 3)]
    path = str(tmp_path / "attempts.parquet")
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)
    got = {r.batch_id: r.asDict() for r in A.replay_summary(spark.read.parquet(path)).collect()}
    want = _brute_replay(rows)
    assert {b: {k: v for k, v in g.items() if k != "batch_id"} for b, g in got.items()} == want


def test_replay_summary_compares_only_rows_with_copies(spark, tmp_path):
    t = dt.datetime(2025, 4, 2, 8, 30)
    rows = [(i, t, "Germany", Decimal("5.00"), 1, "UK_Card", 1, "Visa", i % 3) for i in range(30)]
    rows.append(rows[4][:8] + (2,))
    path = str(tmp_path / "attempts.parquet")
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)
    summary = A.replay_summary(spark.read.parquet(path))
    assert {r.batch_id: {k: v for k, v in r.asDict().items() if k != "batch_id"} for r in summary.collect()} == _brute_replay(rows)
    assert summary._jdf.queryExecution().optimizedPlan().toString().count("LeftSemi") == 2


def test_repeat_flag_follows_file_order(spark, tmp_path):
    t = dt.datetime(2025, 5, 1, 9, 0)
    rows = [(1, None, "Germany", Decimal("3.00"), 1, "UK_Card", 1, "Visa", 1),
            (1, t, "Germany", Decimal("3.00"), 1, "UK_Card", 1, "Visa", 1),
            (2, t, "Austria", Decimal("4.00"), 0, "Goldcard", 0, "Master", 2),
            (2, t, "Austria", Decimal("4.00"), 0, "Goldcard", 0, "Master", 1)]
    path = str(tmp_path / "attempts.parquet")
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)
    fees = spark.createDataFrame([("UK_Card",), ("Goldcard",)], "psp string")
    got = sorted((r.row_id, r.batch_id, r.tmsp is None, r.reason)
                 for r in A.validation_reasons(spark.read.parquet(path), fees).collect())
    assert got == [(1, 1, False, "repeat"), (1, 1, True, "null_key"), (2, 1, False, None), (2, 2, False, "repeat")]


def test_row_at_large_positions_count_partitions(spark, data_dir):
    from routewise.operators.dims import row_at
    a = A.first_deliveries(tables.attempts(spark, data_dir)).select("row_id")
    ids = sorted(r.row_id for r in a.collect())
    for position in (0, 7, len(ids) // 2, len(ids) - 1, len(ids)):
        got = [r.row_id for r in row_at(a, "row_id", position, parts=5, top_k_limit=0).collect()]
        want = ids[position:position + 1]
        assert got == want, position
