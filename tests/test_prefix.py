"""Running sums and ranks over clustered values, against plain Python."""

import itertools

from pyspark.sql import functions as F

from routewise.operators import prefix


def clustered(n=3000):
    """Most values lie in a tiny stretch, a few are very far away."""
    return [10**15 + i for i in range(n)] + [-(10**17), 5, 10**17]


def test_ranges_hold_similar_numbers_of_clustered_rows(spark):
    df = spark.createDataFrame([(v,) for v in clustered()], "v long")
    sizes = [r["count"] for r in prefix.with_range(df, "v", "part", 100).groupBy("part").count().collect()]
    assert len(sizes) >= 20 and max(sizes) <= 300


def test_ranks_and_running_sums(spark, monkeypatch):
    monkeypatch.setattr(prefix, "RANGE_ROWS", 70)
    values = clustered()
    ranks = prefix.id_ranks(spark.createDataFrame([(v,) for v in values], "row_id long")).collect()
    assert {r.row_id: r["rank"] for r in ranks} == {v: i for i, v in enumerate(sorted(values), 1)}
    rows = [(g, i / 7000 if i % 3 else 1e-9 * i, i % 5) for i in range(1, 900) for g in "ab"[:1 + i % 2]]
    for descending in (False, True):
        got = prefix.running_sums(spark.createDataFrame(rows, "g string, p double, n long"), ["g"], "p", ["n"], descending)
        want = {}
        for g in "ab":
            own = sorted((r for r in rows if r[0] == g), key=lambda r: r[1], reverse=descending)
            want |= {r[:2]: total for r, total in zip(own, itertools.accumulate(r[2] for r in own))}
        assert {(r.g, r.p): r.cum_n for r in got.collect()} == want


def test_no_rows(spark):
    empty = spark.range(0).withColumn("n", F.lit(1))
    assert prefix.running_sums(empty, [], "id", ["n"]).count() == 0


def test_values_at_positions_of_several_ranges(spark, monkeypatch):
    monkeypatch.setattr(prefix, "RANGE_ROWS", 10)
    ids = spark.range(100).select((F.col("id") * F.col("id")).alias("id")).repartition(3)
    assert prefix.values_at(ids, "id", [0, 9, 10, 55, 99, 100]) == [0, 81, 100, 3025, 9801]
