"""Toxicity scores from character n-grams scaled by naive Bayes ratios.

How many toxic and other texts hold each (hashed) n-gram is counted over all
labelled texts.  The logarithm of the smoothed ratio of the two shares scales
the n-gram as a feature; a logistic regression over the features that tell
the classes apart best is then fitted on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.llm.shingles import mix
from routewise.llm.tasks import join_small, map_batches, settled, texts_by_id

GRAM_LENGTHS = (4, 5)
HASH_BITS = 19
FEATURES = 20_000                # n-grams that the classifier weighs
CLEAR = 3.0                      # standard errors that a weighed n-gram's toxic share is off
FIT_ROWS = 6_000                # labelled texts that it is fitted on, at most
THRESHOLD = 0.3
SLICE_CHARS = 1_000_000


def text_grams(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Hashed character n-grams of whole lower-cased texts.

    Yields (first row, rows, row of each n-gram from 0, n-gram) for runs of
    rows.  Null texts have no n-grams; each text has a space on both sides.
    """
    texts, first = texts.to_pylist(), 0
    while first < len(texts):
        run, size = [], 0
        while first + len(run) < len(texts) and (not run or size < SLICE_CHARS):
            text = texts[first + len(run)]
            run.append(f" {text.lower()} ".encode("utf-32-le", "surrogatepass") if text else b"")
            size += len(run[-1]) // 4
        chars = np.frombuffer(b"".join(run), "<u4").astype(np.uint64)
        row = np.repeat(np.arange(len(run)), [len(r) // 4 for r in run])
        value = (chars + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        for n in GRAM_LENGTHS:
            m = len(chars) - n + 1
            if m > 0:
                total = np.full(m, n, np.uint64)
                for i in range(n):
                    total = total * np.uint64(0xD6E8FEB86659FD93) + value[i:i + m]
                inside = row[:m] == row[n - 1:]
                yield first, len(run), row[:m][inside], (mix(total[inside]) >> np.uint64(64 - HASH_BITS)).astype(np.int64)
        first += len(run)


def _distinct(rows: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    once = np.unique(rows << HASH_BITS | grams)
    return once >> HASH_BITS, once & ((1 << HASH_BITS) - 1)


def count_grams(labelled: DataFrame) -> DataFrame:
    """Toxic and other texts that hold each n-gram: rows (gram, toxic, other).

    Each task sends one row per n-gram and batch, so the shuffle carries
    counts and not texts.
    """
    def count(batch):
        toxic = np.asarray(batch.column("toxic")) == 1
        sums = np.zeros((2, 1 << HASH_BITS), np.int64)
        for first, _, rows, grams in text_grams(batch.column("text")):
            rows, grams = _distinct(rows, grams)
            for side, own in enumerate((toxic[first + rows], ~toxic[first + rows])):
                sums[side] += np.bincount(grams[own], minlength=1 << HASH_BITS)
        seen = np.flatnonzero(sums.any(0))
        yield {"gram": seen, "toxic": sums[0, seen], "other": sums[1, seen]}

    return (map_batches(labelled, count, "gram long, toxic long, other long")
            .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))


class ToxicityModel:
    """Weight of each hashed n-gram (most are 0) and the intercept."""

    def __init__(self, weights: np.ndarray, intercept: float):
        self.weights, self.intercept, self.used = weights, intercept, weights != 0

    def score(self, texts: pa.Array) -> np.ndarray:
        sums = np.zeros(len(texts))
        for first, n, rows, grams in text_grams(texts):
            used = self.used[grams]
            rows, grams = _distinct(rows[used], grams[used])
            sums[first:first + n] += np.bincount(rows, self.weights[grams], n)
        return 1 / (1 + np.exp(-np.clip(sums + self.intercept, -30, 30)))


def fit_logistic(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, labels: np.ndarray,
                 penalty: float = 1.0, steps: int = 150) -> tuple[np.ndarray, float]:
    """L2-penalized logistic regression on a sparse matrix by accelerated descent."""
    n, width = len(labels), len(values)
    scaled = values[columns]
    largest = np.bincount(rows, scaled ** 2, n).max(initial=1.0)
    weights, bias = np.zeros(width), float(np.log((labels.sum() + 1) / (n - labels.sum() + 1)))
    squares, bias_square = np.full(width, 1e-8), 1e-8
    rate = 0.5 / np.sqrt(largest)
    for _ in range(steps):
        margin = np.bincount(rows, scaled * weights[columns], n) + bias
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels
        slope = np.bincount(columns, scaled * error[rows], width) + penalty * weights
        squares += slope ** 2
        bias_square += error.sum() ** 2
        weights -= rate * 3 * slope / np.sqrt(squares)
        bias -= 0.1 * error.sum() / np.sqrt(bias_square)
    return weights, bias


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """Fit on the texts that `labels` marks 0 or 1.

    Null labels and texts are left out.  All labelled texts are counted; the
    regression takes at most about `fit_rows` of them, chosen by hash.
    Without a text of each kind every score is the (smoothed) share of toxic texts.
    """
    marks = settled(labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("toxic"))
                    .where("id is not null and toxic in (0, 1)"))
    labelled = join_small(texts_by_id(docs, id_col, text_col).where("text is not null"), marks, "id")
    kinds = {r["toxic"]: r["count"] for r in marks.groupBy("toxic").count().collect()}
    counts = count_grams(labelled).toPandas()               # at most one row for each hash value
    toxic, other = counts["toxic"].to_numpy(float), counts["other"].to_numpy(float)
    n_toxic, n_other = kinds.get(1, 0), kinds.get(0, 0)
    if not n_toxic or not n_other or not len(counts):
        return ToxicityModel(np.zeros(1 << HASH_BITS), float(np.log((n_toxic + 1) / (n_other + 1))))
    ratio = np.log((toxic + 1) / (toxic.sum() + 1)) - np.log((other + 1) / (other.sum() + 1))
    share = (toxic + other) / (n_toxic + n_other)
    clear = np.abs(toxic - share * n_toxic) / np.sqrt(share * n_toxic + 1)
    chosen = np.argsort(-clear, kind="stable")[:FEATURES]
    chosen = chosen[clear[chosen] >= CLEAR]
    grams = np.sort(counts["gram"].to_numpy()[chosen])
    scale = np.zeros(1 << HASH_BITS)
    scale[counts["gram"].to_numpy()[chosen]] = ratio[chosen]
    spark = docs.sparkSession
    place = np.full(1 << HASH_BITS, -1, np.int32)
    place[grams] = np.arange(len(grams))
    places = spark.sparkContext.broadcast(place)

    def features(batch):
        found = [[] for _ in range(batch.num_rows)]
        for first, n, rows, own in text_grams(batch.column("text")):
            column = places.value[own]
            rows, column = _distinct(rows[column >= 0], column[column >= 0])
            for i, part in enumerate(np.split(column, np.searchsorted(rows, np.arange(1, n)))):
                found[first + i].append(part)
        yield {"toxic": batch.column("toxic"), "features": pa.array(
            [np.unique(np.concatenate(f)).astype(np.int32) if f else np.zeros(0, np.int32) for f in found], pa.list_(pa.int32()))}

    keep = min(1.0, fit_rows / (n_toxic + n_other))
    sample = labelled.where(F.pmod(F.xxhash64("id", F.lit(7)), F.lit(1_000_000)) < int(keep * 1_000_000))
    table = map_batches(sample, features, "toxic int, features array<int>").toArrow()
    lists = table.column("features").combine_chunks()
    rows = np.repeat(np.arange(len(lists)), np.diff(np.asarray(lists.offsets)))
    weights, intercept = fit_logistic(rows, np.asarray(lists.flatten()), scale[grams],
                                      np.asarray(table.column("toxic")).astype(float))
    total = np.zeros(1 << HASH_BITS)
    total[grams] = weights * scale[grams]
    return ToxicityModel(total, intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score (0 to 1) and predicted label of every whole text.

    One row per input row with its id; null and empty texts get the score of a
    text without known n-grams.  Other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scored = map_batches(texts_by_id(docs, id_col, text_col),
                         lambda b: iter([{"id": b.column("id"), "score": shared.value.score(b.column("text"))}]),
                         "id long, score double")
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def held_out(id_col: str = "doc_id") -> Column:
    """Documents whose labels are kept for testing: a quarter, by checksum of the id."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
