"""Perplexity of texts under a language model of trusted text.

The model is an interpolated modified Kneser-Ney model over the bytes of
trusted texts, up to five in a row.  Its counts, discounts and probabilities
are aggregations and joins over the n-grams.  The finished tables are cut
into shards by the last byte of the context, so a large model is applied
shard by shard; each byte of a text needs a single shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.llm.shingles import text_slices
from routewise.llm.tasks import join_small, map_batches, settled, texts_by_id

ORDER = 5
SHARD_ROWS = 8_000_000           # n-grams and contexts that a task holds at once
QUANTILE = 0.99
MARGIN = 1.1


def byte_grams(offsets: np.ndarray, data: np.ndarray, order: int) -> np.ndarray:
    """The last `order` bytes up to each position, as one number.

    Before a text stand zero bytes, which texts themselves hardly have.
    """
    text = np.repeat(offsets[:-1], np.diff(offsets))
    depth = np.arange(len(data)) - text
    out = data.astype(np.int64)
    for back in range(1, order):
        out[back:] |= np.where(depth[back:] >= back, data[:-back].astype(np.int64), 0) << (8 * back)
    return out


def count_grams(texts: DataFrame) -> DataFrame:
    """(gram, n) of the longest n-grams; each task sends sums, not bytes."""
    def count(batch):
        keys, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for _, offsets, data in text_slices(batch.column("text")):
            own, n = np.unique(byte_grams(offsets, data, ORDER), return_counts=True)
            keys, place = np.unique(np.concatenate([keys, own]), return_inverse=True)
            sums = np.bincount(place, np.concatenate([sums, n]), len(keys)).astype(np.int64)
        yield {"gram": keys, "n": sums}

    return map_batches(texts, count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def kneser_ney(longest: DataFrame) -> DataFrame:
    """Rows (size, gram, p, context): probability of each seen n-gram's last
    byte after the others, or (context is true) the share that the
    contexts leave to shorter ones.

    Shorter n-grams are counted by the different bytes seen before them.
    """
    counts = {ORDER: settled(longest)}
    for size in range(ORDER - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND((1 << 8 * size) - 1)
        counts[size] = settled(counts[size + 1].groupBy(shorter.alias("gram")).agg(F.count(F.lit(1)).alias("n")))
    lower, out = None, None
    for size in range(1, ORDER + 1):
        grams = counts[size]
        kinds = grams.agg(*[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).first()
        one, two, three, four = (max(k, 1) for k in kinds)
        share = one / (one + 2 * two)
        cut = [min(max(k - (k + 1) * share * b / a, 0.1), k - 0.05)
               for k, a, b in ((1, one, two), (2, two, three), (3, three, four))]
        cut = F.when(F.col("n") == 1, cut[0]).when(F.col("n") == 2, cut[1]).otherwise(cut[2])
        grams = grams.select("gram", "n", cut.alias("cut"), F.shiftright("gram", 8).alias("context"))
        contexts = grams.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("cut") / F.sum("n")).alias("left"))
        joined = grams.join(contexts, "context")
        if size == 1:
            shorter = joined.withColumn("lower", F.lit(1 / 256))
        else:
            lower = lower.select(F.col("gram").alias("shorter"), F.col("p").alias("lower"))
            shorter = joined.withColumn("shorter", F.col("gram").bitwiseAND((1 << 8 * (size - 1)) - 1)).join(lower, "shorter")
        lower = settled(shorter.select("gram", ((F.col("n") - F.col("cut")) / F.col("total") + F.col("left") * F.col("lower")).alias("p")))
        own = lower.select(F.lit(size).alias("size"), "gram", "p", F.lit(False).alias("context")).union(
            contexts.select(F.lit(size), "context", "left", F.lit(True)))
        out = own if out is None else out.union(own)
    return settled(out)


class Shard:
    """Sorted tables of one shard: log probabilities by size of n-gram."""

    def __init__(self, rows: pa.Table):
        size, gram, p, context = (rows.column(c).to_numpy() for c in ("size", "gram", "p", "context"))
        self.tables = {}
        for n in range(1, ORDER + 1):
            for kind in (False, True):
                own = np.flatnonzero((size == n) & (context == kind))
                own = own[np.argsort(gram[own])]
                self.tables[n, kind] = gram[own], np.log(p[own]).astype(np.float32)

    def _find(self, size: int, context: bool, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        grams, values = self.tables[size, context]
        if not len(grams):
            return np.zeros(len(keys), bool), np.zeros(len(keys), np.float32)
        at = np.minimum(np.searchsorted(grams, keys), len(grams) - 1)
        return grams[at] == keys, values[at]

    def log_probabilities(self, keys: np.ndarray) -> np.ndarray:
        out, left = np.zeros(len(keys)), np.arange(len(keys))
        for size in range(ORDER, 0, -1):
            own = keys[left] & ((1 << 8 * size) - 1)
            seen, value = self._find(size, False, own)
            out[left[seen]] += value[seen]
            left, own = left[~seen], own[~seen]
            known, share = self._find(size, True, own >> 8)
            out[left] += np.where(known, share, 0)
        out[left] -= np.log(256)
        return out


def score_texts(texts: DataFrame, model: DataFrame) -> DataFrame:
    """(id, n_bytes, log_p) of every text, over all shards of the model."""
    spark = texts.sparkSession
    shards = min(256, model.count() // SHARD_ROWS + 1)
    last = F.when(F.col("context"), F.col("gram")).otherwise(F.shiftright("gram", 8)).bitwiseAND(255)
    out = None
    for number in range(shards):
        own = model.where((F.pmod(last, F.lit(shards)) == number) | (F.col("size") == 1))
        shard = spark.sparkContext.broadcast(Shard(own.toArrow()))

        def score(batch, shard=shard, number=number):
            for first, offsets, data in text_slices(batch.column("text")):
                keys = byte_grams(offsets, data, ORDER)
                at = np.flatnonzero((keys >> 8 & 255) % shards == number) if shards > 1 else np.arange(len(keys))
                sums = np.zeros(len(keys) + 1)
                sums[at + 1] = shard.value.log_probabilities(keys[at])
                sums = np.cumsum(sums)
                yield {"id": batch.column("id").slice(first, len(offsets) - 1), "n_bytes": np.diff(offsets).astype(np.int64),
                       "log_p": sums[offsets[1:]] - sums[offsets[:-1]]}

        part = map_batches(texts, score, "id long, n_bytes long, log_p double")
        out = part if out is None else out.union(part)
    return out if shards == 1 else out.groupBy("id").agg(F.max("n_bytes").alias("n_bytes"), F.sum("log_p").alias("log_p"))


def rate_texts(docs: DataFrame, trusted: DataFrame, quantile: float = QUANTILE, margin: float = MARGIN,
               id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Perplexity (per byte) of every text and whether it is as usual as trusted text.

    `trusted` holds the ids of trusted documents.  A fifth of them, by hash, is
    not counted but shows how perplexing unseen good text is: a text is kept
    if its perplexity is at most `margin` times the given quantile of these
    texts in its language; languages without any (null is one language) use
    the quantile of all.  One row per input row: the id, n_bytes,
    perplexity, threshold and kept.  Null and empty texts have no perplexity and
    are not kept; without any trusted text nothing is.  Rows should not share an id.
    """
    texts = texts_by_id(docs, id_col, text_col)
    trusted = settled(trusted.select(F.col(id_col).cast("long").alias("id")).where("id is not null").distinct())
    unseen = F.pmod(F.xxhash64("id", F.lit(5)), F.lit(5)) == 0
    counted = join_small(texts.where("text is not null"), trusted.where(~unseen), "id", "left_semi")
    model = kneser_ney(count_grams(counted))
    languages = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(lang_col), F.lit("")).alias("lang"))
    scored = score_texts(texts, model).select("id", "n_bytes", F.when(
        F.col("n_bytes") > 0, F.exp(-F.col("log_p") / F.col("n_bytes"))).alias("perplexity"))
    scored = settled(scored.join(languages, "id", "left"))
    known = join_small(scored, trusted.where(unseen), "id", "left_semi")
    limit = (F.percentile_approx("perplexity", quantile, 10_000) * margin).alias("threshold")
    overall = known.agg(limit).first()[0]
    return (scored.join(F.broadcast(known.groupBy("lang").agg(limit)), "lang", "left")
            .withColumn("threshold", F.coalesce("threshold", F.lit(overall).cast("double")))
            .select(F.col("id").alias(id_col), "n_bytes", "perplexity", "threshold",
                    F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False)).alias("kept")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of all documents under the texts that are labelled good."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return rate_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), labels.where("quality = 1"))
