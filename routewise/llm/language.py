"""Language of every word of a text, from a linear-chain conditional random field.

Each word is scored for each language from hashed features: its first and
last letters (affixes), the letter groups inside it (n-grams) and the word
itself (lexicon).  Learned transition weights say how readily one language
follows another, which lets a text switch languages.  Forward-backward sums
over all labellings give each word's probabilities; a text's language is the
one with the largest mean.

The sums run over blocks of words side by side: the transfer matrices of the
blocks are multiplied along each text first, then every block is finished from
its exact start and end.  A long text is thus many short blocks, not one long loop.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.llm.shingles import mix, span_hashes, text_slices, word_spans
from routewise.llm.tasks import map_batches, settled, texts_by_id

HASH_BITS = 18
BLOCK_WORDS = 64
SLICE_BYTES = 500_000
FIT_TEXTS = 600                  # texts of each language that the model is fitted on, at most
FIT_SPANS = 12_000               # training sequences, pieced together from those texts
SPAN_WORDS = 32
UNKNOWN = "und"


def word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of words given by their bytes.

    Returns (features, bounds): word i has features[bounds[i]:bounds[i + 1]].
    """
    low = data | ((data >= 65) & (data <= 90)).astype(np.uint8) << 5
    padded = np.concatenate([[32], low, [32, 32]]).astype(np.uint64)
    size = ends - starts
    counts = size + 3                                     # a three-letter group at each letter, two affixes, the word
    bounds = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - starts, counts)
    shift, own_end = np.uint64(8), np.repeat(ends, counts)
    inner = at < own_end
    place = np.where(inner, at, 0)
    begin = np.repeat(starts, counts)
    before = np.where(place == begin, np.uint64(32), padded[place])
    after = np.where(place + 1 == own_end, np.uint64(32), padded[place + 2])
    keys = (before << shift | padded[place + 1]) << shift | after
    last = bounds[1:]
    for k, (one, two, three, four) in ((3, [starts + i for i in range(4)]), (2, [ends - 1 - i for i in range(4)])):
        letters = [np.where((p >= starts) & (p < ends), padded[np.clip(p, -1, len(data)) + 1], np.uint64(32))
                   for p in (one, two, three, four)]
        keys[last - k] = ((letters[0] << shift | letters[1]) << shift | letters[2]) << shift | letters[3] \
            | np.uint64(k) << np.uint64(40)
    keys[last - 1] = span_hashes(data, starts, ends)
    return (mix(keys) >> np.uint64(64 - HASH_BITS)).astype(np.int64), bounds


class WordLabeller:
    """A conditional random field over the words of a text."""

    def __init__(self, languages: list[str], weights: np.ndarray, moves: np.ndarray):
        self.languages, self.weights, self.moves = languages, weights, moves

    def emissions(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        if len(bounds) < 2:
            return np.zeros((0, len(self.languages)), np.float32)
        scores = np.add.reduceat(self.weights[features], bounds[:-1], axis=0)
        return np.exp(np.clip(scores - scores.max(1, keepdims=True), -30, 0))

    def probabilities(self, emissions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability of each language for each word; text i has the words
        bounds[i] to bounds[i + 1]."""
        counts, kinds = np.diff(bounds), emissions.shape[1]
        blocks = -(-counts // BLOCK_WORDS)
        first = np.concatenate([[0], np.cumsum(blocks)])
        text = np.repeat(np.arange(len(counts)), blocks)
        begin = bounds[text] + (np.arange(first[-1]) - first[text]) * BLOCK_WORDS
        length = np.minimum(bounds[text + 1] - begin, BLOCK_WORDS)
        longest = int(length.max(initial=0))
        step = np.arange(longest)[:, None]
        real = step < length
        index = np.where(real, begin + step, 0)
        scores = np.where(real[..., None], emissions[index], 1).astype(np.float64) if longest else np.zeros((0, 0, kinds))
        moves, same = np.exp(self.moves), np.eye(kinds)
        opening = np.zeros(first[-1], bool)               # no transition leads to a text's first word
        opening[first[:-1][blocks > 0]] = True
        through = np.broadcast_to(same, (first[-1], kinds, kinds)).copy()
        for t in range(longest):                          # transfer matrix of each block
            moved = through @ moves
            if t == 0:
                moved[opening] = same
            moved = moved * scores[t][:, None, :]
            through = np.where(real[t][:, None, None], moved / moved.max((1, 2), keepdims=True), through)
        ahead = np.full((first[-1], kinds), 1 / kinds)     # what the words before and after a block say
        behind = np.ones((first[-1], kinds))
        for k in range(1, int(blocks.max(initial=0))):
            own = np.flatnonzero(blocks > k)
            now = np.einsum("bi,bij->bj", ahead[first[own] + k - 1], through[first[own] + k - 1])
            ahead[first[own] + k] = now / now.sum(1, keepdims=True)
            end = first[own + 1] - k
            back = np.einsum("bij,bj->bi", through[end], behind[end])
            behind[end - 1] = back / back.max(1, keepdims=True)
        forward = np.empty((longest, first[-1], kinds))
        for t in range(longest):
            now = (np.where(opening[:, None], ahead, ahead @ moves) if t == 0 else ahead @ moves) * scores[t]
            ahead = np.where(real[t][:, None], now / now.sum(1, keepdims=True), ahead)
            forward[t] = ahead
        out = np.empty((len(emissions), kinds))
        for t in range(longest - 1, -1, -1):
            both = forward[t] * behind
            out[index[t][real[t]]] = (both / both.sum(1, keepdims=True))[real[t]]
            back = (behind * scores[t]) @ moves.T
            behind = np.where(real[t][:, None], back / back.max(1, keepdims=True), behind)
        return out


def fit_labeller(texts: pa.Array, languages: np.ndarray, names: list[str], rounds: int = 4, seed: int = 11) -> WordLabeller:
    """Maximum-likelihood fit on sequences pieced together from labelled texts.

    Stretches of about a dozen words from texts of any language follow each
    other, so that the transitions are learned from texts that switch.
    """
    kinds = len(names)
    features, sizes, labels, text_bounds = [], [], [], [0]
    for first, offsets, data in text_slices(texts, SLICE_BYTES):
        starts, ends, bounds = word_spans(offsets, data)
        own, cuts = word_features(data, starts, ends)
        features.append(own.astype(np.int32))
        sizes.append(np.diff(cuts))
        labels.append(np.repeat(languages[first:first + len(bounds) - 1], np.diff(bounds)))
        text_bounds.extend(text_bounds[-1] + bounds[1:])
    features, sizes, labels = np.concatenate(features), np.concatenate(sizes), np.concatenate(labels)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    rng = np.random.default_rng(seed)
    long_enough = np.flatnonzero(np.diff(text_bounds) > 0)
    steps = FIT_SPANS * SPAN_WORDS
    jumps = rng.random(steps) < 1 / 12
    jumps[0] = True
    texts_of = rng.choice(long_enough, jumps.sum())
    lengths = np.diff(text_bounds)[texts_of]
    origin = np.asarray(text_bounds)[texts_of]
    jump = np.cumsum(jumps) - 1
    since = np.arange(steps) - np.flatnonzero(jumps)[jump]
    words = origin[jump] + ((rng.random(len(lengths)) * lengths).astype(int)[jump] + since) % lengths[jump]
    words = words.reshape(FIT_SPANS, SPAN_WORDS)
    weights, moves = np.zeros((1 << HASH_BITS, kinds), np.float32), np.zeros((kinds, kinds))
    squares, move_squares = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
    for _ in range(rounds):
        for batch in np.array_split(rng.permutation(FIT_SPANS), 24):
            own = words[batch].ravel()
            counts = sizes[own]
            bounds = np.concatenate([[0], np.cumsum(counts)])
            used = features[np.arange(bounds[-1]) + np.repeat(starts[own] - bounds[:-1], counts)]
            model = WordLabeller(names, weights, moves)
            scores = model.emissions(used, bounds).reshape(len(batch), SPAN_WORDS, kinds)
            want = np.eye(kinds)[labels[own]].reshape(scores.shape)
            single, pairs = _expectations(scores.astype(float), np.exp(moves))
            error = ((single - want) / len(batch)).reshape(-1, kinds)
            slope = np.stack([np.bincount(used, np.repeat(error[:, k], counts), 1 << HASH_BITS) for k in range(kinds)], 1)
            squares += slope ** 2
            weights = (weights - 0.3 * slope / np.sqrt(squares)).astype(np.float32)
            slope = (pairs - np.einsum("bti,btj->ij", want[:, :-1], want[:, 1:])) / len(batch) + 1e-3 * moves
            move_squares += slope ** 2
            moves = moves - 0.3 * slope / np.sqrt(move_squares)
    return WordLabeller(names, weights, moves)


def _expectations(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expected labels and label pairs of equally long sequences."""
    length = scores.shape[1]
    forward, behind = np.empty_like(scores), np.ones(scores[:, 0].shape)
    now = scores[:, 0]
    for t in range(length):
        now = now if t == 0 else now @ moves * scores[:, t]
        now = forward[:, t] = now / now.sum(1, keepdims=True)
    single, pairs = np.empty_like(scores), np.zeros_like(moves)
    for t in range(length - 1, -1, -1):
        both = forward[:, t] * behind
        single[:, t] = both / both.sum(1, keepdims=True)
        if t:
            right = behind * scores[:, t]
            joint = forward[:, t - 1][:, :, None] * moves * right[:, None, :]
            pairs += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
            behind = right @ moves.T
            behind /= behind.max(1, keepdims=True)
    return single, pairs


def fit_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       fit_texts: int = FIT_TEXTS) -> WordLabeller:
    """Fit on at most about `fit_texts` texts of each language, chosen by hash.

    Texts and languages that are null are left out; without any other, the
    model knows no language.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    names = sorted(counts)
    if not names:
        return WordLabeller([], np.zeros((0, 0)), np.zeros((0, 0)))
    draw = F.pmod(F.xxhash64("id", F.lit(3)), F.lit(1_000_000))
    limit = F.create_map(*[F.lit(x) for n in names for x in (n, int(1_000_000 * fit_texts / counts[n]) + 1)])
    sample = rows.where(draw < limit[F.col("lang")]).select("text", "lang").toArrow()
    labels = np.array([names.index(x) for x in sample.column("lang").to_pylist()], np.int64)
    return fit_labeller(sample.column("text").combine_chunks(), labels, names)


def label_languages(docs: DataFrame, model: WordLabeller, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every whole text, with the mean probability of its words.

    One row per input row: the id, lang_pred, score, n_switches (places where
    the likeliest language changes between words) and word_score (the mean of
    each word's largest probability, whichever language that is).  A text that is null
    or has no letter is `und` with score 0, as is every text under a model that
    knows no language.  Other columns are left out.
    """
    if not model.languages:
        return docs.select(F.col(id_col).cast("long").alias(id_col), F.lit(UNKNOWN).alias("lang_pred"),
                           F.lit(0.0).alias("score"), F.lit(0).cast("long").alias("n_switches"), F.lit(0.0).alias("word_score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = pa.array(model.languages + [UNKNOWN])

    def label(batch):
        lettered = np.asarray(batch.column("lettered"))
        for first, offsets, data in text_slices(batch.column("text"), SLICE_BYTES):
            own = shared.value
            starts, ends, bounds = word_spans(offsets, data)
            words = own.probabilities(own.emissions(*word_features(data, starts, ends)), bounds)
            sums = np.concatenate([np.zeros((1, words.shape[1])), np.cumsum(words, 0)])
            mean = (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)[:, None]
            best = np.concatenate([[0], np.cumsum(words.max(1))])
            best = (best[bounds[1:]] - best[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)
            top = words.argmax(1) if len(words) else np.zeros(0, int)
            change = np.concatenate([[0, 0], np.cumsum(top[1:] != top[:-1])])[:len(top) + 1]
            inner = np.where(np.diff(bounds) > 0, change[bounds[1:]] - change[np.minimum(bounds[:-1] + 1, len(top))], 0)
            known = lettered[first:first + len(mean)]
            yield {"id": batch.column("id").slice(first, len(mean)),
                   "lang_pred": names.take(pa.array(np.where(known, mean.argmax(1), len(names) - 1))),
                   "score": np.where(known, np.clip(mean.max(1), 0, 1), 0.0), "n_switches": np.where(known, inner, 0),
                   "word_score": np.where(known, np.clip(best, 0, 1), 0.0)}

    rows = texts_by_id(docs, id_col, text_col).withColumn("lettered", F.coalesce(F.expr(r"text rlike '\\p{L}'"), F.lit(False)))
    return map_batches(rows, label, "id long, lang_pred string, score double, n_switches long, word_score double").withColumnRenamed("id", id_col)


def held_out(id_col: str = "doc_id") -> Column:
    """Documents whose language is kept for testing: a fifth, by checksum of the id."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of all documents, learned from those that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labelled = label_languages(docs, fit_language_model(docs.where(~held_out())))
    return labelled.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "n_switches")
