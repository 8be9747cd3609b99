"""How the tokens of two tokenizers line up, over all texts.

Both tokenizers cut the same bytes.  Wherever a token of each ends at the same
byte, a group ends, and all tokens of a group are linked.  How many documents
link two token ids tells which pairs correspond.

Equal texts are found first by a shuffle on the full text, and each is
tokenized once.  Neither vocabulary has a token that reaches over a single
space between words, so a text is aligned word by word, and a worker remembers
the words it has met.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import lru_cache
from itertools import chain, islice
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routewise.llm.tasks import join_copies, map_batches, settled, texts_by_id
from routewise.session import fresh_dir

SLICE_BYTES = 1_000_000
MEMO_WORDS = 300_000             # aligned words that a worker keeps
LONG_WORD = 10_000
HEAD_PAIRS = 1_000_000           # most frequent id pairs that every task holds; the others are joined
ID_BITS = 20                     # of a token id

#: How byte-level tokenizers cut texts before they merge bytes.
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
BYTE_LEVEL_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE = "▁"                 # how the piece vocabulary writes a space
_RAGGED = re.compile(r"\A | (?:\s|\Z)")
_BETWEEN_WORDS = re.compile(r"(?<=[^ ]) (?=\S)")
_SEPARATORS = np.array([",", "|", ";", ""])


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... (counts[0] of them), then starts[1], ..."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def _byte_level_bytes(token: str) -> bytes:
    return bytes(map(_byte_characters().__getitem__, token))


@lru_cache(maxsize=1)
def _byte_characters() -> dict[str, int]:
    """Characters by which byte-level vocabularies write bytes: visible Latin-1
    characters stand for themselves, the other bytes for 256, 257, ... in order."""
    visible = [b for b in range(256) if 33 <= b <= 126 or (b >= 161 and b != 173)]
    others = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


def _piece_bytes(model, i: int) -> bytes:
    piece = model.id_to_piece(i)
    return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace(SPACE, " ").encode()


class WordAligner:
    """Aligns texts under a byte-level and a piece vocabulary."""

    def __init__(self, tokenizer: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        first = json.loads(tokenizer)
        vocabulary, merges = first["model"]["vocab"], first["model"]["merges"]
        if first["normalizer"] or first["pre_tokenizer"] != BYTE_LEVEL or any(
                vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] != 256 + i for i, m in enumerate(merges)):
            raise ValueError("this tokenizer is no plain byte-level BPE with ids in the order of its merges")
        ranks = {_byte_level_bytes(t): i for t, i in vocabulary.items() if i < 256 + len(merges)}
        self.first = Encoding("first", pat_str=BYTE_LEVEL_PARTS, mergeable_ranks=ranks, special_tokens={})
        self.source, self.patient = tokenizer, None
        self.second = SentencePieceProcessor(model_proto=model)
        self.first_bytes = sorted(ranks, key=ranks.get)
        self.second_bytes = [_piece_bytes(self.second, i) for i in range(self.second.vocab_size())]
        self.sizes = [np.array(list(map(len, table)), np.int64) for table in (self.first_bytes, self.second_bytes)]
        # Runs of white space end before the last space in front of a word.
        self.by_word = not (any(re.search(r"\S ", b.decode(errors="replace")) for b in self.first_bytes)
                            or any(re.search(b"[^ ] ", b) for b in self.second_bytes))
        self.numbers: dict[str, int] = {}
        self.strings: list[str] = []
        self.measures = np.zeros((0, 5), np.int64)           # valid, tokens of each, groups, links
        self.starts = np.zeros(1, np.int64)
        self.pairs, self.links = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def forget(self, kept: int) -> None:
        """Keep the words met first, which are mostly the frequent ones."""
        self.numbers = dict(islice(self.numbers.items(), kept))
        del self.strings[kept:]
        self.measures, self.starts = self.measures[:kept].copy(), self.starts[:kept + 1].copy()
        self.pairs, self.links = [x[:self.starts[-1]].copy() for x in (self.pairs, self.links)]

    def words(self, text: str) -> list[str]:
        """The parts of a text that can be tokenized one by one, without the space before each."""
        if not self.by_word:
            return [text]
        return _BETWEEN_WORDS.split(text) if _RAGGED.search(text) else text.split(" ")

    def encode_first(self, word: str) -> list[int]:
        if len(word) < LONG_WORD:
            return self.first.encode_ordinary(word)
        if self.patient is None:                             # slower, but takes white space of any length
            from tokenizers import Tokenizer
            self.patient = Tokenizer.from_str(self.source)
            self.patient.encode_special_tokens = True
        return self.patient.encode(word, add_special_tokens=False).ids

    def learn(self, words: list[str]) -> None:
        """Tokenize and align new words, all side by side."""
        spaced = [" " + w for w in words]
        sides = [list(map(self.encode_first, spaced)), self.second.encode(words, num_threads=1)]
        valid = np.ones(len(words), bool)
        tables = [self.first_bytes, self.second_bytes]
        if any(SPACE in w for w in words) or any(
                b"".join(map(table.__getitem__, chain.from_iterable(side))) != "".join(spaced).encode()
                for table, side in zip(tables, sides)):
            for i, word in enumerate(spaced):
                if any(b"".join(map(table.__getitem__, side[i])) != word.encode() for table, side in zip(tables, sides)):
                    valid[i] = False
                    sides[0][i] = sides[1][i] = []
        counts = [np.fromiter(map(len, side), np.int64, len(words)) for side in sides]
        ids = [np.fromiter(chain.from_iterable(side), np.int64, n.sum()) for side, n in zip(sides, counts)]
        ends = [np.cumsum(size[i]) for size, i in zip(self.sizes, ids)]
        borders = np.intersect1d(*ends, assume_unique=True)
        group = [np.searchsorted(borders, e) for e in ends]
        word_of = np.repeat(np.arange(len(words)), counts[0])
        own = np.zeros(len(borders), np.int64)               # word of each group
        own[group[0]] = word_of
        # Links: the distinct ids of a group on either side, each with its number of places.
        (a, n_a), (b, n_b) = [np.unique(g << ID_BITS | i, return_counts=True) for g, i in zip(group, ids)]
        in_b = np.bincount(b >> ID_BITS, minlength=len(borders))
        repeat = in_b[a >> ID_BITS]
        other = ranges((np.cumsum(in_b) - in_b)[a >> ID_BITS], repeat)
        mask = (1 << ID_BITS) - 1
        pairs = np.repeat((a & mask) << ID_BITS, repeat) | b[other] & mask
        links = np.repeat(n_a, repeat) * n_b[other]
        pair_word = own[np.repeat(a >> ID_BITS, repeat)]
        measures = np.stack([valid, *counts, np.bincount(own, minlength=len(words)),
                             np.bincount(pair_word, links, len(words)).astype(np.int64)], 1)
        # Every group written as its ids on either side.
        place = np.concatenate([group[0] * 2, group[1] * 2 + 1])
        order = np.argsort(place, kind="stable")
        place = place[order]
        step = np.append(np.diff(place), 0)
        last = np.cumsum(counts[0] + counts[1])
        kind = np.where(step == 0, 0, np.where(place % 2 == 0, 1, 2))
        kind[last[counts[0] > 0] - 1] = 3
        written = list(map(add, map(str, np.concatenate(ids)[order].tolist()), _SEPARATORS[kind].tolist()))
        self.strings += ["".join(written[i:j]) for i, j in zip([0, *last.tolist()], last.tolist())]
        self.numbers.update(zip(words, range(len(self.numbers), len(self.numbers) + len(words))))
        self.measures = np.concatenate([self.measures, measures])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.bincount(pair_word, minlength=len(words)))])
        self.pairs, self.links = np.concatenate([self.pairs, pairs]), np.concatenate([self.links, links])

    def align(self, texts: list[str]) -> dict:
        """Measures and distinct linked id pairs of each text; all zero or empty
        if the tokens do not spell the text."""
        if len(self.numbers) > MEMO_WORDS:
            self.forget(MEMO_WORDS // 2)
        words = list(map(self.words, texts))
        new = set(chain.from_iterable(words)) - self.numbers.keys()
        if new:
            self.learn(sorted(new))
        sizes = np.fromiter(map(len, words), np.int64, len(texts))
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        used = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(words)), np.int64, bounds[-1])
        measures = np.add.reduceat(self.measures[used], bounds[:-1])
        valid = measures[:, 0] == sizes
        measures[~valid] = 0
        digests = []
        for good, i, j in zip(valid.tolist(), bounds[:-1].tolist(), bounds[1:].tolist()):
            groups = ";".join(map(self.strings.__getitem__, used[i:j].tolist())) if good else ""
            digests.append(hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        once, times = np.unique(np.repeat(np.arange(len(texts)), sizes) * len(self.numbers) + used, return_counts=True)
        text, word = np.divmod(once, len(self.numbers))
        kept = valid[text]
        text, word, times = text[kept], word[kept], times[kept]
        counts = self.starts[word + 1] - self.starts[word]
        at = ranges(self.starts[word], counts)
        keys = np.repeat(text, counts) << 2 * ID_BITS | self.pairs[at]
        order = np.argsort(keys)
        keys, links = keys[order], (self.links[at] * np.repeat(times, counts))[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
        links = np.add.reduceat(links, first) if len(first) else links
        keys = keys[first]
        offsets = np.searchsorted(keys >> 2 * ID_BITS, np.arange(len(texts) + 1)).astype(np.int32)
        mask = (1 << ID_BITS) - 1

        def by_text(values, kind):
            return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(kind)))

        return {"n_a": measures[:, 1], "n_b": measures[:, 2], "n_groups": measures[:, 3], "n_links": measures[:, 4],
                "groups_sha256": pa.array(digests, pa.string()), "a": by_text(keys >> ID_BITS & mask, np.int32),
                "b": by_text(keys & mask, np.int32), "links": by_text(links, np.int64)}


@lru_cache(maxsize=1)
def _aligner(tokenizer: str, model: bytes) -> WordAligner:
    return WordAligner(tokenizer, model)


ALIGNED = ("key binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "a array<int>, b array<int>, links array<long>")


def align_distinct(texts: DataFrame, tokenizer_path: str, model_path: str) -> DataFrame:
    """Measures and linked pairs of distinct texts given as (key, copies, text)."""
    context = texts.sparkSession.sparkContext
    with open(tokenizer_path, encoding="utf-8") as one, open(model_path, "rb") as two:
        vocabularies = context.broadcast((one.read(), two.read()))

    def align(batch):
        aligner = _aligner(*vocabularies.value)
        sizes = np.cumsum(np.asarray(batch.column("n_bytes")))
        first = 0
        while first < len(sizes):
            done = sizes[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(sizes, done + SLICE_BYTES)))
            part = batch.slice(first, last - first)
            yield {"key": part.column("key"), "copies": part.column("copies"),
                   **aligner.align(part.column("text").to_pylist())}
            first = last

    return map_batches(texts.withColumn("n_bytes", F.octet_length("text")), align, ALIGNED)


def _flat_pairs(batch) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a batch of texts, and the row of each."""
    a, b = batch.column("a"), batch.column("b")
    row = np.repeat(np.arange(len(a)), np.diff(np.asarray(a.offsets)))
    return np.asarray(a.flatten()).astype(np.int64) << ID_BITS | np.asarray(b.flatten()), row


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Documents that link each id pair, and whether no pair with the same
    first id is linked in more."""
    def tally(batch):
        pairs, row = _flat_pairs(batch)
        found, place = np.unique(pairs, return_inverse=True)
        yield {"pair": found, "n": np.bincount(place, np.asarray(batch.column("copies"))[row], len(found)).astype(np.int64)}

    counts = map_batches(aligned.select("copies", "a", "b"), tally, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    # At most one row for each id of the second vocabulary in a window.
    most = F.max("n").over(Window.partitionBy(F.shiftright("pair", ID_BITS)))
    return counts.select("pair", "n", (F.col("n") == most).alias("best"))


def _head_limit(counts: DataFrame, head_pairs: int) -> int:
    """Smallest power of two that at most `head_pairs` pairs reach."""
    steps = {int(r[0]): r[1] for r in counts.groupBy(F.floor(F.log2("n"))).count().collect()}
    above = 0
    for step in sorted(steps, reverse=True):
        above += steps[step]
        if above > head_pairs:
            return 2 ** (step + 1)
    return 1


def weigh_links(aligned: DataFrame, counts: DataFrame, head_pairs: int = HEAD_PAIRS) -> DataFrame:
    """Per text: its links whose pair is the best of its first id, and the sum
    of the pair counts over its links.

    The most frequent pairs, at most `head_pairs`, go to every task, which
    also keeps hot pairs out of the shuffle; the rare ones are joined.
    """
    limit = _head_limit(counts, head_pairs)
    head = counts.where(F.col("n") >= limit).toArrow().sort_by("pair")
    shared = counts.sparkSession.sparkContext.broadcast(tuple(
        np.concatenate([head.column(c).to_numpy(), [end]]) for c, end in (("pair", -1), ("n", 0), ("best", False))))

    def look_up(batch):
        known, n, best = shared.value
        pairs, row = _flat_pairs(batch)
        at = np.searchsorted(known[:-1], pairs)
        return pairs, row, np.asarray(batch.column("links").flatten()), known[at] == pairs, n[at], best[at]

    def frequent(batch):
        _, row, links, found, n, best = look_up(batch)
        rows = len(batch.column("key"))
        sums = np.zeros((2, rows), np.int64)
        np.add.at(sums[0], row[found], (links * best)[found])
        np.add.at(sums[1], row[found], (links * n)[found])
        yield {"key": batch.column("key"), "n_best": sums[0], "count_sum": sums[1]}

    def rare(batch):
        pairs, row, links, found, _, _ = look_up(batch)
        yield {"key": batch.column("key").take(pa.array(row[~found])), "pair": pairs[~found], "links": links[~found]}

    own = aligned.select("key", "a", "b", "links")
    joined = (map_batches(own, rare, "key binary, pair long, links long").join(counts.where(F.col("n") < limit), "pair")
              .select("key", F.when(F.col("best"), F.col("links")).otherwise(0).alias("n_best"),
                      (F.col("links") * F.col("n")).alias("count_sum")))
    return (map_batches(own, frequent, "key binary, n_best long, count_sum long").unionByName(joined)
            .groupBy("key").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))


MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def align_tokenizers(docs: DataFrame, tokenizer_path: str, model_path: str, id_col: str = "doc_id",
                     text_col: str = "text", head_pairs: int = HEAD_PAIRS) -> DataFrame:
    """How the tokens of a byte-level BPE (A) and a piece BPE (B) line up in every text.

    One row per input row: the id, tokens of each, groups, links, links whose
    pair is the most frequent of its A id, the sum of the pair counts over the
    links, and a digest of the groups.  A pair counts once for each document
    that links it, so repeated rows count as often as they occur.  Texts that
    are null, empty or not spelled by their tokens have zeros and no digest.
    Other columns are left out.
    """
    spark = docs.sparkSession
    rows = texts_by_id(docs, id_col, text_col)
    key = F.unhex(F.sha2("text", 256))
    distinct = (rows.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
                .select(key.alias("key"), "copies", "text"))
    folder = fresh_dir(spark, "alignment")
    align_distinct(distinct, tokenizer_path, model_path).write.option("compression", "zstd").parquet(f"{folder}/texts")
    aligned = spark.read.parquet(f"{folder}/texts")
    pair_counts(aligned).write.parquet(f"{folder}/pairs")
    weights = weigh_links(aligned, spark.read.parquet(f"{folder}/pairs"), head_pairs)
    measures = settled(aligned.drop("a", "b", "links").join(weights, "key"))
    filled = join_copies(rows.where("text <> ''").select("id", key.alias("key")), measures, "key", "copies")
    zero = F.lit(0).cast("long")
    without = rows.where("text is null or text = ''").select("id", *[zero.alias(c) for c in MEASURES], F.lit("").alias("groups_sha256"))
    return filled.select("id", *MEASURES, "groups_sha256").unionByName(without).withColumnRenamed("id", id_col)


def document_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of all documents under the 50,000-token and the 32,000-piece vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokenizers(spark.read.parquet(f"{data_dir}/documents.parquet"),
                            os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
