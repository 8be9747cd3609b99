"""Packing of tokenized documents into training sequences of fixed capacity.

Documents longer than a sequence are cut.  Pieces above a third of the
capacity fit at most two to a sequence, so they are matched: the largest
piece still open takes the largest partner that fits.  Smaller pieces then go,
longest first, into the smallest gap that holds them.

Pieces of one length are interchangeable, so the plan is made from the number
of pieces of each length, which is as small as the capacity whatever the
corpus; each piece finds its place from its rank among its equals.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routewise.llm.tasks import map_batches, settled, ship_package, texts_by_id

CAPACITY = 2048
MEMO_WORDS = 700_000             # encoded words that a worker keeps

_WHITE = " \t\n\r\f\v"
_NOT_WHITE_TO_THE_TOKENIZER = "\x1c\x1d\x1e\x1f"


class WordEncoder:
    """Token ids of a text from a tokenizer whose tokens never span white space.

    Each distinct word is encoded once by the library and remembered.  Plain
    Latin words skip the library's normalizer, which only lower-cases them.
    """

    def __init__(self, model_json: bytes):
        import regex
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_buffer(model_json)
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.split = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+").findall
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {ord(c): level.pre_tokenize_str(c)[0][0] for c in map(chr, range(33, 0x250)) if not c.isspace()}
        # The short way is taken only if it gives the library's ids for this model.
        samples = ["don't", "Thion,", "ÀÉÎ-übér", "a1b22", "x\xa0y", "it's..", "Ǆz"]
        self.plain = all(self._plain(s) == self._library(s) for s in samples)

    def _library(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _part(self, part: str) -> bytes:
        """Ids of a run of letters or signs, one digit or one short ending."""
        ids = self.parts.get(part)
        if ids is None:
            tokens = self.tokenizer.model.tokenize(part if part.isascii() else part.translate(self.letters))
            ids = self.parts[part] = array("I", [t.id for t in tokens]).tobytes()
        return ids

    def _plain(self, word: str) -> bytes:
        word = word.lower()
        if word.isalpha():
            return self._part(word)
        if word[:-1].isalpha() and word[-1] in ".,":
            return self._part(word[:-1]) + self._part(word[-1])
        return b"".join(map(self._part, self.split(word)))

    def _is_plain(self, word: str) -> bool:
        """Printable Latin letters and signs that lower-case one to one, and no control string."""
        return self.plain and "<|" not in word and word.isprintable() and max(word, default="a") < "ɐ" and "İ" not in word

    def encode(self, text: str | None) -> bytes:
        """Little-endian unsigned 32-bit ids of the whole text."""
        if not text:
            return b""
        if any(c in text for c in _NOT_WHITE_TO_THE_TOKENIZER):
            for c in _WHITE:
                text = text.replace(c, " ")
            words = text.split(" ")
        else:
            words = text.split()
        memo = self.words
        try:
            return b"".join(map(memo.__getitem__, words))
        except KeyError:
            for kept in (memo, self.parts):
                if len(kept) > MEMO_WORDS:
                    kept.clear()
            for word in words:
                if word not in memo:
                    memo[word] = self._plain(word) if self._is_plain(word) else self._library(word)
            return b"".join(map(memo.__getitem__, words))


@lru_cache(maxsize=2)
def word_encoder(model_json: bytes) -> WordEncoder:
    return WordEncoder(model_json)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for all pieces, given how many there are of each length.

    Returns runs (length, first rank, end rank, first sequence, offset, each):
    the pieces of that length with ranks in the run fill consecutive
    sequences from the first, `each` to a sequence, from the offset on.
    """
    left = {n: c for n, c in counts.items() if c}
    ranks: dict[int, int] = defaultdict(int)
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)     # gap -> (first sequence, sequences)
    runs, opened = [], 0

    def place(length: int, bins: int, first: int, offset: int, each: int = 1) -> None:
        runs.append((length, ranks[length], ranks[length] + bins * each, first, offset, each))
        ranks[length] += bins * each
        left[length] -= bins * each

    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for length in large:
        while left[length]:
            partner = next((p for p in large if p <= min(length, capacity - length) and left[p] > (p == length)), 0)
            if not partner:
                bins = left[length]
            elif partner == length:
                bins = left[length] // 2
            else:
                bins = min(left[length], left[partner])
            place(length, bins, opened, 0)
            if partner:
                place(partner, bins, opened, length)
            gaps[capacity - length - partner].append((opened, bins))
            opened += bins

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            gap = min((g for g, free in gaps.items() if g >= length and free), default=0)
            if gap:
                first, bins = gaps[gap].pop()
            else:
                gap, first, bins = capacity, opened, -(-left[length] // (capacity // length))
                opened += bins
            each = min(gap // length, left[length])
            used = min(bins, left[length] // each)
            place(length, used, first, capacity - gap, each)
            gaps[gap - each * length].append((first, used))
            if bins > used:
                gaps[gap].append((first + used, bins - used))
    return runs


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, separator: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document's tokens, closed by a separator id, in sequences.

    One row per piece: the id, piece (0, 1, ...), start (tokens of the
    document before it), length, ids_crc32 (of the piece's little-endian
    unsigned 32-bit ids), sequence_id and offset.  Null and empty texts give a
    piece that is only the separator.  Repeated and null ids are packed like
    any others; other columns of `docs` are left out.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())
    end = np.array([separator], "<u4").tobytes()

    def cut(batches):
        encoder = word_encoder(model.value)
        seen = np.zeros(capacity + 1, np.int64)
        part = TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for i, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                ids = encoder.encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    length = len(own) // 4
                    rows.append((i, piece, at // 4, length, zlib.crc32(own), part, int(seen[length])))
                    seen[length] += 1
            names = ["id", "piece", "start", "length", "ids_crc32", "part", "nth"]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names=names)

    ship_package(spark)
    pieces = settled(texts_by_id(docs, id_col, text_col).mapInArrow(
        cut, "id long, piece int, start long, length long, ids_crc32 long, part int, nth long"))

    by_task = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = np.array(sorted(plan_sequences(counts, capacity)), np.int64).reshape(-1, 6)
    plan = spark.sparkContext.broadcast(runs)
    before = by_task.withColumn("before", F.sum("n").over(
        Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)))
    ranked = (pieces.join(before.drop("n"), ["length", "part"])
              .withColumn("nth", F.col("nth") + F.coalesce("before", F.lit(0))))

    def locate(batch):
        table = plan.value
        length, nth = (np.asarray(batch.column(c)) for c in ("length", "nth"))
        span = int(table[:, 2].max(initial=0)) + 1
        run = table[np.searchsorted(table[:, 0] * span + table[:, 1], length * span + nth, "right") - 1]
        since, each = nth - run[:, 1], run[:, 5]
        yield {**{c: batch.column(c) for c in ("id", "piece", "start", "length", "ids_crc32")},
               "sequence_id": run[:, 3] + since // each, "offset": run[:, 4] + since % each * length}

    placed = map_batches(ranked.select("id", "piece", "start", "length", "ids_crc32", "nth"), locate,
                         "id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
    return placed.withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(folder, "word_bpe_49k.json"))
