"""Phrases whose words go together more often than their parts suggest.

Texts are written once as blocks of word codes, each with its own vocabulary,
so that only vocabularies are shuffled.  Frequent words are ranked by frequency.
In a block, neighbouring words are pairs of ranks: the pairs fall into square
tiles, full tiles are counted by direct address and the others as sorted
coordinates.  Frequent pairs are ranked in turn, and neighbours among them, which
share a word, are the phrases of three words, and so on.  A phrase is frequent
only if all its parts are, so nothing is lost on the way.
"""

from __future__ import annotations

import uuid
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routewise.llm.shingles import text_slices
from routewise.llm.tasks import give_back_memory, map_batches
from routewise.session import fresh_dir

BLOCK_BYTES = 6_000_000
HEAD_ITEMS = 2_000_000           # most frequent words or phrases that every task holds; the others are joined
GROUP_ROWS = 1_000_000           # in a row group; a block is one by itself, since readers hold a whole group
RANK_BITS = 31
TILE = 1024
LONGEST = 4                      # words of a phrase, at most
LEAST = 30                       # occurrences of a phrase, at least
TOP = 2000                       # phrases reported for each language
COVERED = 80                     # percent of a phrase's occurrences that hide it inside a longer one

_BREAK = 0xFF                    # no UTF-8 text has this byte
_FOLD = bytearray(range(256))
_FOLD[65:91] = range(97, 123)
_FOLD[9] = 32
for _mark in b".,;:!?\n\v\f\r":
    _FOLD[_mark] = _BREAK


def code_words(texts: pa.Array) -> list[tuple[np.ndarray, pa.Array, np.ndarray]]:
    """Blocks of word codes: (codes in order, -1 where a phrase may not go on; words; their counts)."""
    out = []
    for _, offsets, data in text_slices(texts, BLOCK_BYTES):
        folded = np.frombuffer(data.tobytes().translate(bytes(_FOLD)), np.uint8)
        parts = np.insert(folded, offsets[1:-1], _BREAK).tobytes().replace(b"\xff", b" \xff ").split()
        codes = defaultdict()
        codes.default_factory = codes.__len__
        codes[b"\xff"]
        sequence = np.fromiter(map(codes.__getitem__, parts), np.int32, len(parts)) - 1
        if len(codes) > 1:
            out.append((sequence, pa.array(list(codes)[1:], pa.binary()).cast(pa.string()),
                        np.bincount(sequence[sequence >= 0], minlength=len(codes) - 1)))
    return out


def count_pairs(left: np.ndarray, right: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of ranks below `size`: (left, right, count, pair at each place)."""
    across = -(-size // TILE) or 1
    tile = left // TILE * across + right // TILE
    place, cells, counts, done = np.empty(len(left), np.int64), [], [], 0
    rest = np.ones(len(left), bool)
    for full in np.flatnonzero(np.bincount(tile) >= TILE * TILE // 16):
        own = np.flatnonzero(tile == full)
        cell = left[own] % TILE * TILE + right[own] % TILE
        dense = np.bincount(cell, minlength=TILE * TILE)
        found = np.flatnonzero(dense)
        place[own] = (np.cumsum(dense > 0) - 1 + done)[cell]
        cells.append((full // across * TILE + found // TILE) * size + full % across * TILE + found % TILE)
        counts.append(dense[found])
        done += len(found)
        rest[own] = False
    found, at, sparse = np.unique(left[rest] * size + right[rest], return_inverse=True, return_counts=True)
    place[rest] = at + done
    cells = np.concatenate([*cells, found])
    return cells // max(size, 1), cells % max(size, 1), np.concatenate([*counts, sparse]), place


def _ints(values: np.ndarray) -> pa.Array:
    return pa.array([values.astype(np.int32).tobytes()], pa.binary())


def _one_list(values) -> pa.Array:
    values = values if isinstance(values, pa.Array) else pa.array(values.astype(np.int64))
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def word_blocks(texts: DataFrame) -> DataFrame:
    """Blocks of word codes from rows of lang and text."""
    def code(batch):
        lang = batch.column("lang")
        for name in lang.unique().to_pylist():
            own = batch.column("text").filter(pa.array(np.asarray(lang) == name))
            for sequence, words, counts in code_words(own):
                yield {"block": pa.array([uuid.uuid4().int >> 65]), "codes": _ints(sequence), "lang": pa.array([name]),
                       "part": _one_list(words), "n": _one_list(counts)}

    return map_batches(texts, code, "block long, codes binary, lang string, part array<string>, n array<long>")


def pair_blocks(blocks: DataFrame, items: DataFrame, ranks: DataFrame, head_items: int) -> DataFrame:
    """Blocks of the pairs of neighbouring frequent items.

    Every task holds the `head_items` most frequent items.  The ranks of others
    are joined with the items of each block, of which there are at most as many
    as the block has places.
    """
    name = "part" if "part" in ranks.columns else "pair"
    head = ranks.where(F.col("rank") < head_items).toArrow()
    if name == "part":
        known = {lang: (own.column("part").combine_chunks(), own.column("rank").to_numpy())
                 for lang in head.column("lang").unique().to_pylist()
                 for own in [head.filter(pa.compute.equal(head.column("lang"), lang))]}
    else:
        head = head.sort_by("pair")
        known = np.append(head.column("pair").to_numpy(), -1), np.append(head.column("rank").to_numpy(), -1)
    shared = blocks.sparkSession.sparkContext.broadcast(known)
    others = ranks.where(F.col("rank") >= head_items)

    def ranks_of(lang, values):
        if name == "pair":
            pairs, rank = shared.value
            at = np.searchsorted(pairs[:-1], values.to_numpy(zero_copy_only=False))
            return np.where(pairs[at] == values.to_numpy(zero_copy_only=False), rank[at], -1)
        words, rank = shared.value.get(lang, (pa.array([], pa.string()), np.zeros(0, np.int64)))
        at = pa.compute.index_in(values, value_set=words).fill_null(len(words))
        return np.append(rank, -1)[np.asarray(at)]

    def pair(batch, more=None):
        langs = batch.column("lang").to_pylist() if name == "part" else [None] * len(batch.column("codes"))
        for lang, codes, values in zip(langs, batch.column("codes"), batch.column(name)):
            rank = ranks_of(lang, values.values)
            if more is not None:
                rank[more.column("code").to_numpy()] = more.column("rank").to_numpy()
            found = np.flatnonzero(rank >= 0)
            found = found[np.argsort(rank[found])]
            local = np.full(len(rank) + 1, -1)                  # the block's own ranks, without gaps
            local[found] = np.arange(len(found))
            sequence = local[np.frombuffer(codes.as_py(), np.int32)]
            both = (sequence[:-1] >= 0) & (sequence[1:] >= 0)
            left, right, counts, place = count_pairs(sequence[:-1][both], sequence[1:][both], len(found))
            pairs = np.full(len(both), -1)
            pairs[both] = place
            kept = both.copy()                                  # one break does for several
            kept[1:] |= both[:-1]
            if len(counts):
                rank = rank[found]
                yield {"block": pa.array([uuid.uuid4().int >> 65]), "codes": _ints(pairs[kept]),
                       "pair": _one_list(rank[left] << RANK_BITS | rank[right]), "n": _one_list(counts)}

    schema = "block long, codes binary, pair array<long>, n array<long>"
    if others.isEmpty():
        return map_batches(blocks.select("codes", *_identity(name)), pair, schema)

    def pair_one(block, own):
        tables = [pa.table(columns) for columns in pair(block, own)]
        give_back_memory()
        return tables[0] if tables else pa.table({"block": pa.array([], pa.int64()), "codes": pa.array([], pa.binary()),
                                                  "pair": pa.array([], pa.list_(pa.int64())), "n": pa.array([], pa.list_(pa.int64()))})

    # Sorted by block, the ranks pass one block after another and are never gathered in lists.
    own = items.join(others, _identity(name)).select(F.col("block").alias("of"), "code", "rank")
    grouped = blocks.select("block", "codes", *_identity(name)).groupBy("block")
    return grouped.cogroup(own.groupBy("of")).applyInArrow(pair_one, schema)


def _identity(name: str) -> list[str]:
    return ["lang", "part"] if name == "part" else ["pair"]


def _items(blocks: DataFrame, name: str) -> DataFrame:
    """One row for each distinct item of each block."""
    items = blocks.select("block", *_identity(name)[:-1], F.posexplode(F.arrays_zip(name, "n")).alias("code", "item"))
    return items.select("block", "code", *_identity(name)[:-1], f"item.{name}", "item.n")


def with_ranks(placed: DataFrame) -> DataFrame:
    """Ranks from 0 for a stored table whose column `at` is monotonically_increasing_id() of a sorted one."""
    sizes = {r[0]: r[1] for r in placed.groupBy(F.shiftright("at", 33)).count().collect()}
    before, total = [F.lit(-1), F.lit(0)], 0
    for part in sorted(sizes):
        before += [F.lit(part), F.lit(total)]
        total += sizes[part]
    inside = F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.withColumn("rank", F.element_at(F.create_map(*[x.cast("long") for x in before]), F.shiftright("at", 33)) + inside).drop("at")


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(2,000,000 a / (left + right)), in numbers that cannot overflow."""
    wide = "decimal(20,0)"
    return F.call_function("div", (F.lit(2_000_000).cast("decimal(7,0)") * a.cast(wide)), (left.cast(wide) + right.cast(wide)))


def mine_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST,
                 top: int = TOP, covered: int = COVERED, head_items: int = HEAD_ITEMS) -> DataFrame:
    """The phrases of two to four words of each language that go together best.

    Words are separated by spaces and tabs, and A-Z count as a-z; phrases stop
    at `.,;:!?` and line ends.  A phrase of at least `least` occurrences is cut
    into two parts where 2,000,000 * a / (l + r) is lowest, from the occurrences
    of phrase and parts.  It is left out if a longer phrase covers `covered`
    percent of its occurrences.  The result has the `top` phrases of each
    language: lang (`und` if null), rank, phrase, a, l, r, n (all words of the
    language) and score.  Null and empty texts have no words; repeated rows
    count as often as they occur.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "phrases")

    def stored(df: DataFrame, name: str, group_rows: int = GROUP_ROWS) -> DataFrame:
        df.write.option("compression", "zstd").option("parquet.block.row.count.limit", group_rows).parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    blocks = stored(word_blocks(texts.where("text <> ''")), "blocks_1", 1)
    words_of = None
    levels = []
    for size in range(1, LONGEST + 1):
        name = "part" if size == 1 else "pair"
        items = _items(blocks, name)
        totals = items.groupBy(*_identity(name)).agg(F.sum("n").alias("a"))
        if size == 1:
            totals = stored(totals, "words")
            words_of = totals.groupBy("lang").agg(F.sum("a").alias("n"))
        order = totals.where(F.col("a") >= least).orderBy(F.desc("a"), *_identity(name))
        ranked = with_ranks(stored(order.withColumn("at", F.monotonically_increasing_id()), f"ranks_{size}"))
        levels.append(stored(_described(ranked, levels[-1] if levels else None), f"phrases_{size}"))
        if size < LONGEST:
            blocks = stored(pair_blocks(blocks, items, ranked.select(*_identity(name), "rank"), head_items), f"blocks_{size + 1}", 1)
    found = None
    for i, phrases in enumerate(levels[1:], 1):
        if i + 1 < len(levels):
            longer = levels[i + 1]
            cover = (longer.select(F.col("left").alias("rank"), "a").unionByName(longer.select(F.col("right").alias("rank"), "a"))
                     .groupBy("rank").agg(F.max("a").alias("longer")))
            wide = "decimal(20,0)"
            phrases = phrases.join(cover, "rank", "left").where(
                F.col("longer").isNull() | (F.col("longer").cast(wide) * 100 < F.col("a").cast(wide) * covered))
        cuts = F.transform(F.sequence(F.lit(1), F.lit(i)), lambda k: F.struct(
            _score(F.col("a"), F.get("heads", k - 1), F.get("tails", F.lit(i) - k)).alias("score"), k.alias("k"),
            F.get("heads", k - 1).alias("l"), F.get("tails", F.lit(i) - k).alias("r")))
        own = phrases.select("lang", F.array_join("words", " ").alias("phrase"), "a", F.array_min(cuts).alias("cut"))
        found = own if found is None else found.unionByName(own)
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(words_of, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a",
                                              "cut.l", "cut.r", "n", "cut.score")


def _described(ranked: DataFrame, shorter: DataFrame | None) -> DataFrame:
    """Add the words of each phrase, and the counts of its beginnings (`heads`)
    and endings (`tails`) by length."""
    if shorter is None:
        own = F.array("a")
        return ranked.select("rank", "lang", F.array("part").alias("words"), "a", own.alias("heads"), own.alias("tails"))
    first = shorter.select(F.col("rank").alias("left"), "lang", F.col("words").alias("begin"), "heads")
    last = shorter.select(F.col("rank").alias("right"), F.slice("words", -1, 1).alias("end"), "tails")
    parts = ranked.select("rank", "a", F.shiftright("pair", RANK_BITS).alias("left"), F.col("pair").bitwiseAND(F.lit((1 << RANK_BITS) - 1)).alias("right"))
    return parts.join(first, "left").join(last, "right").select(
        "rank", "left", "right", "lang", F.concat("begin", "end").alias("words"), "a",
        F.concat("heads", F.array("a")).alias("heads"), F.concat("tails", F.array("a")).alias("tails"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of each language over all documents."""
    return mine_phrases(spark.read.parquet(f"{data_dir}/documents.parquet"))
