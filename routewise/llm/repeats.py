"""Exact removal of passages that an earlier document has as well.

A byte is removed if a run of `length` bytes that covers it also starts in a
document with a smaller id.  Every such run has an anchor, the stretch of a few
bytes in it with the smallest hash, and equal runs have equal anchors.  Runs are
therefore dealt to partitions by their anchor; neighbouring runs that share one
travel as a single fragment of text.  Each partition sorts its runs by content
and finds the first document of each.  Runs with a very common
anchor are told apart by a second one.  Those that have both in common are
shared out among several partitions; what is first in one of these is then
compared with the first of the others.  Whole copies of an earlier document are found
first and take no part in this.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.llm.shingles import mix, text_slices
from routewise.llm.tasks import join_small, map_batches, settled, ship_package, texts_by_id

LENGTH = 50
ANCHOR = 8
SLICE_BYTES = 2_000_000          # of text that is dealt at once; longer slices compress better
PARTITION_BYTES = 4_000_000      # of text whose runs one partition sorts, on average
FRAGMENT_RUNS = 1 << 15          # at most, so that long uniform text can be shared out
SAMPLE_BYTES = 4096              # of text in each stretch that is looked at for common anchors
SAMPLE_EVERY = 16                # one stretch in so many

_FACTOR = np.uint64(0xD6E8FEB86659FD93)
NONE = np.zeros(0, np.uint64)
_VALUES = np.random.default_rng(77).integers(1, 2**63, 256, dtype=np.uint64)


def _window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of the `width` bytes that start at each position, by doubling."""
    total, size, done, out = _VALUES[data], 1, 0, None
    power = _FACTOR
    while True:
        if width & size:
            if out is None:
                out = total
            else:                                        # the part so far, then the next `size` bytes
                n = len(data) - done - size + 1
                out = out[:n] * power + total[done:done + n]
            done += size
        if done == width:
            return mix(out)
        total = total[:-size] * power + total[size:]
        power, size = power * power, size * 2


def _least(values: np.ndarray, reach: int) -> np.ndarray:
    """Smallest of the `reach` values that start at each position."""
    step = 1
    while 2 * step <= reach:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[:len(values) - (reach - step)], values[reach - step:]) if step < reach else values


def _among(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each value in a sorted array, and whether it is there."""
    at = np.minimum(np.searchsorted(known, values), max(len(known) - 1, 0))
    return at, known[at] == values if len(known) else np.zeros(len(values), bool)


def fragments(offsets: np.ndarray, data: np.ndarray, length: int, common: np.ndarray = NONE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring runs of a text that share an anchor; common anchors are joined with a second one.

    Returns (anchor hash, text, first byte in the slice, runs) of each fragment.
    """
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none.view(np.uint64), none, none, none
    reach = length - ANCHOR + 1
    grams = _window_hashes(data, ANCHOR)
    low = _least(grams >> np.uint64(1), reach)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    at = np.flatnonzero(text[:len(low)] == text[length - 1:])
    if not len(at):
        return none.view(np.uint64), none, none, none
    anchor = low[at]
    if len(common):
        new = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        wide = np.repeat(_among(anchor[new], common)[1], np.diff(np.append(new, len(at))))
        second = _least(mix(grams ^ _FACTOR), reach)[at[wide]]
        anchor[wide] = mix(anchor[wide] ^ second) >> np.uint64(1)
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (np.diff(at) > 1) | (np.diff(at // FRAGMENT_RUNS) > 0)]))
    return anchor[new], text[at[new]], at[new], np.diff(np.append(new, len(at)))


def _gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices of consecutive stretches, one after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def _pack(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, n: int, kind: str) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, n * np.dtype(kind).itemsize, "zstd", asbytes=True), kind)


def common_anchors(texts: DataFrame, length: int, common: np.ndarray = NONE) -> tuple[np.ndarray, np.ndarray]:
    """Anchors with too many runs for one partition, sorted, and the number of
    partitions for each.

    Estimated from stretches of all texts: where a run is compared does not
    change what is found.
    """
    def count(batch):
        for _, _, data in text_slices(batch.column("text"), SLICE_BYTES):
            pieces = [data[i:i + SAMPLE_BYTES] for i in range(0, len(data), SAMPLE_BYTES * SAMPLE_EVERY)]
            if pieces:
                anchor, _, _, runs = fragments(np.cumsum([0, *map(len, pieces)]), np.concatenate(pieces), length, common)
                own, at = np.unique(anchor, return_inverse=True)
                yield {"anchor": own.astype(np.int64), "runs": np.bincount(at, runs, len(own)).astype(np.int64) * SAMPLE_EVERY}

    most = PARTITION_BYTES // 2
    found = (map_batches(texts, count, "anchor long, runs long").groupBy("anchor").agg(F.sum("runs").alias("runs"))
             .where(F.col("runs") > most).toArrow().sort_by("anchor"))
    return np.asarray(found["anchor"]).astype(np.uint64), np.asarray(found["runs"]).astype(np.uint64) // np.uint64(most) + np.uint64(1)


def _deal(texts: DataFrame, parts: int, length: int) -> tuple[DataFrame, bool]:
    """One row per slice of texts and partition, with that partition's fragments.

    Fragments that several partitions share have rows of their own, marked
    shared; also returns whether there can be any.
    """
    common, shares = common_anchors(texts, length)
    hot, shares = common_anchors(texts, length, common) if len(common) else (common, shares)

    def deal(batch):
        ids = np.asarray(batch.column("id"))
        for first, offsets, data in text_slices(batch.column("text"), SLICE_BYTES):
            anchor, text, start, runs = fragments(offsets, data, length, common)
            at, shared = _among(anchor, hot)
            if len(hot):
                block = mix(ids[first + text].astype(np.uint64) * _FACTOR + (start // FRAGMENT_RUNS).astype(np.uint64))
                anchor = anchor + np.where(shared, block % shares[at], np.uint64(0))
            part = (anchor % np.uint64(parts)).astype(np.int64) * 2 + shared
            order = np.argsort(part, kind="stable")
            used, cuts = np.unique(part[order], return_index=True)
            columns = {c: [] for c in ("ids", "starts", "runs", "bytes")}
            counts = np.diff(np.append(cuts, len(order)))
            for cut, n in zip(cuts, counts):
                own = order[cut:cut + n]
                columns["ids"].append(_pack(np.diff(ids[first + text[own]], prepend=0)))
                columns["starts"].append(_pack((start[own] - offsets[text[own]]).astype("<u4")))
                columns["runs"].append(_pack(runs[own].astype("<u2")))
                columns["bytes"].append(_pack(data[_gather(start[own], runs[own] + length - 1)]))
            yield {"part": (used // 2).astype(np.int32), "shared": used % 2 > 0, "n": counts.astype(np.int32)} | {c: pa.array(v, pa.binary()) for c, v in columns.items()}

    return map_batches(texts, deal, "part int, shared boolean, n int, ids binary, starts binary, runs binary, bytes binary"), len(hot) > 0


def _repeated_spans(dealt: DataFrame, length: int) -> DataFrame:
    """(id, start, end, run) of stretches covered by runs that an earlier text has.

    Where run is not null, the stretch is covered by that one run of a common
    anchor, and no earlier text of the same partition has it.
    """
    def compare(table):
        ids, starts, runs, hashes, shared = [], [], [], [], []
        for row in zip(*(table.column(c).to_pylist() for c in ("n", "ids", "starts", "runs", "bytes", "shared"))):
            n = row[0]
            own = _unpack(row[3], n, "<u2").astype(np.int64)
            shared.append(np.full(int(own.sum()), row[5]))
            data = _unpack(row[4], int((own + length - 1).sum()), "u1")
            begin = np.cumsum(own + length - 1) - own - length + 1
            hashes.append(_window_hashes(data, length)[_gather(begin, own)])
            ids.append(np.cumsum(_unpack(row[1], n, "<i8")))
            starts.append(_unpack(row[2], n, "<u4").astype(np.int64))
            runs.append(own)
        ids, starts, runs, hashes = (np.concatenate(x) for x in (ids, starts, runs, hashes))
        order = np.argsort(hashes)
        ordered = hashes[order]
        edge = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        del ordered
        owner = np.repeat(ids, runs)
        first = np.minimum.reduceat(owner[order], edge)
        earlier = np.empty(len(order), bool)
        earlier[order] = np.repeat(first, np.diff(np.append(edge, len(order)))) < owner[order]
        fragment = np.repeat(np.arange(len(runs)), runs)
        place = starts[fragment] + np.arange(len(fragment)) - np.repeat(np.cumsum(runs) - runs, runs)

        def stretches(hit, new, run):
            new = np.flatnonzero(np.concatenate([np.ones(min(len(hit), 1), bool), new]))
            last = np.append(new[1:], len(hit))[:len(new)] - 1
            return pa.table({"id": owner[hit[new]], "start": place[hit[new]].astype(np.int32), "end": (place[hit[last]] + length).astype(np.int32),
                             "run": pa.array(run[hit[new]].view(np.int64)) if run is not None else pa.nulls(len(new), pa.int64())})

        hit = np.flatnonzero(earlier)
        found = stretches(hit, (np.diff(hit) > 1) | (np.diff(fragment[hit]) > 0), None)
        left = np.flatnonzero(np.concatenate(shared) & ~earlier)
        if not len(left):
            return found
        left = left[np.lexsort((place[left], hashes[left]))]
        return pa.concat_tables([found, stretches(left, (hashes[left[1:]] != hashes[left[:-1]]) | (np.diff(place[left]) > length), hashes)])

    return dealt.groupBy("part").applyInArrow(compare, "id long, start int, end int, run long")


def _across_partitions(found: DataFrame) -> DataFrame:
    """Settle the runs that are the first of their partition: all but the first of these are repeats."""
    found = settled(found)
    firsts = found.where("run is not null").groupBy("run").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    later = found.join(firsts, "run").where("id > first")
    return found.where("run is null").unionByName(later.select(found.columns))


def at_words(text: bytes, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Narrow spans to whole words, each with the white space after it.

    Words end at white space; a Chinese or Japanese character is a word.
    """
    data = np.frombuffer(text, np.uint8)
    white, lead = np.isin(data, [9, 10, 11, 12, 13, 32]), (data & 0xC0) != 0x80
    single = (lead & (((data >= 0xE3) & (data <= 0xE9)) | (data == 0xF0)))[np.maximum.accumulate(np.where(lead, np.arange(len(data)), 0))]
    apart = white | single
    border = np.concatenate([[True], lead[1:] & (apart[1:] | apart[:-1]), [True]])
    ends, begins = np.flatnonzero(border), np.flatnonzero(border & ~np.append(white, False))
    start = begins[np.searchsorted(begins, start)]
    end = begins[np.searchsorted(begins, ends[np.searchsorted(ends, end, "right") - 1])]
    return start[start < end], end[start < end]


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text",
                   carry: tuple[str, ...] = (), whole_words: bool = False) -> DataFrame:
    """Cut out of every text what runs of `length` bytes share with earlier texts.

    Texts are UTF-8 bytes; null texts have none.  One row per input row: the
    id, n_bytes, n_removed, spans (start and end of each maximal removed run)
    and kept (the remaining bytes, joined).  Runs are judged on the input, not
    on what is left.  With `whole_words`, words that a run covers in part stay.
    Rows without an id are kept whole; an id should stand
    for one text, as spans are found by id.  The columns named in `carry` come
    along in one column, carried; others are left out.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                        F.struct(*carry, F.lit(0).alias("_")).alias("carried"))
    carried = texts.schema["carried"].dataType.simpleString()
    sizes = settled(texts.select("id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sum"))
                    .where(F.col("id").isNotNull() & (F.col("n_bytes") >= length)))
    firsts = sizes.groupBy("sum").agg(F.min("id").alias("first"))
    copies = settled(sizes.join(firsts, "sum").where("id > first").select("id").distinct())
    texts_left = join_small(texts, copies, "id", "left_anti")
    total = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    compared = texts_left.where(F.col("id").isNotNull()).select("id", "text")
    dealt, shared = _deal(compared, total // PARTITION_BYTES + 1, length)
    found = _repeated_spans(dealt, length)
    spans = settled((_across_partitions(found) if shared else found).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("found")))
    touched = join_small(texts_left, spans.select("id"), "id", "left_semi")
    untouched = join_small(texts_left, spans.select("id"), "id", "left_anti")

    def cut(batch):
        lists = batch.column("found")
        for first in range(0, batch.num_rows, 500):
            part = batch.slice(first, 500)
            rows = []
            for text, found in zip(part.column("text").cast(pa.binary()).to_pylist(), lists.slice(first, 500)):
                pairs = found.values
                start, end = (np.asarray(pairs.field(c)).astype(np.int64) for c in ("start", "end"))
                order = np.argsort(start, kind="stable")
                start, end = start[order], np.minimum(np.maximum.accumulate(end[order]), len(text))
                new = np.flatnonzero(np.concatenate([[True], start[1:] > end[:-1]]))
                start, end = start[new], end[np.append(new[1:], len(end)) - 1]
                if whole_words:
                    start, end = at_words(text, start, end)
                kept = b"".join(text[a:b] for a, b in zip([0, *end.tolist()], [*start.tolist(), len(text)]))
                rows.append((len(text), len(text) - len(kept), [{"start": a, "end": b} for a, b in zip(start.tolist(), end.tolist())], kept))
            size, removed, own, kept = zip(*rows)
            yield {"id": part.column("id"), "carried": part.column("carried"), "n_bytes": pa.array(size, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                   "spans": pa.array(own, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                   "kept": pa.array(kept, pa.binary())}

    cleaned = map_batches(touched.join(spans, "id"), cut,
                          f"id long, carried {carried}, n_bytes long, n_removed long, "
                          "spans array<struct<start:long,end:long>>, kept binary")
    size = F.octet_length("text").cast("long")
    every = F.array(F.struct(F.lit(0).cast("long").alias("start"), size.alias("end")))
    whole = untouched.select("id", "carried", size.alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
                             F.slice(every, 1, 0).alias("spans"), F.col("text").cast("binary").alias("kept"))
    gone = join_small(texts, copies, "id").select("id", "carried", size.alias("n_bytes"), size.alias("n_removed"),
                                                  every.alias("spans"), F.lit(b"").alias("kept"))
    return cleaned.unionByName(whole).unionByName(gone).withColumn("carried", F.col("carried").dropFields("_") if carry else F.lit(None)) \
        .withColumnRenamed("id", id_col)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What 50-byte runs of earlier documents take from every document."""
    cleaned = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                          F.sha2("kept", 256).alias("kept_sha256"))
