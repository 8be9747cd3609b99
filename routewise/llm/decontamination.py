"""Search for benchmark items inside documents.

An item is found in a document that has at least a given share of the item's
five-word shingles.  Items are short and documents long, so their Jaccard
similarity says little; what counts is containment.  Each item keeps a MinHash
sketch, its shingles with the smallest hashes.  The sketch's length follows
the item's size: it has two shingles more than the item may miss, so two of
them stand in every document that holds the item.  Documents with two hits
are compared with the item's whole shingle set.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.llm.shingles import shingle_hashes, shingle_sets, text_slices, word_hashes
from routewise.llm.tasks import map_batches, texts_by_id

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
BLOCK_BYTES = 16_000_000         # of benchmark text that is searched for in one pass over the documents

FOUND = "id long, item_id long, n_shared int, n_item int, containment double"


class ItemIndex:
    """Sketches and shingle sets of a block of items that use k-word shingles."""

    def __init__(self, ids: list[int], sets: list[np.ndarray], k: int, least: float):
        self.ids, self.sets, self.k = np.array(ids, np.int64), sets, k
        self.least = np.array([int(np.ceil(round(least * len(s), 9))) for s in sets])
        sizes = np.array([len(s) for s in sets])
        lengths = np.minimum(sizes, sizes - self.least + 2)
        self.hits = lengths - (sizes - self.least)            # sketch shingles that a match must have
        keys = np.concatenate([s[:n] for s, n in zip(sets, lengths)])
        items = np.repeat(np.arange(len(sets)), lengths)
        order = np.argsort(keys, kind="stable")
        self.items = items[order]
        self.keys, self.first, self.count = np.unique(keys[order], return_index=True, return_counts=True)
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.keys >> np.uint64(44)] = True

    def search(self, hashes: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int]]:
        """(text, item, shared shingles) of every match in a run of texts."""
        at = np.flatnonzero(self.seen[hashes >> np.uint64(44)])
        key = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        same = self.keys[key] == hashes[at]
        at, key = at[same], key[same]
        text = np.searchsorted(bounds, at, "right") - 1
        once = np.unique(text * len(self.keys) + key)          # a repeated shingle is one hit
        text, key = once // len(self.keys), once % len(self.keys)
        counts = self.count[key]
        item = self.items[np.repeat(self.first[key] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
        pairs, hits = np.unique(np.repeat(text, counts) * len(self.ids) + item, return_counts=True)
        found, last, own = [], -1, None
        for pair in pairs[hits >= self.hits[pairs % len(self.ids)]].tolist():
            text, item = divmod(pair, len(self.ids))
            if text != last:
                last, own = text, np.unique(hashes[bounds[text]:bounds[text + 1]])
            place = np.minimum(np.searchsorted(own, self.sets[item]), len(own) - 1)
            shared = int((own[place] == self.sets[item]).sum())
            if shared >= self.least[item]:
                found.append((text, item, shared))
        return found


def index_items(rows: list, least: float) -> list[ItemIndex]:
    """One index per shingle length: items under five words are looked for whole."""
    texts = pa.array([r["text"] for r in rows], pa.string())
    words = np.concatenate([np.diff(word_hashes(o, d)[1]) for _, o, d in text_slices(texts)]) if rows else []
    sets = list(shingle_sets(texts, SHINGLE_WORDS))
    out = []
    for k in range(1, SHINGLE_WORDS + 1):
        own = [i for i, n in enumerate(words) if n and min(n, SHINGLE_WORDS) == k]
        if own:
            own_sets = sets if k == SHINGLE_WORDS else list(shingle_sets(texts, k))
            out.append(ItemIndex([rows[i]["id"] for i in own], [own_sets[i] for i in own], k, least))
    return out


def find_items(docs: DataFrame, items: DataFrame, least: float = CONTAINMENT, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """Documents that hold benchmark items.

    One row per document row and item row that match: the document's id,
    item_id, n_shared and n_item (distinct shingles shared and in all) and
    their quotient, the containment.  Texts and items that are null or have no
    word match nothing; an item of fewer than five words matches where its
    words stand in this order.  Repeated rows match once each.  A large
    benchmark is searched for in blocks, each over all documents.
    """
    spark = docs.sparkSession
    queries = texts_by_id(items, item_col, item_text).where("text is not null")
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    rows = texts_by_id(docs, id_col, text_col).where("text is not null")
    out = None
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(index_items(own, least))

        def search(batch, index=index):
            ids = np.asarray(batch.column("id").fill_null(-1))
            real = batch.column("id").is_valid().to_numpy(zero_copy_only=False)
            for first, offsets, data in text_slices(batch.column("text")):
                words, bounds = word_hashes(offsets, data)
                for part in index.value:
                    hashes, cuts = shingle_hashes(words, bounds, part.k)
                    longer = np.diff(bounds) >= part.k         # shorter texts have another kind of shingle
                    found = [f for f in part.search(hashes, cuts) if longer[f[0]]] if len(hashes) else []
                    if found:
                        text, item, shared = np.array(found).T
                        total = np.array([len(part.sets[i]) for i in item])
                        yield {"id": pa.array(ids[first + text], mask=~real[first + text]), "item_id": part.ids[item],
                               "n_shared": shared.astype(np.int32), "n_item": total.astype(np.int32),
                               "containment": shared / total}

        found = map_batches(rows, search, FOUND)
        out = found if out is None else out.unionByName(found)
    return out.withColumnRenamed("id", id_col)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that hold a passage of the benchmark, with the item."""
    return find_items(spark.read.parquet(f"{data_dir}/documents.parquet"),
                      spark.read.parquet(f"{data_dir}/benchmark.parquet"))
