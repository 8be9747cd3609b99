"""Near duplicates among embedding vectors by sorted random projections.

Equal vectors first become one.  Each pass then gives every vector a key of
random hashes, one after the other, and orders all vectors by it.  The first
hash is the nearest of some vectors drawn at random, the others say which of a
few random directions the vector leans to most, seen from the middle of that
neighbourhood; so a crowded topic is told apart as well as a thin one.  Close
vectors share most hashes, so in some pass they stand close, and each vector is
compared with those that follow it.  Passes go on until a whole round of them
finds no new link.

Passes carry vectors rounded to a byte per component.  Only pairs that rounding
leaves open are looked up in full.  The links join into components, and the
links inside each component are then counted exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.llm.components import connected, local_roots
from routewise.llm.tasks import join_copies, join_small, map_batches, settled, ship_package

COSINE = 0.95
PASSES = 8                       # in a round; the search ends with a round that finds nothing new
WINDOW = 256                     # followers that each vector is compared with
SAMPLE = 20_000                  # vectors that show where neighbourhoods lie; all vectors are searched
CENTERS = 1024
DIRECTIONS = 8                   # of one hash, both ways
HASHES = 12
BLOCK = 2048                     # vectors of a component that one task compares with as many others


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(-1, width)


def unit_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, width, unit): vectors scaled to length 1, as bytes of doubles.

    Leaves out vectors that are null, empty or zero or hold null or non-finite
    components.  Rows that share an id count once, with the smallest vector.
    """
    def scale(batch):
        lists = batch.column("vector")
        sizes = np.diff(np.asarray(lists.offsets))
        for width in np.unique(sizes[sizes > 0]).tolist():
            own = np.flatnonzero(sizes == width)
            values = lists.take(pa.array(own)).flatten().fill_null(np.nan)
            x = np.asarray(values, float).reshape(-1, width)
            with np.errstate(all="ignore"):
                x = x / np.abs(x).max(1, keepdims=True)       # so that squares neither overflow nor vanish
                x = x / np.sqrt((x * x).sum(1, keepdims=True))
            good = np.isfinite(x).all(1)
            yield {"id": batch.column("id").take(pa.array(own[good])), "width": np.full(good.sum(), width, np.int32),
                   "unit": pa.array([row.tobytes() for row in x[good]], pa.binary())}

    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .where("id is not null and vector is not null").groupBy("id").agg(F.min("vector").alias("vector")))
    return map_batches(rows, scale, "id long, width int, unit binary")


def neighbourhoods(sample: pa.Table, number: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Centers and the mean of the vectors nearest to each, by width, for one pass."""
    widths, out = np.asarray(sample.column("width")), {}
    for width in np.unique(widths).tolist():
        x = _matrix(sample.column("unit").filter(pa.array(widths == width)), width).astype(np.float32)
        centers = x[np.random.default_rng([number, width]).permutation(len(x))[:CENTERS]]
        own = np.argmax(x @ centers.T, 1)
        sums = np.zeros_like(centers)
        np.add.at(sums, own, x)
        out[width] = centers, sums / np.maximum(np.bincount(own, minlength=len(centers)), 1)[:, None]
    return out


def pass_keys(x: np.ndarray, number: int, near: tuple[np.ndarray, np.ndarray] | None) -> np.ndarray:
    """The hashes of each vector in one pass, as one number."""
    key = np.zeros(len(x), np.int64)
    if near:
        key = np.argmax(x @ near[0].T, 1)
        x = x - near[1][key]
    directions = np.random.default_rng([number, x.shape[1], 1]).normal(size=(HASHES, x.shape[1], DIRECTIONS)).astype(np.float32)
    for one in directions:
        lean = x @ one
        key = key * (2 * DIRECTIONS) + np.argmax(np.concatenate([lean, -lean], 1), 1)
    return key


def _rounded(x: np.ndarray) -> np.ndarray:
    return np.rint(x / np.abs(x).max(1, keepdims=True) * 127).astype(np.int8)


def window_pairs(rounded: np.ndarray, window: int, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (i, j, sure) of rows at most `window` apart that connect all close ones.

    Rounding turns a vector by a known angle at most; pairs for which that
    decides are not sure.
    """
    x = rounded.astype(np.float32)
    length = np.sqrt((x * x).sum(1, keepdims=True))
    x /= length
    half = np.sqrt(x.shape[1]) / 2
    turn = np.arcsin(np.minimum(1, half / np.maximum(length[:, 0] - half, half))) + 1e-3
    limit = np.arccos(cosine)
    least = np.cos(min(np.pi, limit + 2 * turn.max(initial=0)))
    pairs = [np.zeros((3, 0), np.int64)]
    for first in range(0, len(x), window):
        i, j = np.nonzero(x[first:first + window] @ x[first:first + 2 * window].T >= least)
        i, j = i[i < j] + first, j[i < j] + first
        angle, slack = np.arccos(np.clip(np.einsum("ij,ij->i", x[i], x[j]), -1, 1)), turn[i] + turn[j]
        sure, open_ = angle + slack <= limit, angle - slack <= limit
        root = local_roots(min(2 * window, len(x) - first), i[sure] - first, j[sure] - first)
        linked = np.flatnonzero(root != np.arange(len(root)))
        apart = open_ & ~sure & (root[i - first] != root[j - first])
        pairs += [np.stack([linked + first, root[linked] + first, np.ones(len(linked), np.int64)]),
                  np.stack([i[apart], j[apart], np.zeros(apart.sum(), np.int64)])]
    i, j, sure = np.concatenate(pairs, 1)
    return i, j, sure == 1


def _compare_rows(table: pa.Table, window: int, cosine: float):
    """Pairs of a stretch of ordered rows, for each pass and width in it."""
    group = np.asarray(table.column("pass")).astype(np.int64) << 32 | np.asarray(table.column("width"))
    ids = np.asarray(table.column("id"))
    for one in np.unique(group):
        own = np.flatnonzero(group == one)
        rows = table.column("rounded").slice(own[0], len(own)).to_pylist()
        i, j, sure = window_pairs(np.frombuffer(b"".join(rows), np.int8).reshape(len(own), -1), window, cosine)
        yield ids[own[i]], ids[own[j]], sure


ORDERED = "pass int, width int, key long, id long, rounded binary"


def round_pairs(units: DataFrame, sample: pa.Table, numbers: range, cosine: float, window: int) -> DataFrame:
    """Distinct pairs (a, b, sure) that the passes of one round find."""
    spark = units.sparkSession
    near = spark.sparkContext.broadcast({number: neighbourhoods(sample, number) for number in numbers})

    def keys(batch):
        widths = np.asarray(batch.column("width"))
        for width in np.unique(widths).tolist():
            own = pa.array(np.flatnonzero(widths == width))
            x = _matrix(batch.column("unit").take(own), width)
            rounded = pa.array([row.tobytes() for row in _rounded(x)], pa.binary())
            for number in numbers:
                yield {"pass": np.full(len(x), number, np.int32), "width": np.full(len(x), width, np.int32),
                       "key": pass_keys(x.astype(np.float32), number, near.value[number].get(width)),
                       "id": batch.column("id").take(own), "rounded": rounded}

    order = ["pass", "width", "key", "id"]                    # the id splits a run of equal keys
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = map_batches(units, keys, ORDERED).repartitionByRange(parts, *order).sortWithinPartitions(*order)
    names = [part.split()[0] for part in ORDERED.split(", ")]

    def compare(batches):
        place, kept, begun = TaskContext.get().partitionId(), None, 0

        def border(rows, number):
            n = rows.num_rows
            columns = [pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.bool_()), pa.array(np.full(n, number, np.int32))]
            table = pa.table(columns + [rows.column(c) for c in names], names=["a", "b", "sure", "border", *names])
            return table.combine_chunks().to_batches()

        for batch in batches:
            for first in range(0, batch.num_rows, 8192):
                part = pa.Table.from_batches([batch.slice(first, 8192)]).select(names)
                if begun < window:                            # the partition before ends next to these
                    yield from border(part.slice(0, window - begun), place)
                    begun += part.num_rows
                table = part if kept is None else pa.concat_tables([kept, part])
                kept = table.slice(max(0, table.num_rows - window))
                for a, b, sure in _compare_rows(table, window, cosine):
                    n = len(a)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(a), pa.array(b), pa.array(sure), pa.nulls(n, pa.int32()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.int32()),
                         pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.binary())],
                        names=["a", "b", "sure", "border", *names])
        if kept is not None:
            yield from border(kept, place + 1)

    def compare_border(table):
        table = table.sort_by([(c, "ascending") for c in order])
        found = list(_compare_rows(table, window, cosine))
        a, b, sure = (np.concatenate(side) for side in zip(*found))
        return pa.table({"a": a, "b": b, "sure": sure})

    rows = settled(ranged.mapInArrow(compare, "a long, b long, sure boolean, border int, " + ORDERED))
    borders = rows.where("border is not null").select("border", *names).groupBy("border") \
        .applyInArrow(compare_border, "a long, b long, sure boolean")
    pairs = rows.where("border is null").select("a", "b", "sure").union(borders)
    return pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.max("sure").alias("sure"))


def _verified(pairs: DataFrame, units: DataFrame, cosine: float) -> DataFrame:
    """The pairs (a, b) whose full vectors have the cosine."""
    def check(batch):
        x, y = ([np.frombuffer(v, "<f8") for v in batch.column(c).to_pylist()] for c in ("x", "y"))
        close = pa.array([bool(v @ w >= cosine) for v, w in zip(x, y)], pa.bool_())
        yield {c: batch.column(c).filter(close) for c in ("a", "b")}

    sides = [units.select(F.col("id").alias(one), F.col("unit").alias(vector)) for one, vector in (("a", "x"), ("b", "y"))]
    return map_batches(pairs.select("a", "b").join(sides[0], "a").join(sides[1], "b"), check, "a long, b long")


def find_components(units: DataFrame, cosine: float, passes: int, window: int) -> DataFrame:
    """(id, component) of all linked vectors; goes on until a round finds no new link."""
    sample = units.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("width", "unit").toArrow()
    found, number = units.sparkSession.createDataFrame([], "id long, component long"), 0
    while True:
        pairs = round_pairs(units, sample, range(number, number + passes), cosine, window)
        for side in ("a", "b"):
            pairs = join_small(pairs, found.select(F.col("id").alias(side), F.col("component").alias(f"of_{side}")), side, "left")
        apart = settled(pairs.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b", "sure"))
        links = settled(apart.where("sure").select("a", "b").union(_verified(apart.where("not sure"), units, cosine)))
        if links.isEmpty():
            return found
        found, number = settled(connected(links.union(found.where("id <> component")))), number + passes


def count_links(members: DataFrame, cosine: float) -> DataFrame:
    """(id, n_links) inside components, for members (id, component, unit, copies).

    A member stands for `copies` equal vectors, which are links of each other.

    Vectors within half the angle of the component's first vector are all
    linked with each other, so they are only counted.  The others are compared
    with the whole component, block by block.
    """
    half = float(np.cos(np.arccos(cosine) / 2)) + 1e-9

    def near(batch):
        same = [np.frombuffer(a, "<f8") @ np.frombuffer(b, "<f8") >= half
                for a, b in zip(batch.column("unit").to_pylist(), batch.column("center").to_pylist())]
        yield {c: batch.column(c) for c in ("id", "component", "unit", "copies")} | {"core": pa.array(same, pa.bool_())}

    members = settled(members)
    centers = members.where("id = component").select("component", F.col("unit").alias("center")).join(
        members.groupBy("component").agg(F.count(F.lit(1)).alias("members")), "component")
    rows = settled(map_batches(join_copies(members, centers, "component", "members"), near,
                               "id long, component long, unit binary, copies long, core boolean"))
    sizes = settled(rows.groupBy("component").agg(
        F.count(F.lit(1)).alias("size"), F.count_if("core").alias("core_rows"), F.sum(F.when(F.col("core"), F.col("copies"))).alias("cores")))
    rows = join_copies(rows, sizes, "component", "size")
    core = rows.where("core").select("id", (F.col("cores") - 1).alias("n"))
    rows = rows.where("size > core_rows").withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int")) \
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    asked = rows.where("not core").select("component", F.col("block").alias("i"), every.alias("j"), "id", "unit", "copies", "core", F.lit(True).alias("asks"))
    others = rows.select("component", every.alias("i"), F.col("block").alias("j"), "id", "unit", "copies", "core", F.lit(False).alias("asks"))

    def compare(table):
        asks = np.asarray(table.column("asks"))
        if not asks.any() or asks.all():
            return pa.table({"id": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        width = len(table.column("unit")[0].as_py()) // 8
        x, ids, core = _matrix(table.column("unit"), width), np.asarray(table.column("id")), np.asarray(table.column("core"))
        copies = np.asarray(table.column("copies"))
        same = ids[asks][:, None] == ids[~asks][None, :]
        linked = (x[asks] @ x[~asks].T >= cosine) | same
        return pa.table({"id": np.concatenate([ids[asks], ids[~asks][core[~asks]]]),
                         "n": np.concatenate([linked @ copies[~asks] - same.sum(1), copies[asks] @ linked[:, core[~asks]]])})

    counted = asked.union(others).groupBy("component", "i", "j").applyInArrow(compare, "id long, n long")
    return core.union(counted).groupBy("id").agg(F.sum("n").alias("n_links"))


def link_vectors(vectors: DataFrame, cosine: float = COSINE, passes: int = PASSES, window: int = WINDOW,
                 id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Links and component of every vector.

    One row per non-null id: n_links (other vectors at the given cosine or
    more that its component holds), component_id (smallest id reachable) and
    kept (it is that id).  Vectors that cannot be compared, and those of
    another width, are linked with nothing.  Other columns are left out.
    """
    ship_package(vectors.sparkSession)
    every = settled(unit_vectors(vectors, id_col, vector_col))
    units = settled(every.groupBy("width", "unit").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")))
    firsts = units.select("unit", F.col("id").alias("first"), "copies")
    of_vector = join_copies(every.select("id", "unit"), firsts, "unit", "copies").select("id", "first", "copies")
    found = find_components(units, cosine, passes, window)
    links = count_links(join_small(units.select("id", "unit", "copies"), found, "id"), cosine)
    groups = settled(units.select(F.col("id").alias("first"), F.col("copies").alias("members")).join(
        found.join(links, "id").withColumnRenamed("id", "first"), "first", "left"))
    result = join_copies(of_vector, groups, "first", "members").select(
        "id", F.coalesce("n_links", F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component"))
    ids = vectors.select(F.col(id_col).cast("long").alias("id")).where("id is not null").distinct()
    return (ids.join(result, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"),
                    F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept")))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all embeddings, whatever their labels."""
    return link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
