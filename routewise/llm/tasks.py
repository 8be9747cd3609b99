"""Helpers that run this package's NumPy and Arrow functions inside Spark tasks."""

from __future__ import annotations

import ctypes
import os
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.session import ensure_checkpoint_dir

BROADCAST_ROWS = 1_000_000       # of a few narrow columns each

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Give the executors this package once per application.

    Functions then travel to the tasks as references, so what a Python
    worker has compiled or cached for one task serves its next tasks.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    target = os.path.join(tempfile.mkdtemp(prefix="routewise-code-"), f"routewise_{uuid.uuid4().hex[:8]}.zip")
    with zipfile.ZipFile(target, "w") as archive:
        for folder, _, names in os.walk(package):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    archive.write(path, os.path.relpath(path, os.path.dirname(package)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)


def map_batches(df: DataFrame, function: Callable[[pa.Table], Iterator[dict]], schema: str) -> DataFrame:
    """Run `function` on every Arrow batch of `df`.

    The function takes one batch and yields dictionaries of columns, which
    become rows of `schema`; several small results per batch keep memory low.
    """
    ship_package(df.sparkSession)
    fields = [part.split()[0] for part in _top_level(schema)]

    def run(batches):
        for batch in batches:
            for columns in function(batch):
                yield pa.RecordBatch.from_arrays([pa.array(columns[f]) if not isinstance(columns[f], pa.Array)
                                                  else columns[f] for f in fields], names=fields)
        give_back_memory()

    return df.mapInArrow(run, schema)


def give_back_memory() -> None:
    """Return freed memory to the system: a worker waits for its next task, and
    another stage may need the room."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)       # where the C library has it
    if trim:
        trim(0)


def _top_level(schema: str) -> list[str]:
    """Split a schema string at the commas outside brackets."""
    parts, depth = [""], 0
    for c in schema:
        depth += (c in "<(") - (c in ">)")
        if c == "," and depth == 0:
            parts.append("")
        else:
            parts[-1] += c
    return [p.strip() for p in parts]


def settled(df: DataFrame) -> DataFrame:
    """`df`, computed once and kept in the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def texts_by_id(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Two columns named id and text, whatever else `docs` has."""
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))


def join_small(df: DataFrame, other: DataFrame, on: str, how: str = "inner", rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join with a narrow table, broadcast only if it has at most `rows` rows."""
    return df.join(F.broadcast(other) if other.count() <= rows else other, on, how)


def join_copies(rows: DataFrame, groups: DataFrame, key: str, copies: str) -> DataFrame:
    """Join each row with its group's values, where one group may hold many rows.

    `copies` names the column of `groups` with its number of rows.  At most a
    thousand groups hold over a thousandth of all rows; they are broadcast, so
    that no task gets all rows of one group.
    """
    limit = F.lit((groups.agg(F.sum(copies)).first()[0] or 0) / 1000)
    large = F.broadcast(groups.where(F.col(copies) > limit))
    others = rows.join(large.select(key), key, "left_anti").join(groups.where(F.col(copies) <= limit), key)
    return rows.join(large, key).unionByName(others)
