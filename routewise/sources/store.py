"""Folder-level helpers on the cluster file system (Hadoop FileSystem API).

Exports and snapshots are written as versions: every run writes a new
folder ``<base>/version=<stamp>`` and readers take the newest committed
one (a ``_SUCCESS`` marker written by Spark's committer).  A rerun thus
replaces the current result while earlier versions stay readable, and
nothing is ever deleted by the library.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of a folder (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def new_version_name() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"version={stamp}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, base: str) -> list[str]:
    out = []
    for name in list_children(spark, base):
        if name.startswith("version=") and exists(spark, f"{base}/{name}/_SUCCESS"):
            out.append(f"{base}/{name}")
    return out


def latest_version(spark: SparkSession, base: str) -> str | None:
    versions = committed_versions(spark, base)
    return versions[-1] if versions else None


def write_version(df: DataFrame, base: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as a new version below ``base`` and return its folder."""
    path = f"{base.rstrip('/')}/{new_version_name()}"
    writer = df.write.mode("errorifexists").format(fmt)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save(path)
    return path


# --- step-committed tables -----------------------------------------------------
#
# A table written in steps keyed by an integer (a delivery batch or a stream
# epoch).  A run writes one or more steps into ``<base>/run=<stamp>`` and then
# a manifest of the steps it holds into ``<base>/_manifests/run=<stamp>``.  A
# run counts only once its manifest is committed, so a run that stopped
# half-way is ignored and its steps are written again by the next run.  A
# committed step is written again only by a run that replaces it: the newest
# manifest says where a step's rows are, earlier ones keep the table as it was.
# Nothing is ever deleted.

@dataclass(frozen=True)
class Step:
    """Where the rows of a step are; ``mark`` tells deliveries of it apart."""

    run: str
    mark: str | None = None


def table_versions(spark: SparkSession, base: str) -> list[str]:
    """Names of the committed runs, oldest first; each is a version of the table."""
    man = f"{base.rstrip('/')}/_manifests"
    return [n for n in list_children(spark, man) if n.startswith("run=") and exists(spark, f"{man}/{n}/_SUCCESS")]


def _manifest_rows(spark: SparkSession, base: str, as_of: str | None) -> list:
    names = [n for n in table_versions(spark, base) if as_of is None or n <= as_of]
    if not names:
        return []
    rows = spark.read.option("mergeSchema", "true").parquet(*[f"{base.rstrip('/')}/_manifests/{n}" for n in names]).collect()
    return sorted(rows, key=lambda r: r["run"].rsplit("run=", 1)[1])


def step_locations(spark: SparkSession, base: str, as_of: str | None = None) -> dict[int, Step]:
    """Every committed step, as the newest run (up to ``as_of``) has it."""
    return {int(r["step"]): Step(r["run"], r["mark"] if "mark" in r else None)
            for r in _manifest_rows(spark, base, as_of)}


def committed_steps(spark: SparkSession, base: str) -> dict[int, str]:
    """Committed step -> folder of the run that holds it."""
    return {n: s.run for n, s in step_locations(spark, base).items()}


def write_steps(df: DataFrame, base: str, key: str, steps: list[int], committed: dict[int, str] | None = None,
                replace: bool = False, folders: bool = True, packed: bool = False, marks: dict[int, str] | None = None,
                beside: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> list[int]:
    """Write the rows of ``steps`` as one run (``df`` carries the step in
    column ``key``); returns the steps written.

    Committed steps are left out unless ``replace`` is set.  Steps of a few rows each
    go without ``folders`` of their own.  Rows that come ``packed``, in partitions that
    make good files, are written as they are.  ``beside`` names tables derived
    from the written rows, which are committed with them.
    """
    spark, base = df.sparkSession, base.rstrip("/")
    done = {} if replace else committed if committed is not None else committed_steps(spark, base)
    pending = sorted({int(s) for s in steps} - set(done))
    if not pending:
        return []
    stamp = new_version_name().split("=", 1)[1]
    run = f"{base}/run={stamp}"
    rows = df.where(F.col(key).isin(pending))
    if folders:
        # Rebalance on the step key before the partitioned write: adaptive
        # execution packs small steps together and splits a large step into
        # files of the advisory size, so the file count follows the data size
        # rather than tasks x steps.
        (rows if packed else rows.hint("rebalance", key)).write.mode("errorifexists").partitionBy(key).parquet(run)
    else:
        (rows if packed else rows.hint("rebalance")).write.mode("errorifexists").parquet(run)
    for name, derive in (beside or {}).items():
        if _data_folders(spark, run):
            derive(spark.read.parquet(run)).write.mode("errorifexists").parquet(f"{base}/_{name}/run={stamp}")
    manifest = spark.createDataFrame([(int(s), run, (marks or {}).get(s)) for s in pending], "step long, run string, mark string")
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{base}/_manifests/run={stamp}")
    return pending


def _data_folders(spark: SparkSession, run: str) -> list[str]:
    return [n for n in list_children(spark, run) if "=" in n or n.endswith(".parquet")]


def _held(spark: SparkSession, base: str, steps, as_of: str | None) -> dict[str, tuple[set[int], bool]]:
    """Run -> (its steps that count, whether these are all it wrote)."""
    rows = _manifest_rows(spark, base, as_of)
    newest = {int(r["step"]): r["run"] for r in rows}
    written: dict[str, set[int]] = {}
    for r in rows:
        written.setdefault(r["run"], set()).add(int(r["step"]))
    out = {}
    for run, own in written.items():
        live = {s for s in own if newest[s] == run and (steps is None or s in steps)}
        if live:
            out[run] = live, live == own
    return out


def read_steps(spark: SparkSession, base: str, key: str, schema, steps=None, as_of: str | None = None) -> DataFrame:
    """All committed steps, or those of ``steps``, as one DataFrame with the
    columns of ``schema`` (empty if nothing is committed yet); ``as_of`` names
    the version of the table to read."""
    base = base.rstrip("/")
    paths, tables = [], []
    for run, (live, whole) in _held(spark, base, steps, as_of).items():
        names = _data_folders(spark, run)
        if any("=" in n for n in names):
            paths += [run] if whole else [f"{run}/{n}" for n in names if int(n.split("=", 1)[1]) in live]
        elif names:
            tables.append((run, None if whole else live))
    found = [spark.read.option("basePath", base).parquet(*paths)] if paths else []
    if plain := [run for run, live in tables if live is None]:
        found.append(spark.read.parquet(*plain))
    found += [spark.read.parquet(run).where(F.col(key).isin(sorted(live))) for run, live in tables if live is not None]
    shaped = [df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                          for f in schema.fields]) for df in found]
    return reduce(DataFrame.unionByName, shaped) if shaped else spark.createDataFrame([], schema)


def read_beside(spark: SparkSession, base: str, name: str, key: str) -> DataFrame | None:
    """The rows of a table written beside the steps that count (None without any)."""
    found = []
    for run, (live, whole) in _held(spark, base, None, None).items():
        path = f"{base.rstrip('/')}/_{name}/{run.rsplit('/', 1)[1]}"
        if exists(spark, f"{path}/_SUCCESS"):
            found.append((path, None if whole else live))
        elif _data_folders(spark, run):
            raise ValueError(f"{run} has no table of {name}; start a new store and apply the steps again")
    whole = [path for path, live in found if live is None]
    parts = [spark.read.parquet(*whole)] if whole else []
    parts += [spark.read.parquet(path).where(F.col(key).isin(sorted(live))) for path, live in found if live is not None]
    return reduce(DataFrame.unionByName, parts) if parts else None
