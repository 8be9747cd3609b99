"""Session helpers: building a session for command-line use and finding
the shared folder where jobs keep checkpoints and written tables."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a payment-routing job wants on any cluster: adaptive execution
# re-plans joins and coalesces shuffle partitions at run time, skew-join
# splitting protects against hot purchase keys (one amount holds about a
# tenth of all rows), and streams keep their state on disk, not in the heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "routewise",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a fresh private folder; a cluster session
    without it is an error, because executors cannot share a machine-local
    folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="routewise-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the shared checkpoint folder for written tables.

    Jobs write their stores (history, snapshots, exports, stream state)
    here unless the caller passes an explicit location.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        base = ensure_checkpoint_dir(spark)
        base = os.path.dirname(base.rstrip("/"))
    else:
        base = conf_dir
    return "/".join([base.rstrip("/"), "routewise", *parts])


def data_work_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A folder below :func:`work_dir` that belongs to one input folder, so
    that results of different data never mix."""
    return work_dir(spark, *parts, hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder below :func:`work_dir` for one run."""
    return work_dir(spark, *parts, uuid.uuid4().hex[:12])


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once into a new folder and read back from there.

    Unlike rows of a checkpoint, those of the written table are read by column:
    a later pass over a few columns costs little.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def strip_scheme(path: str) -> str:
    """Local path of a ``file:`` URI (other schemes are returned as they are)."""
    return path[len("file:"):] if path.startswith("file:") else path


def ship_by_value(module) -> None:
    """Send a module's functions to Python workers by value.

    Functions that run inside ``mapInPandas`` are pickled; by default a
    function of an importable module travels as a reference, which fails on
    executors where this package is not installed.
    """
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(module)
