"""Spark session helpers."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar
from functools import wraps

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Pages are large strings; keep Arrow batches to the Python stage small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
    "spark.ui.enabled": "false",
    # Local runs: the driver is the only JVM, give it room for planning.
    "spark.driver.memory": "8g",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(master: str | None = None, app: str = "turfstat", conf: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or publish tables write below it.  The setting is
    read from the session; it must name storage every executor can reach.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return path


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/turfstat-{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register the checkpoint root with the SparkContext for ``checkpoint()``."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


#: Folders written by the ``tidy`` call that is running, if any.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def materialize(df, purpose: str, by: str | None = None):
    """Write ``df`` as Parquet to a fresh folder under the checkpoint root and read it back.

    Cuts the lineage like ``checkpoint()`` but computes ``df`` once (a
    reliable RDD checkpoint recomputes its input unless cached), and later
    filters and column selections on the result are pushed into the scan.
    With ``by`` the rows are kept in a folder for each value of that column, so
    a reader of one value opens no others.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    written = _written.get()
    if written is not None:
        written.append(path)
    if by:
        df.write.mode("errorifexists").partitionBy(by).parquet(path)
        return spark.read.schema(df.schema).parquet(path).select(df.columns)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def tidy(job):
    """Decorate a job so that only its result stays in the checkpoint folder.

    The result is written, and the intermediate tables that the job wrote
    with ``materialize`` are removed.
    """

    @wraps(job)
    def run(*args, **kwargs):
        written: list[str] = []
        token = _written.set(written)
        try:
            result = job(*args, **kwargs)
            _written.reset(token)
            token = None
            return materialize(result, job.__name__.replace("_", "-"))
        finally:
            if token is not None:
                _written.reset(token)
            for path in written:
                remove_written(path)

    return run


#: Tables that are planned and written at the same time.
TABLES_AT_ONCE = 6


def concurrently(spark: SparkSession, do: Callable, items: Iterable) -> list:
    """``do(item)`` for every item, in order, with the jobs of several items running side by side.

    Planning a table and committing its files leave the cluster idle; other tables' tasks fill that time.
    """
    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        return list(pool.map(inheritable_thread_target(spark)(do), items))


def remove_written(path: str) -> None:
    """Remove a folder that the running job wrote itself."""
    sc = SparkSession.getActiveSession().sparkContext
    folder = sc._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(sc._jsc.hadoopConfiguration()).delete(folder, True)


def ship_by_value(module_name: str) -> None:
    """Pickle a module's functions into tasks, so executors need no install of this package."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
