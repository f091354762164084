"""Spark session setup, shared scratch space and size-based query planning helpers."""

import tempfile
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from threading import Lock
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from marketmart.schemas import Schema, to_ddl
from marketmart.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_LIMIT_BYTES = 16 * 2**20

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_settings_lock = Lock()


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, none of which affect results."""
    builder = SparkSession.builder.appName("marketmart")
    return builder.config(map=SESSION_DEFAULTS | (settings or {})).getOrCreate()


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily apply a tuning setting unless it is already set on the session.

    Concurrent steps may overlap, so the setting is reference counted and unset on the last exit.
    """
    key = spark, name
    with _settings_lock:
        if (
            is_managed := key in _setting_ref_counts
            or spark.conf.get(name, None) is None
        ):
            spark.conf.set(name, value)
            _setting_ref_counts[key] += 1
    try:
        yield
    finally:
        if is_managed:
            with _settings_lock:
                _setting_ref_counts[key] -= 1
                if not _setting_ref_counts[key]:
                    del _setting_ref_counts[key]
                    spark.conf.unset(name)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Create a temporary directory accessible to all executors and return its path.

    It is deleted when the enclosing ``scratch_scope`` exits or, without one, at application exit.
    """
    path, cleanup = files.make_temporary_folder(spark, _scratch_root(spark), label)
    if scope := _scratch_scope.get():
        scope.callback(cleanup)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in this context on exit, for long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketmart-"))
    return sc.getCheckpointDir()


def distribute_file(spark: SparkSession, label: str, content: bytes) -> str:
    """Distribute a small file to all executors and return its name for ``SparkFiles.get``.

    The source file outlives any ``scratch_scope`` because executors added later also fetch it.
    """
    directory, _ = files.make_temporary_folder(spark, _scratch_root(spark), label)
    name = directory.rpartition("/")[2]
    files.write_new_bytes(spark, f"{directory}/{name}", content)
    spark.sparkContext.addFile(files.qualify_path(spark, f"{directory}/{name}"))
    return name


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back.

    The result has no lineage, survives executor loss and has accurate size statistics, which the
    planner uses to choose join strategies.
    """
    spark = rows.sparkSession
    path = f"{scratch_path(spark, 'step')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is the file size for a file-backed DataFrame."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a file-backed DataFrame is small enough to broadcast."""
    return estimate_size_bytes(df) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small file-backed DataFrame; larger ones use a shuffle join."""
    return broadcast(df) if fits_broadcast(df) else df


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently and return their results once all have finished."""
    # Wrap each step separately so that its thread gets its own copy of Spark's local properties.
    targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: list[tuple], schema: Schema
) -> DataFrame:
    """Create a small DataFrame, e.g. of model weights, without needing a Python worker."""
    if not rows:
        return spark.createDataFrame([], to_ddl(schema)).limit(0)
    columns = {name: list(values) for name, values in zip(schema, zip(*rows))}
    return spark.createDataFrame(pa.table(columns), to_ddl(schema))
