"""Materialize intermediate results so they survive executor loss and can feed several outputs."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from kerfline import storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_staged_folders: ContextVar[list[str]] = ContextVar("staged_folders")


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary one.
    """
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kerfline-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, namespaced by application ID."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/kerfline/{app_id}/{prefix}-{uuid.uuid4().hex}"


def save(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new ``path`` as Parquet and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_folder(spark: SparkSession, prefix: str) -> str:
    """Return a ``new_folder`` path that the enclosing ``temporary_stages`` block deletes on exit."""
    path = new_folder(spark, prefix)
    _staged_folders.get([]).append(path)
    return path


def stage(df: DataFrame, prefix: str) -> DataFrame:
    """Eagerly materialize ``df`` in the shared directory, truncating its lineage."""
    return save(df, stage_folder(df.sparkSession, prefix))


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the staging directories created inside this block.

    Any result that depends on the staged data must be written or shown inside the block.
    """
    staged_paths: list[str] = []
    token = _staged_folders.set(staged_paths)
    try:
        yield
    finally:
        _staged_folders.reset(token)
        for path in staged_paths:
            storage.remove(spark, path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the block and unpersist it on exit, unless it was already cached."""
    if df.is_cached:
        yield df
        return
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of the block."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def run_writes_concurrently(spark: SparkSession, *writes: Callable[[], None]) -> None:
    """Run independent ``writes`` concurrently so that small ones do not leave the cluster idle.

    Waits for all writes to finish before returning or raising the first failure.
    """

    def run_in_session(write: Callable[[], None]) -> None:
        getattr(spark._jvm, "org.apache.spark.sql.SparkSession").setActiveSession(
            spark._jsparkSession
        )
        write()

    with ThreadPoolExecutor(len(writes)) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(copy_context().run),
                run_in_session,
                write,
            )
            for write in writes
        ]
    for future in futures:
        future.result()
