"""Helpers for the Spark session and the shared directory that holds intermediate data."""

import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # A streaming job builds the same plans for every batch, so plan construction must be cheap
    # and the generated code must stay cached.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    app_name: str, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the library defaults; master and resources are left to the launcher."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULT_CONFIG, **(config or {})}
    )
    return builder.getOrCreate()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the directory shared by all executors.

    Paths are grouped in one directory per application ID, which can be deleted after the
    application ends.
    """
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_dir(spark)}/logtally-{app_id}/{prefix}-{uuid.uuid4().hex}"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory set by `spark.checkpoint.dir`, which is stable across restarts.

    The setting is optional only in local mode, which falls back to the warehouse directory.
    """
    if checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None):
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/logtally"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared directory and read them back, truncating the lineage.

    The copy survives executor loss, and Spark plans later joins using its actual size.
    """
    path = new_temp_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def get_scan_size_bytes(scan_df: DataFrame) -> int:
    """Return the input size of a plain file scan from plan statistics, without opening files."""
    return int(scan_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block, letting AQE size the cached partitions."""
    # This setting is never turned back off, so threads that share the session cannot race on it.
    rows.sparkSession.conf.set(
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
    )
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def alongside(spark: SparkSession, action: Callable[[], T]) -> Iterator[Future[T]]:
    """Run a Spark action in a background thread and wait for it when the block exits."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(action))
        yield future
        future.result()


def clone_session(spark: SparkSession, config: Mapping[str, str]) -> SparkSession:
    """Clone the session with `config` overrides that do not affect other queries."""
    return SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), dict(config)
    )


def with_session_config(rows: DataFrame, config: Mapping[str, str]) -> DataFrame:
    """Bind `rows` to a cloned session with `config` overrides that do not affect other queries."""
    spark = rows.sparkSession
    view_name = f"logtally_{uuid.uuid4().hex}"
    cloned_session = clone_session(spark, config)
    rows.createGlobalTempView(view_name)
    try:
        return cloned_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
