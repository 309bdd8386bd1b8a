"""Spark session helpers and reliable checkpointing that survives executor loss."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from threading import Thread
from typing import TypeVar
from weakref import WeakSet

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wickcast.settings import BROADCAST_ROWS

log = logging.getLogger(__name__)

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CONCURRENT_JOBS = 8
# The JVM does not JIT-compile methods over 8,000 bytes, which whole-stage codegen for 45 features
# easily exceeds. With this limit Spark splits such stages, and they run 3 times faster.
WIDE_ROW_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}
SESSION_DEFAULTS = {
    **WIDE_ROW_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job generates several hundred classes, and a stream reuses them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_materialized: WeakSet[DataFrame] = WeakSet()


def create_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Results do not depend on its settings."""
    builder = SparkSession.builder.appName("wickcast")
    builder = builder.config(map={**SESSION_DEFAULTS, **(conf or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply any settings not already set on the session and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``set_defaults`` for the duration of a ``with`` block."""
    applied_keys = set_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder shared by the cluster"
            )
        shared_dir = tempfile.mkdtemp(prefix="wickcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/wickcast/{name}-{uuid.uuid4().hex}"


def output_path(spark: SparkSession, output: str | None, name: str) -> str:
    """Log and return the output path, defaulting to a new scratch path."""
    path = output or scratch_path(spark, name)
    log.info("writing to %s", path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory for reuse, unless already materialized."""
    if rows not in _materialized:
        get_shared_dir(rows.sparkSession)
        rows = rows.checkpoint()
        _materialized.add(rows)
    return rows


def mark_materialized(view: DataFrame) -> DataFrame:
    """Register a cheap view of materialized data so ``materialize`` does not checkpoint it."""
    _materialized.add(view)
    return view


def broadcast_if_small(
    lookup_df: DataFrame, row_weight: int = 1, rows: int | None = None
) -> DataFrame:
    """Add a broadcast hint to a materialized table if its row count (``rows``) is small enough.

    A wide row counts as ``row_weight`` narrow rows. Larger tables use a shuffle join, where
    adaptive query execution (AQE) handles skewed keys.
    """
    rows = lookup_df.count() if rows is None else rows
    is_small = rows * row_weight <= BROADCAST_ROWS.of(lookup_df.sparkSession)
    return F.broadcast(lookup_df) if is_small else lookup_df


def get_target_parallelism(spark: SparkSession) -> int:
    """Return a partition count for compute-heavy stages that AQE would coalesce by size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def is_underpartitioned(df: DataFrame) -> bool:
    """Return whether a scan has so few non-empty partitions that most cores would be idle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if not (files := df.inputFiles()):
        return 2 * df.rdd.getNumPartitions() < num_cores
    # A file can have many input splits and still hold all its rows in one row group.
    nonempty_partitions = df.select(F.spark_partition_id()).distinct()
    return (
        2 * len(files) < num_cores
        and 2 * len(nonempty_partitions.take(num_cores)) < num_cores
    )


def repartition_if_needed(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by ``key`` across all cores, but only if it is underpartitioned."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores, key) if is_underpartitioned(df) else df


def with_logged_metrics(rows: DataFrame, message: str, *metrics: Column) -> DataFrame:
    """Observe ``metrics`` on ``rows`` and log them with the ``message`` format once computed."""
    observation = Observation()
    observed_df = rows.observe(observation, *metrics)

    def log_metrics() -> None:
        # The session may stop before any action runs on the DataFrame.
        with suppress(Py4JError):
            log.info(message, *observation.get.values())

    if log.isEnabledFor(logging.INFO):
        Thread(target=log_metrics, daemon=True).start()
    return observed_df


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
