"""Spark session setup, shared scratch storage and concurrent execution of independent jobs."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from priceflow.paths import ScratchFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 12
_REPARTITION_BYTES_PER_CORE = 16 * 2**20

# Static configuration that must be set before the session starts.
STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # A warehouse refresh has many more code-generated stages than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Defaults that apply unless overridden by the cluster or the caller.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # These series compress to a few bytes per row, so the default minimum sizes would leave cores idle.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Unlike the INT96 default, this writes min/max statistics for timestamps, which enables row group skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A single row can hold an entire 1 MB response, so the default batch size of 4,096 rows is too large.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}

Key = TypeVar("Key")
Result = TypeVar("Result")

_step_scratch_folders: ContextVar[list[ScratchFolder]] = ContextVar("made_in_step")


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession tuned for these jobs. The tuning does not affect their results."""
    builder = SparkSession.builder.appName("priceflow").config(
        map={**STARTUP_CONF, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in SESSION_DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return prepare_session(spark)


def prepare_session(spark: SparkSession) -> SparkSession:
    """Disable the union output partitioning optimization, which is unsafe for these plans.

    Spark 4.1 may skip the shuffle after a union of co-partitioned tables, then execute the union without
    aligning their partitions. Downstream joins fail, and aggregations produce duplicate keys.
    """
    spark.conf.set("spark.sql.unionOutputPartitioning", "false")
    return spark


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting and restore the previous value on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a scratch directory accessible to all executors, kept by default until the application ends."""
    folder = ScratchFolder(spark, get_scratch_root(spark), label)
    if (step_folders := _step_scratch_folders.get(None)) is not None:
        step_folders.append(folder)
    return folder.location


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete scratch directories created in this context on exit, so long-running streams do not leak storage."""
    token = _step_scratch_folders.set([])
    try:
        yield
    finally:
        for folder in _step_scratch_folders.get():
            folder.discard()
        _step_scratch_folders.reset(token)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, falling back to a temporary directory in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="priceflow-")
    if not sc.getCheckpointDir():
        # RDD checkpointing requires the directory to be set on the SparkContext as well.
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to Parquet in shared scratch storage and read it back, so it is computed only once.

    The table survives executor loss. Unlike a checkpoint, it also supports column pruning and predicate
    pushdown, and gives the planner an accurate size for choosing between broadcast and shuffle joins.
    """
    spark = frame.sparkSession
    scratch_dir = create_scratch_dir(spark, label)
    frame.write.mode("append").parquet(scratch_dir)
    return spark.read.schema(frame.schema).parquet(scratch_dir)


def estimate_input_bytes(frame: DataFrame) -> int:
    """Return the planner's size estimate for a DataFrame's inputs, which is very large if statistics are missing."""
    leaf_nodes = frame._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores. Large scans already have enough splits and are left unchanged.

    Compressed documents are small on disk but expensive to parse, so their size understates the work.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if estimate_input_bytes(df) < num_cores * _REPARTITION_BYTES_PER_CORE
        else df
    )


def run_concurrently(
    spark: SparkSession, jobs: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent Spark jobs concurrently. A failure is raised only after all other jobs have finished."""
    if len(jobs) <= 1:
        return {name: job() for name, job in jobs.items()}
    with ThreadPoolExecutor(min(len(jobs), MAX_CONCURRENT_JOBS)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
    return {name: future.result() for name, future in futures.items()}
