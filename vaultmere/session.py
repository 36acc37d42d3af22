"""Spark session configuration, size estimation and concurrent execution of actions."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# These settings are for performance and convenience only; they do not affect results.
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions, Spark otherwise reports the average size for skewed shuffle blocks.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Unlike the default INT96, this type has min/max statistics for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Lets a task write a few month partitions without sorting its rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Keeps streaming state on disk rather than on the executors' heaps.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # AQE regenerates the plan description after every stage, even if it is never viewed.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Active `_override_conf` values and the original value to restore, keyed by (session, config key).
_active_overrides: dict[tuple[JavaObject, str], list[str | int]] = {}
_original_conf_values: dict[tuple[JavaObject, str], str | None] = {}
_conf_lock = Lock()

# Files of a few megabytes can hold millions of rows, and each row takes about 100 bytes in a join.
_MAX_BROADCAST_ROWS = 500_000
_SKIP_COUNT_THRESHOLD_BYTES = 2**19

_SMALL_TASK_BYTES = 16 * 2**20
# Shuffle data is a few times larger than the same data in Parquet.
_INPUT_BYTES_PER_SHUFFLE_PARTITION = _SMALL_TASK_BYTES // 4
_AQE_COALESCE_CONF_KEYS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by `conf`."""
    builder = SparkSession.builder.appName("vaultmere")
    if master:
        builder = builder.master(master)
    return builder.config(map={**RECOMMENDED_CONF, **(conf or {})}).getOrCreate()


def task_count(spark: SparkSession) -> int:
    """Return the target parallelism for a large workload."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def is_small(rows: DataFrame) -> bool:
    """Tell whether the optimizer puts `rows` within `spark.sql.autoBroadcastJoinThreshold`.

    It goes by the size of the files read and does not count on filters, and it runs no job.
    """
    return _within_broadcast_limit(rows.sparkSession, [_optimized_plan(rows)])


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether `rows` fits in memory for a broadcast. May run a count, unless it is tiny."""
    if not is_small(rows):
        return False
    can_skip_count = (
        _estimated_bytes([_optimized_plan(rows)]) <= _SKIP_COUNT_THRESHOLD_BYTES
    )
    return can_skip_count or rows.count() <= _MAX_BROADCAST_ROWS


def is_small_input(*dfs: DataFrame) -> bool:
    """Return whether the total size of all input files is within the broadcast threshold."""
    return _within_broadcast_limit(dfs[0].sparkSession, _leaf_scans(dfs))


def estimate_shuffle_partitions(*dfs: DataFrame) -> int:
    """Estimate the number of shuffle partitions from the DataFrames' input file sizes.

    File sizes are reliable, unlike join size estimates. Inputs scanned more than once are
    counted once, and inputs of unknown size are ignored.
    """
    default_size = dfs[0].sparkSession._jconf.defaultSizeInBytes()
    sizes = {
        scan.semanticHash(): _estimated_bytes([scan]) for scan in _leaf_scans(dfs)
    }.values()
    return (
        sum(size for size in sizes if size < default_size)
        // _INPUT_BYTES_PER_SHUFFLE_PARTITION
    )


def _leaf_scans(dfs: Iterable[DataFrame]) -> list[JavaObject]:
    leaves_per_plan = [_optimized_plan(df).collectLeaves() for df in dfs]
    return [leaves.apply(i) for leaves in leaves_per_plan for i in range(leaves.size())]


def _optimized_plan(rows: DataFrame) -> JavaObject:
    return rows._jdf.queryExecution().optimizedPlan()


def _estimated_bytes(plans: Iterable[JavaObject]) -> int:
    return sum(int(plan.stats().sizeInBytes()) for plan in plans)


def _within_broadcast_limit(spark: SparkSession, plans: Iterable[JavaObject]) -> bool:
    return _estimated_bytes(plans) <= spark._jconf.autoBroadcastJoinThreshold()


@contextmanager
def recommended(spark: SparkSession, *names: str) -> Iterator[None]:
    """Temporarily apply the recommended values for the given config keys, unless already set."""
    with ExitStack() as stack:
        for name in names:
            value = spark.conf.get(name, RECOMMENDED_CONF[name])
            stack.enter_context(_override_conf(spark, name, value))
        yield


@contextmanager
def small_tasks(
    *extracts: DataFrame, shuffled_bytes: int = _SMALL_TASK_BYTES
) -> Iterator[None]:
    """Temporarily cap partition sizes, so that larger extracts get more tasks, not larger ones.

    An aggregation with about as many groups as rows needs over ten times its task's input size in
    memory, on both sides of the shuffle. Spark's default partition sizes do not allow for that.
    Shuffle partitions are coalesced up to `shuffled_bytes` per task.
    """
    spark = extracts[0].sparkSession
    estimated_partitions = estimate_shuffle_partitions(*extracts)
    partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    # initialPartitionNum only takes effect when AQE partition coalescing is enabled.
    if not all(
        spark.conf.get(name).lower() == "true" for name in _AQE_COALESCE_CONF_KEYS
    ):
        partitions_key = "spark.sql.shuffle.partitions"
    current_partitions = spark.conf.get(partitions_key, None) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )

    def cap_conf(name: str, max_bytes: int) -> AbstractContextManager[None]:
        return _override_conf(
            spark, name, min(_parse_bytes(spark.conf.get(name)), max_bytes)
        )

    with (
        cap_conf("spark.sql.files.maxPartitionBytes", _SMALL_TASK_BYTES),
        cap_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", shuffled_bytes),
        _override_conf(
            spark, partitions_key, max(int(current_partitions), estimated_partitions)
        ),
    ):
        yield


def _parse_bytes(size: str) -> int:
    text = size.strip().lower().removesuffix("b")
    return int(text.rstrip("kmgtp")) * 1024 ** ("kmgtp".find(text[-1]) + 1)


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a config value. The latest active override across threads applies."""
    key = spark._jsparkSession, name
    with _conf_lock:
        _original_conf_values.setdefault(key, spark.conf.get(name, None))
        spark.conf.set(name, value)
        _active_overrides.setdefault(key, []).append(value)
    try:
        yield
    finally:
        with _conf_lock:
            _active_overrides[key].remove(value)
            if remaining_overrides := _active_overrides.pop(key):
                _active_overrides[key] = remaining_overrides
                spark.conf.set(name, remaining_overrides[-1])
            elif (original_value := _original_conf_values.pop(key)) is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that stragglers do not leave executors idle.

    Waits for all actions to finish before returning or raising the first error in input order.
    """
    inherit_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inherit_session(action))
            for action in actions
        ]
    return [future.result() for future in futures]
