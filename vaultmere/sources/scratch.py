"""Materialize intermediate results as Parquet in a directory shared across the cluster.

A materialized result survives executor loss, truncates the lineage of an iterative job,
and gives the optimizer accurate size statistics.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from itertools import count
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit

from vaultmere.session import is_small
from vaultmere.sources.files import Folder

_SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

_active_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> Folder:
    """The folder named by `spark.checkpoint.dir`.

    Only a local session may leave that unset, and then uses `spark.sql.warehouse.dir`.
    """
    sc = spark.sparkContext
    location = spark.conf.get(_SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if not location and not sc.master.startswith("local"):
        raise ValueError(
            f"set {_SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
        )
    return Folder(spark, location or spark.conf.get("spark.sql.warehouse.dir"))


def scratch_location(spark: SparkSession) -> str:
    """Create a temporary directory under the shared directory and return its path.

    It is deleted when the enclosing `scratch_scope` exits, or at application exit if no scope
    is active.
    """
    folder = shared_folder(spark)
    return folder.path(_reserve(folder))


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a `scratch_location` and read it back, so it is computed only once."""
    return _write(df, scratch_location(df.sparkSession))


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` and return it with its row count, without running a second job."""
    return _write_and_count(df, scratch_location(df.sparkSession), lit(True))


def materialize_if_needed(df: DataFrame) -> DataFrame:
    """Materialize `df` for reuse, unless it is small enough that recomputing is cheaper."""
    return df if is_small(df) else materialize(df)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch data on exit. Streaming jobs need this for each micro-batch."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_active_scope.reset, _active_scope.set(cleanup_stack))
        yield


def iterate(
    state_df: DataFrame, step: Callable[[DataFrame, int], DataFrame], while_any: str
) -> DataFrame:
    """Apply `step(state_df, iteration)` while the boolean column `while_any` is true in any row.

    Each state is materialized before the next is computed. Only the final state is retained.
    """
    folder = shared_folder(state_df.sparkSession)
    previous_dir = None
    for iteration in count():
        current_dir = _reserve(folder)
        state_df, num_active = _write_and_count(
            state_df, folder.path(current_dir), col(while_any)
        )
        if previous_dir:
            folder.remove(previous_dir)
        if not num_active:
            break
        state_df = step(state_df, iteration)
        previous_dir = current_dir
    return state_df.drop(while_any)


def _reserve(folder: Folder) -> str:
    dir_name = f"vaultmere-scratch-{uuid4().hex}"
    folder.make(dir_name)
    if scope := _active_scope.get():
        scope.callback(folder.remove, dir_name)
    else:
        folder.remove_at_exit(dir_name)
    return dir_name


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _write_and_count(
    df: DataFrame, path: str, condition: Column
) -> tuple[DataFrame, int]:
    observation = Observation()
    materialized_df = _write(
        df.observe(observation, count_if(condition).alias("met")), path
    )
    return materialized_df, observation.get["met"]
