"""Incremental index of a corpus's line hashes, stored as LSM-style levels of sorted runs.

Each batch adds one run containing the hashes not yet indexed. When a level has `fanout` runs, they
are compacted into one run of the next level, so n batches leave O(log n) runs and each hash is
rewritten O(log n) times. A run is a Parquet table bucketed and sorted by hash, so a sort-merge
join against it shuffles only the new batch, never the existing index.
"""

import re
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from vaultmere.session import task_count
from vaultmere.sources.files import Folder

# Two halves of a 128-bit hash. A 64-bit hash would have collisions at 10^12 lines.
HASH_COLUMNS = ["hash_high", "hash_low"]

_INDEX_SCHEMA = "hash_high bigint, hash_low bigint, holder bigint"
_BUCKETS_FILE = "buckets.txt"


class Run(NamedTuple):
    """A sorted run of the hashes first seen in batches `first` through `last`."""

    first: int
    last: int
    level: int

    @property
    def name(self) -> str:
        """The run's directory name."""
        return f"batches-{self.first}-{self.last}-level-{self.level}"


class LineIndex:
    """A line hash index in a directory shared by all executors. Later jobs can reopen it.

    The bucket count is fixed when the index is created. A run becomes visible only once its write
    completes, so a failed job leaves the index unchanged. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        buckets: int | None = None,
        fanout: int = 4,
    ):
        if fanout < 2:
            raise ValueError("compaction needs a fanout of at least 2")
        self._spark = spark
        self._folder = Folder(spark, location)
        self._fanout = fanout
        if not self._folder.exists(_BUCKETS_FILE):
            self._folder.create(_BUCKETS_FILE, str(buckets or task_count(spark)))
        self._buckets = int(self._folder.read(_BUCKETS_FILE))

    def runs(self) -> list[Run]:
        """Return the active runs, oldest first. Any others were compacted and can be deleted."""
        active_runs: list[Run] = []
        for run in sorted(self._written(), key=lambda run: (run.first, -run.level)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def add(self, batch_number: int, lines: DataFrame) -> None:
        """Index each new hash (`HASH_COLUMNS`) in a batch with its minimum `holder`.

        Batch numbers must be non-negative and strictly increasing. A batch whose number does not
        exceed all earlier ones is treated as a retry and ignored.
        """
        runs = self.runs()
        if runs and batch_number <= runs[-1].last:
            return
        new_hashes = lines.groupBy(*HASH_COLUMNS).agg(F.min("holder").alias("holder"))
        for run in self._compacted(runs):
            new_hashes = new_hashes.join(
                self._read(run).hint("merge"), HASH_COLUMNS, "left_anti"
            )
        self._write(Run(batch_number, batch_number, 0), new_hashes)

    def holders(self, since_batch: int = 0) -> DataFrame:
        """Return each hash with its first `holder`, skipping runs that end before `since_batch`."""
        return self._union([run for run in self.runs() if run.last >= since_batch])

    def _compacted(self, runs: list[Run]) -> list[Run]:
        latest_runs = runs[-self._fanout :]
        if (
            len(latest_runs) < self._fanout
            or latest_runs[0].level != latest_runs[-1].level
        ):
            return runs
        merged_run = Run(
            latest_runs[0].first, latest_runs[-1].last, latest_runs[0].level + 1
        )
        self._write(merged_run, self._union(latest_runs))
        return self._compacted([*runs[: -self._fanout], merged_run])

    def _union(self, runs: list[Run]) -> DataFrame:
        if not runs:
            return self._spark.range(0).select(
                *(col("id").alias(c) for c in (*HASH_COLUMNS, "holder"))
            )
        return reduce(DataFrame.union, map(self._read, runs))

    def _written(self) -> dict[Run, str]:
        attempts = [
            name.split("/") for name in self._folder.glob("batches-*/*/_SUCCESS")
        ]
        return {
            Run(*map(int, re.findall(r"\d+", run))): self._folder.path(
                f"{run}/{attempt}"
            )
            for run, attempt, _ in attempts
        }

    # Spark keeps bucketing metadata only in its catalog, so a run is temporarily registered as an
    # external table. Dropping the table does not delete its files.

    def _write(self, run: Run, hashes: DataFrame) -> None:
        table = _unique_table_name()
        writer = hashes.repartition(self._buckets, *HASH_COLUMNS).write.format(
            "parquet"
        )
        writer = writer.bucketBy(self._buckets, *HASH_COLUMNS).sortBy(*HASH_COLUMNS)
        writer.saveAsTable(table, path=self._folder.path(f"{run.name}/{uuid4().hex}"))
        self._spark.sql(f"DROP TABLE {table}")

    def _read(self, run: Run) -> DataFrame:
        table = _unique_table_name()
        bucket_cols = ", ".join(HASH_COLUMNS)
        location = self._written()[run].replace("'", r"\'")
        self._spark.sql(
            f"CREATE TABLE {table} ({_INDEX_SCHEMA}) USING parquet CLUSTERED BY ({bucket_cols}) "
            f"SORTED BY ({bucket_cols}) INTO {self._buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            return self._spark.table(table)
        finally:
            self._spark.sql(f"DROP TABLE {table}")


def _unique_table_name() -> str:
    return f"line_run_{uuid4().hex}"
