"""Run streaming queries that write to the warehouse."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vaultmere.sources.extracts import Source, stream_extract
from vaultmere.sources.scratch import scratch_scope
from vaultmere.sources.warehouse import Table, Warehouse

BatchHandler = Callable[[DataFrame, str], None]
"""Callback that writes a micro-batch's results. The string is a label stable across replays."""


@dataclass(frozen=True)
class Schedule:
    """Trigger and batch size settings for a streaming query.

    If `every` is an interval such as `"1 minute"`, the query runs until stopped. Otherwise, it
    processes all available files and terminates; the next run resumes from the checkpoint.
    """

    files_per_batch: int = 1000
    every: str | None = None

    def read(self, spark: SparkSession, source: Source, extract: str) -> DataFrame:
        """Read an extract as a streaming DataFrame."""
        return stream_extract(spark, source, extract, self.files_per_batch)

    def run(
        self,
        stream: DataFrame,
        warehouse: Warehouse,
        table: Table,
        handler: BatchHandler,
        output_mode: str = "append",
    ) -> DataFrame:
        """Update `table` by calling `handler` on each micro-batch of `stream`; return the table.

        The checkpoint is stored in the warehouse so that it stays in sync with the data.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                handler(batch, f"batch{batch_id}")

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        query = (
            stream.writeStream.outputMode(output_mode)
            .option(
                "checkpointLocation",
                warehouse.folder.path(f"checkpoints/{table.full_name}"),
            )
            .foreachBatch(process_batch)
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not warehouse.exists(table):
            handler(warehouse.spark.createDataFrame([], stream.schema), "no_files_yet")
        return warehouse.read(table)


AVAILABLE_NOW = Schedule()
