"""Read a table's files as a stream and run streaming queries that checkpoint alongside their output."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.filesystem import Folder
from tallyhouse.schemas import Table
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import table_path


@dataclass(frozen=True)
class StreamTrigger:
    """Trigger and micro-batch settings for a streaming query.

    If ``every`` is set (such as '1 minute'), the query triggers at that interval until stopped. Otherwise it
    processes the available files and terminates, and the next run resumes from the checkpoint.
    """

    every: str | None = None
    files_per_batch: int = 10_000

    def read(self, spark: SparkSession, folder: str, table: Table) -> DataFrame:
        """Read the table as a streaming DataFrame with its declared schema."""
        if not Folder(spark, folder).holds(f"{table.name}.parquet"):
            raise FileNotFoundError(table_path(folder, table))
        # Spark can only stream from a single file through a glob pattern; this one matches just the table.
        pattern = table_path(folder, table).removesuffix("parquet") + "{parquet}"
        # The default maxFileAge would silently skip files more than a week older than the newest one.
        options = {"maxFilesPerTrigger": self.files_per_batch, "maxFileAge": "36500d"}
        return spark.readStream.schema(table.schema).options(**options).parquet(pattern)

    def run(self, writer: DataStreamWriter, store: Store, name: str) -> None:
        """Run a streaming query until it terminates or is stopped, checkpointing to ``store`` under ``name``."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", f"{store.path}/_progress/{name}")
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


AVAILABLE_NOW = StreamTrigger()
