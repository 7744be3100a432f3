"""Base class for Structured Streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linkflow.runtime import materialise, scratch_scope
from linkflow.sources.stored_table import StoredTable


class StreamJob(ABC):
    """Maintains the ``result`` table. Tables and the checkpoint are stored under ``folder``."""

    columns: Mapping[str, str]
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)
        self.result = StoredTable(spark, f"{folder}/result", self.columns)

    @abstractmethod
    def plan(self, *sources: DataFrame) -> DataFrame:
        """Build the streaming DataFrame from the sources."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of the stream returned by ``plan``."""

    def start(
        self, *sources: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or ``availableNow`` if unset."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.plan(*sources)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._run_batch)
            .trigger(**trigger)
            .start()
        )

    def drain(self, *sources: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(*sources).awaitTermination()

    def stored(self, batch_df: DataFrame) -> DataFrame:
        """Materialise a micro-batch so it can be read multiple times.

        This runs its stateful operators exactly once and moves downstream processing to the job's
        own session, where adaptive query execution can split skewed partitions.
        """
        return materialise(batch_df, self.spark)

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply(batch_df, batch_id)
