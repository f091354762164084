"""Run a Structured Streaming query that writes to a warehouse."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marketmart.runtime import scratch_scope
from marketmart.sources import files
from marketmart.sources.tables import SourceOffset
from marketmart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch handler and result reader.

    Progress is checkpointed in the warehouse under the job's name, so a restart resumes from
    there. Batch offsets include the checkpoint's query ID because batch IDs restart at 0 for a
    new checkpoint. ``sweep`` ingests input that the streaming source skips, and runs at every
    start and after every batch.
    """

    warehouse: Warehouse
    name: str
    stream: DataFrame
    merge_batch: Callable[[DataFrame, SourceOffset], None]
    result: Callable[[], DataFrame]
    sweep: Callable[[], None] | None = None

    @property
    def checkpoint(self) -> str:
        return f"{self.warehouse.root}/streams/{self.name}"

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Trigger every ``interval`` or, if it is omitted, process all available input and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        self._sweep_and_tidy()
        return (
            self.stream.writeStream.foreachBatch(self._merge_and_tidy)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def drain(self) -> DataFrame:
        """Process all available input and return the stored result."""
        self.start().awaitTermination()
        return self.result()

    def _merge_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        metadata = json.loads(
            files.read_text(self.warehouse.spark, f"{self.checkpoint}/metadata")
        )
        with scratch_scope():
            self.merge_batch(batch_df, SourceOffset(metadata["id"], batch_id))
        self._sweep_and_tidy()

    def _sweep_and_tidy(self) -> None:
        if self.sweep:
            with scratch_scope():
                self.sweep()
