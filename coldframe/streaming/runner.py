"""Source, trigger and checkpoint handling for streaming queries.

Readings can arrive days late and must still be processed, so no stream sets a watermark. State that would grow unbounded
is stored in the output table itself, partitioned by day, and each micro-batch loads only the part it affects. After a
restart Spark replays the last micro-batch, so every sink in this package is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from coldframe.sources.catalog import TableSpec
from coldframe.sources.scratch import scratch_scope
from coldframe.sources.store import stream_input


@dataclass(frozen=True)
class Feed:
    """A stream of Parquet files arriving in ``source``. ``progress`` is the checkpoint location for a single query.

    If ``every_seconds`` is set, the query polls until stopped; otherwise it processes the available data and terminates.
    """

    source: str
    progress: str
    every_seconds: int | None = None
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        return stream_input(spark, self.source, spec, self.files_per_batch)

    def start(
        self,
        stream_df: DataFrame,
        sink: Callable[[DataFrame], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch to ``sink`` and cleans up its scratch space afterwards."""

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with scratch_scope(batch_df.sparkSession):
                sink(batch_df)

        trigger = (
            {"processingTime": f"{self.every_seconds} seconds"}
            if self.every_seconds
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode(mode).option(
            "checkpointLocation", self.progress
        )
        return writer.foreachBatch(process_batch).trigger(**trigger).start()
