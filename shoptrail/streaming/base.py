"""Base class for streaming jobs, covering query startup and micro-batch identification."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoptrail.sinks.tables import Load


class StreamJob(ABC):
    """A job that writes to tables after each micro-batch. The tables are its only state, so late data is not dropped.

    Spark replays uncommitted batches, so `handle` must be idempotent. An exception in `handle` stops the query;
    batches are never skipped.
    """

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        [stream] = streams
        return stream

    @abstractmethod
    def handle(self, batch: DataFrame, load: Load) -> None:
        """Write one micro-batch of the output of `prepare`. A replayed batch has the same ``load``."""

    def start(
        self, *streams: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, resuming from ``checkpoint``.

        The query triggers every ``interval``. Without an interval, it processes the available input and stops.
        """
        sc = streams[0].sparkSession.sparkContext

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # Batch IDs restart with each new checkpoint, so the query ID is needed to make them unique.
            self.handle(
                batch, Load(sc.getLocalProperty("sql.streaming.queryId"), batch_id)
            )

        return start_query(
            self.prepare(*streams).writeStream.foreachBatch(process_batch),
            checkpoint,
            interval,
        )

    def catch_up(
        self, *streams: DataFrame, checkpoint: str, interval: str | None = None
    ) -> None:
        """Process all available input not yet committed in ``checkpoint``, then stop."""
        query = self.start(*streams, checkpoint=checkpoint, interval=interval)
        if interval:
            query.processAllAvailable()
            query.stop()
        query.awaitTermination()


def start_query(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
