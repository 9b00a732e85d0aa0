"""Apply a batch transformation to a stream and write the results to a sink table."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clickrank.sources.scratch import scratch_scope
from clickrank.streaming.sinks import Sink

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StreamJob:
    """Applies `transform` to each micro-batch and commits the result to `sink`.

    Writes are idempotent: on restart, Spark replays the last batch with the same ID, and IDs that
    are already committed are skipped. All state is in the table, so there is no watermark and late
    data is never dropped. The checkpoint is stored in the table's directory to keep the two together.
    """

    transform: Transform
    sink: Sink
    view: Transform = lambda df: df

    def after(self, preprocess: Transform) -> "StreamJob":
        """Return a copy of the job that applies `preprocess` to each batch before `transform`."""
        return replace(
            self, transform=lambda batch_df: self.transform(preprocess(batch_df))
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id >= self.sink.commits.next_number():
            with scratch_scope():
                self.sink.add(self.transform(batch_df), batch_id)

    def start(self, source: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the stream, for example with `processingTime="1 minute"`."""
        writer = source.writeStream.foreachBatch(self.process)
        writer = writer.trigger(**trigger) if trigger else writer
        return writer.start(checkpointLocation=self.sink.commits.stream_checkpoint())

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return `result`."""
        self.start(source, availableNow=True).awaitTermination()
        return self.result()

    def result(self) -> DataFrame:
        """Return the `view` of the table as of its latest commit. Safe while the stream runs."""
        return self.view(self.sink.read())
