"""Management of a streaming job's queries, checkpoints and output tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillroll.sources import files
from tillroll.sources.saved import SavedTables, apply_once
from tillroll.sources.workspace import resolve_output_dir

Reader = Callable[[], DataFrame]


class StreamJob:
    """Writes streams to tables in one directory with exactly-once semantics.

    Checkpoints are stored in the same directory, so reusing it resumes the job where it stopped.
    By default the job ends after processing all available input. With ``every``, a trigger interval
    such as ``"5 minutes"``, it keeps polling for new data.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        every: str | None = None,
    ):
        self.spark = spark
        self.folder = resolve_output_dir(spark, output_dir)
        self.queries: list[StreamingQuery] = []
        self._trigger = {"processingTime": every} if every else {"availableNow": True}

    def run(self, start_fn: Callable[..., Reader], *inputs) -> DataFrame:
        """Call ``start_fn(job, *inputs)``, wait for its queries to end and return the result."""
        try:
            read_result = start_fn(self, *inputs)
            self.wait()
        finally:
            self.stop()
        return read_result()

    def append(self, stream: DataFrame, name: str) -> Reader:
        """Append a stream to a Parquet sink and return a function that reads the output so far."""
        path = files.join(self.folder, name)
        self._start(stream.writeStream.format("parquet").option("path", path), name)
        return lambda: self.spark.read.schema(stream.schema).parquet(path)

    def merge(
        self,
        stream: DataFrame,
        name: str,
        merge_fn: Callable[[SavedTables, DataFrame], None],
    ) -> Callable[[], SavedTables]:
        """Merge each batch of a stateless stream into tables and return a function that opens them.

        Spark may replay its last batch after a restart. The batch ID is committed together with
        the tables, so a batch that has already been merged is skipped.
        """
        path = files.join(self.folder, name)

        def merge_once(batch: DataFrame, batch_id: int) -> None:
            apply_once(
                batch.sparkSession,
                path,
                "batch",
                lambda tables: merge_fn(tables, batch),
                batch_id,
            )

        self._start(stream.writeStream.foreachBatch(merge_once), name)
        return lambda: SavedTables(self.spark, path)

    def wait(self) -> None:
        """Block until all queries terminate, or raise the error of the first that fails."""
        running = self.queries
        while running:
            running = [query for query in running if not query.awaitTermination(1)]

    def stop(self) -> None:
        """Stop all queries. An interrupted batch is replayed on restart."""
        for query in self.queries:
            query.stop()

    def _start(self, writer: DataStreamWriter, name: str) -> None:
        writer = writer.option(
            "checkpointLocation", files.join(self.folder, "_checkpoints", name)
        )
        self.queries.append(writer.trigger(**self._trigger).start())
