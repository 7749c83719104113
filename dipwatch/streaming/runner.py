"""Write file streams to stored tables with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from dipwatch.runtime import scratch_dir
from dipwatch.sources.files import escape_glob
from dipwatch.sources.landing import Landing
from dipwatch.sources.store import StoredTable, TableSpec


class StreamJob:
    """A streaming job that reads landing tables and stores its tables and checkpoint in a subfolder of ``output_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        input_dir: str,
        output_dir: str | None,
        files_per_batch: int | None,
    ):
        self.spark = spark
        self.landing = Landing(spark, input_dir)
        self.folder = f"{output_dir or scratch_dir(spark, 'streams')}/{name}"
        self.files_per_batch = files_per_batch

    def source(self, name: str) -> DataFrame:
        """Read a landing table as a stream."""
        return self.landing.stream(name, self.files_per_batch)

    def table(self, spec: TableSpec) -> StoredTable:
        """Return the table for ``spec`` in this job's output folder."""
        return spec.at(self.spark, self.folder)

    def gathered(self, stream: DataFrame) -> DataFrame:
        """Stage all available rows of ``stream`` and return a stream that reads them in a single micro-batch."""
        staging_path = f"{self.folder}/staged"
        self._run(
            stream.writeStream.format("parquet").option("path", staging_path),
            "_staging_checkpoint",
        )
        return self.spark.readStream.schema(stream.schema).parquet(
            escape_glob(staging_path)
        )

    def drain(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, str], object]
    ) -> None:
        """Call ``process_batch(batch_df, batch_label)`` for each available micro-batch, blocking until all are done.

        After a crash, Spark replays the last micro-batch with the same rows and label. To be idempotent,
        ``process_batch`` must pass the label to every table write, so that completed writes are skipped, and must
        write a table only after writing everything derived from its previous state.
        """
        writer = stream.writeStream.outputMode("update")
        self._run(
            writer.foreachBatch(
                lambda df, batch_id: process_batch(df, f"batch-{batch_id}")
            ),
            "_checkpoint",
        )

    def _run(self, writer: DataStreamWriter, checkpoint: str) -> None:
        query = (
            writer.option("checkpointLocation", f"{self.folder}/{checkpoint}")
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def mirror(self, aggregation: DataFrame, spec: TableSpec) -> DataFrame:
        """Upsert the updated groups of a streaming aggregation into a table and return the table's contents.

        The writes deliberately omit the batch label. Spark commits a micro-batch's state only if its rows are
        computed, so a replayed batch must not be skipped. Upserting the same totals again is idempotent.
        """
        table = self.table(spec)
        self.drain(aggregation, lambda updates, _: table.upsert(updates))
        return table.read()
