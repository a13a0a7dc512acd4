"""Shared components for streaming jobs: file sources, triggers and exactly-once sinks."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ratoon.storage import StoragePath


def read_file_stream(
    spark: SparkSession, path: str, schema: str, max_batch_bytes: int | None = 64 << 30
) -> DataFrame:
    """Stream a Parquet directory or a single file, limiting the micro-batch size to ``max_batch_bytes``."""
    if StoragePath(spark, path).is_file():
        parent_dir, _, file_name = path.rpartition("/")
        # Spark streams only directories and globs, so convert the path to a glob that matches just this file.
        path = f"{parent_dir or '.'}/{{{file_name}}}"
    options = {} if max_batch_bytes is None else {"maxBytesPerTrigger": max_batch_bytes}
    return spark.readStream.schema(schema).options(**options).parquet(path)


class StreamJob(ABC):
    """Base class for streaming jobs.

    By default a job processes all available data and stops. If ``every`` is set (e.g. ``"1 minute"``), it keeps
    running with that trigger interval.
    """

    def __init__(self, spark: SparkSession, output_dir: str, every: str | None = None):
        self._spark = spark
        self._folder = output_dir
        self._trigger = (
            {"availableNow": True} if every is None else {"processingTime": every}
        )

    @abstractmethod
    def start(self, *inputs) -> list[StreamingQuery]:
        """Start the job's queries, resuming from their checkpoints."""

    def run(self, *inputs) -> None:
        """Start the job and await termination. If one of its queries fails, the others are stopped."""
        queries = self.start(*inputs)
        try:
            while not all([query.awaitTermination(1) for query in queries]):
                pass
        finally:
            for query in queries:
                query.stop()

    def _append_files(
        self, df: DataFrame, name: str, *partition_cols: str
    ) -> StreamingQuery:
        """Append to the Parquet table ``name``. Its commit log hides the files of uncommitted batches."""
        writer = (
            self._writer(df, name).format("parquet").option("compression", "snappy")
        )
        return (
            writer.partitionBy(*partition_cols) if partition_cols else writer
        ).start(f"{self._folder}/{name}")

    def _read_files(self, name: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(f"{self._folder}/{name}")

    def _each_batch(
        self,
        df: DataFrame,
        batch_fn: Callable[[str, DataFrame], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``batch_fn(load_id, batch_df)`` for each micro-batch. A replayed batch gets the same load ID."""

        def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_fn(f"batch_{batch_id}", batch_df)

        def apply_stateful_batch(batch_df: DataFrame, batch_id: int) -> None:
            # State only updates when the batch is evaluated, so evaluate it once even if ``batch_fn`` skips a replay.
            batch_df.persist().count()
            try:
                apply_batch(batch_df, batch_id)
            finally:
                batch_df.unpersist()

        writer = self._writer(df, "batches").outputMode(mode)
        return writer.foreachBatch(
            apply_batch if mode == "append" else apply_stateful_batch
        ).start()

    def _writer(self, df: DataFrame, name: str) -> DataStreamWriter:
        checkpoint_dir = f"{self._folder}/checkpoints/{name}"
        return df.writeStream.option("checkpointLocation", checkpoint_dir).trigger(
            **self._trigger
        )
