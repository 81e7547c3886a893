"""Read chart events as a stream and merge each micro-batch into a stored table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardsignal.session import apply_defaults
from wardsignal.sources.keyed_table import KeyedTable
from wardsignal.sources.schemas import SCHEMAS
from wardsignal.sources.workspace import scratch_scope, stage

# State grows with the chart data, so keep it on disk in RocksDB and use changelog checkpointing.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# By default, Spark ignores files more than a week older than the newest one.
_MAX_FILE_AGE = "36500d"


class StreamingTable(NamedTuple):
    """A streaming query, its target table, and the projection and filter that define the result."""

    query: StreamingQuery
    table: KeyedTable
    columns: Sequence[str] = ("*",)
    condition: str = "true"

    def rows(self) -> DataFrame:
        """Return the result as of the last completed batch."""
        return self.table.read().filter(self.condition).select(*self.columns)

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return the result."""
        self.query.awaitTermination()
        return self.rows()


def read_chart_stream(
    spark: SparkSession, input_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream ``clinical_event`` rows from the Parquet files that land in ``input_dir``."""
    reader = spark.readStream.schema(SCHEMAS["clinical_event"]).option(
        "maxFileAge", _MAX_FILE_AGE
    )
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(input_dir)


def start_batches(
    updates_stream: DataFrame,
    output: str,
    merge_batch: Callable[[int, DataFrame], None],
    every: str | None = None,
    *,
    staged: bool = True,
) -> StreamingQuery:
    """Start a query that calls ``merge_batch`` with the ID and DataFrame of each micro-batch.

    If ``every`` gives a trigger interval, such as ``"1 minute"``, the query runs indefinitely;
    otherwise it stops after processing the available data. In both cases it resumes from the
    checkpoint under ``output`` and replays any incomplete batch.

    With ``staged``, each batch is materialized so it can be read more than once, and is bound to
    the caller's session, where adaptive query execution handles skewed joins.
    """
    spark = updates_stream.sparkSession
    apply_defaults(spark, STATE_STORE_SETTINGS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            merge_batch(batch_id, stage(batch_df, spark) if staged else batch_df)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        updates_stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
