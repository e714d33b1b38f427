"""A streaming source for crime files, and sinks that write streams to tables with exactly-once semantics.

Reports may arrive months late and must still be counted, so no job sets a watermark.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from beatgrid.frames import exprs, chunk_batches, create_small_dataframe
from beatgrid.sources.catalog import Sources
from beatgrid.sources.csv import MALFORMED
from beatgrid.sources.layouts import CRIME_LAYOUTS, Layout
from beatgrid.sources.tables import Table
from beatgrid.warehouse.reports import conform_reports

# Keep unbounded state on disk, and use changelog checkpointing so each micro-batch uploads only its changes.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_CHUNK_ROWS = 100_000
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class Feed:
    """The input folder and ingestion settings for a stream of crime files.

    `every` sets a processing-time trigger, such as "1 minute", and the job runs until it is stopped. Without it,
    the job processes the available files and returns. Restarting on the same target resumes from the checkpoint.

    Files are named as in any source folder. They are read as CSV, unless `inbox` already has a table's Parquet folder.
    Use `layouts` for files with another column order or dialect. Spark fixes the number of `state_partitions`
    when a job first starts, so size it for years of state growth; the default is one per core.
    """

    inbox: str
    files_per_batch: int = 1000
    every: str | None = None
    state_partitions: int | None = None
    layouts: Sequence[Layout] = ()

    def records(self, spark: SparkSession) -> dict[int, DataFrame]:
        """Return a stream of raw records for each layout, including malformed records."""
        sources = Sources(spark, self.inbox, self.layouts)
        return {
            layout_id: sources.stream(layout, self.files_per_batch)
            for layout_id, layout in CRIME_LAYOUTS.items()
        }

    def reports(self, spark: SparkSession) -> DataFrame:
        """Return a stream of valid reports from both layouts."""
        return conform_reports(
            {
                layout: df.filter(f"{MALFORMED} IS NULL")
                for layout, df in self.records(spark).items()
            }
        )

    def append(
        self,
        df: DataFrame,
        path: str,
        partition_by: Sequence[str] = (),
        state: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start appending to a Parquet sink, whose metadata log hides uncommitted files from readers."""
        writer = (
            df.writeStream.format("parquet")
            .option("path", path)
            .partitionBy(*partition_by)
        )
        return self._start(df.sparkSession, writer, path, state)

    def merge(
        self,
        df: DataFrame,
        path: str,
        merge_fn: Callable[[Table, DataFrame, str], object],
    ) -> StreamingQuery:
        """Start merging into an existing table, calling `merge_fn(table, batch, label)` for each micro-batch.

        Each table version is labeled with its batch ID, so a batch replayed after a restart is not applied twice.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            label = f"batch {batch_id}"
            if label in table.labels:
                # Spark commits a batch's state only if the batch is evaluated, so force a no-op write.
                batch.write.format("noop").mode("append").save()
            else:
                merge_fn(table, batch, label)

        table = Table(df.sparkSession, path)
        return self._start(
            df.sparkSession,
            df.writeStream.outputMode("update").foreachBatch(process_batch),
            path,
        )

    def upsert(
        self, aggregates: DataFrame, path: str, keys: Sequence[str]
    ) -> StreamingQuery:
        """Start upserting a streaming aggregate into a table, matching rows on `keys`."""
        create_table_if_missing(
            aggregates.sparkSession, path, aggregates.schema.toDDL()
        )

        def upsert_batch(table: Table, updates: DataFrame, label: str) -> None:
            table.replace(_upsert(table.read(), updates, keys), [label])

        return self.merge(aggregates, path, upsert_batch)

    def _start(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        path: str,
        state: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        defaults = {
            _PARTITIONS_SETTING: str(spark.sparkContext.defaultParallelism),
            **(state or {}),
        }
        settings = {
            key: spark.conf.get(key, None) or value for key, value in defaults.items()
        }
        if self.state_partitions:
            settings[_PARTITIONS_SETTING] = str(self.state_partitions)
        with _temporary_settings(spark, settings):
            return (
                writer.option("checkpointLocation", f"{path}/_progress")
                .trigger(**trigger)
                .start()
            )


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream.

    Spark's streaming deduplication has no map-side combine, so all duplicates of a row would be shuffled to
    one task. To limit that skew, each task deduplicates its own rows before the shuffle.
    """

    def drop_local_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, _CHUNK_ROWS):
            yield from chunk.group_by(chunk.column_names, use_threads=False).aggregate(
                []
            ).to_batches()

    return df.mapInArrow(drop_local_duplicates, df.schema).dropDuplicates()


def create_table_if_missing(spark: SparkSession, path: str, schema: str) -> None:
    """Create an empty table if none exists, so that it can be read before the first file arrives."""
    table = Table(spark, path)
    if table.version is None:
        table.replace(create_small_dataframe(spark, [], schema))


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. Stop them all if one fails or the wait is interrupted."""
    try:
        while any(query.isActive for query in queries) and not any(
            query.exception() for query in queries
        ):
            time.sleep(0.05)
    finally:
        for query in queries:
            query.stop()
    for query in queries:
        query.awaitTermination()


@contextmanager
def _temporary_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark settings for streams started inside the `with` block."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _upsert(existing: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert `updates` into `existing` on `keys`. The updates are scanned once, and key matching is null-safe."""
    value_columns = ", ".join(name for name in updates.columns if name not in keys)
    combined = updates.selectExpr("*", "1 AS _age").unionByName(
        existing.selectExpr("*", "2 AS _age")
    )
    return (
        combined.groupBy(*keys)
        .agg(*exprs(f"min_by(struct({value_columns}), _age) AS newest"))
        .selectExpr(*keys, "newest.*")
    )
