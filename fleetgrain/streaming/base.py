"""Base classes for streaming jobs: table storage, checkpointing and idempotent micro-batch processing.

A duplicate may arrive months after the original ping, and a late ping updates a much older day.
State in Spark's state store could therefore never expire, and a watermark would make results depend
on batch boundaries. These jobs keep their state in stored tables partitioned by day instead. A batch
reads only the affected partitions and commits each table under its batch ID, so a batch retried
after an interruption completes the missing writes without duplicating any.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from fleetgrain.concurrency import run_concurrently
from fleetgrain.jobs.ping_store import (
    DAY_PARTITION_COLUMNS,
    PING_KEY,
    get_day_partitions,
    with_day_partition,
)
from fleetgrain.operators.cleaning import dedup_pings, has_required_keys
from fleetgrain.operators.joins import filter_by_changed_keys, filter_new_rows
from fleetgrain.schema import READING_COLUMNS
from fleetgrain.sources import files
from fleetgrain.sources.scratch import create_small_dataframe, short_lived_scratch
from fleetgrain.sources.stored import StoredTable


class StreamJob(ABC):
    """Base class for a streaming job that stores its tables and checkpoint under ``folder``."""

    # DDL schema of the job's result.
    schema: str

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)

    def table(self, name: str, **table_options: object) -> StoredTable:
        """Return the named table in the job's folder, forwarding options to :class:`StoredTable`."""
        return StoredTable(self.spark, files.join(self.folder, name), **table_options)

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, as it may be retried with the same data and batch ID."""

    @abstractmethod
    def main_table(self) -> StoredTable:
        """Return the table that backs the job's result."""

    def result(self) -> DataFrame:
        """Return the result as of the last completed batch, or an empty DataFrame if there is none."""
        empty_df = create_small_dataframe(self.spark, [], self.schema)
        return (
            self.presented(self.main_table().read()).select(*empty_df.columns)
            if self.main_table().exists()
            else empty_df
        )

    def presented(self, stored_df: DataFrame) -> DataFrame:
        """Transform the main table's rows into the job's result."""
        return stored_df

    def start(self, stream: DataFrame, **trigger: object) -> StreamingQuery:
        """Start or resume the job, with a trigger such as ``processingTime="10 minutes"``."""
        writer = stream.writeStream.foreachBatch(
            short_lived_scratch()(self.process)
        ).trigger(**trigger)
        return writer.option(
            "checkpointLocation", files.join(self.folder, "_checkpoint")
        ).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()


class FeedJob(StreamJob):
    """Base class for ping feed jobs. Routes invalid rows to ``quarantine`` and late rows to ``late``.

    Both tables are partitioned by arrival day, so a long-running job never rewrites them in full.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_delay_s: int | None = None
    ) -> None:
        super().__init__(spark, folder)
        self.max_delay_s = max_delay_s
        self.quarantine = self.table(
            "quarantine", keys=("seq",), partition_by=DAY_PARTITION_COLUMNS
        )
        self.late = self.table(
            "late", keys=("seq",), partition_by=DAY_PARTITION_COLUMNS
        )

    @abstractmethod
    def update(self, pings: DataFrame, batch_id: int) -> None:
        """Update the job's tables with a batch's valid pings."""

    def accepts(self) -> Column:
        """Return the predicate that selects valid rows for this job."""
        return has_required_keys()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        pings = batch_df.filter(self.accepts())
        tasks = [
            lambda: self.quarantine.add(
                _deduplicate_with_arrival_day(batch_df.filter(~self.accepts())),
                batch_id,
            )
        ]
        if self.max_delay_s is not None:
            is_late = col("epoch_s") < unix_seconds("received_at") - self.max_delay_s
            late_pings, pings = pings.filter(is_late), pings.filter(~is_late)
            tasks.append(
                lambda: self.late.add(
                    _deduplicate_with_arrival_day(late_pings), batch_id
                )
            )
        run_concurrently(
            self.spark,
            [
                lambda: self.update(
                    pings.select(*PING_KEY, "seq", *READING_COLUMNS), batch_id
                ),
                *tasks,
            ],
        )


def _deduplicate_with_arrival_day(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and add a ``day`` partition column derived from ``received_at``."""
    timestamped_df = messages.distinct().withColumn(
        "received_s", unix_seconds("received_at")
    )
    return with_day_partition(timestamped_df, "received_s").drop("received_s")


class MessageDedupJob(FeedJob):
    """A feed job that deduplicates redelivered messages but keeps all other duplicate pings."""

    @property
    def messages(self) -> StoredTable:
        """The table of deduplicated messages received so far."""
        return self.table("messages", partition_by=DAY_PARTITION_COLUMNS)

    def add_messages(self, pings: DataFrame, batch_id: int) -> DataFrame:
        """Append and return the messages not seen in any earlier batch."""
        new_messages = with_day_partition(pings.distinct())
        if self.messages.exists(before=batch_id):
            new_messages = filter_new_rows(
                new_messages,
                self.messages.read(before=batch_id, within=get_day_partitions(pings)),
                ["seq"],
            )
        return self.messages.add(new_messages, batch_id)


class PingDedupJob(FeedJob):
    """A feed job that deduplicates pings by driver and timestamp, keeping the lowest ``seq``."""

    @property
    def kept(self) -> StoredTable:
        """The table holding the lowest-``seq`` ping so far for each driver and timestamp."""
        return self.table("pings", keys=PING_KEY, partition_by=DAY_PARTITION_COLUMNS)

    def add_first_pings(self, pings: DataFrame, batch_id: int) -> DataFrame:
        """Upsert and return new pings, and out-of-order pings with a lower ``seq`` than the stored row."""
        first_pings = with_day_partition(dedup_pings(pings))
        if self.kept.exists(before=batch_id):
            stored_df = filter_by_changed_keys(
                self.kept.read(before=batch_id, within=get_day_partitions(pings)),
                pings,
                PING_KEY,
            )
            stored_df = stored_df.select(*PING_KEY, col("seq").alias("stored"))
            is_new_or_earlier = col("stored").isNull() | (col("seq") < col("stored"))
            first_pings = (
                first_pings.join(stored_df, list(PING_KEY), "left")
                .filter(is_new_or_earlier)
                .drop("stored")
            )
        return self.kept.add(first_pings, batch_id)
