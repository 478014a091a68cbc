"""Feature store that refreshes incrementally, recomputing only the drivers that appear in the feed.

The history, messages and features tables are all partitioned by a hash bucket of the driver. A refresh reads,
and eventually compacts, only the buckets that contain affected drivers.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, lit, when

from fleetgrain.concurrency import run_concurrently
from fleetgrain.operators.cleaning import has_required_keys
from fleetgrain.operators.features import FINAL
from fleetgrain.operators.joins import filter_by_changed_keys, filter_new_rows
from fleetgrain.schema import DRIVER_KEY, READING_COLUMNS, TIME_ORDER
from fleetgrain.sources import files
from fleetgrain.sources.buckets import (
    BUCKET_PARTITION_COLUMNS,
    get_distinct_buckets,
    get_or_init_bucket_count,
    with_bucket,
)
from fleetgrain.sources.scratch import materialize, short_lived_scratch
from fleetgrain.sources.stored import StoredTable

# Target number of historical pings per bucket, used to choose the bucket count.
PINGS_PER_BUCKET = 5_000_000

_PING_COLUMNS = (*DRIVER_KEY, *TIME_ORDER, *READING_COLUMNS)
_MAX_BIGINT = 2**63 - 1


@dataclass(frozen=True)
class FeatureStore:
    """Driver features computed from a fixed ``history`` of pings, followed by all feed messages applied so far.

    Medians and distances cannot be updated incrementally for late-arriving pings, so the store retains all pings
    and fully recomputes the features of each affected driver.
    """

    folder: str
    history: DataFrame

    @property
    def features(self) -> StoredTable:
        """Table with one row per driver: ``status``, the ``feed_messages`` count, the features and ``bucket``."""
        return self._table("features", DRIVER_KEY)

    @short_lived_scratch()
    def build(self) -> None:
        """Create the bucketed history and feature tables if they don't already exist."""
        metadata_cols = lit("untouched").alias("status"), lit(0).cast("bigint").alias(
            "feed_messages"
        )
        pings = self._with_bucket(self.history.select(*_PING_COLUMNS))
        builders = {
            self._table("history"): lambda: pings,
            self.features: lambda: self._with_bucket(
                FINAL.build(pings).select(*DRIVER_KEY, *metadata_cols, *FINAL.inputs)
            ),
        }
        missing = [table for table in builders if not table.exists()]
        run_concurrently(
            pings.sparkSession,
            [lambda table=table: table.replace(builders[table]()) for table in missing],
        )

    @short_lived_scratch()
    def refresh(self, feed: DataFrame, batch_number: int | None = None) -> DataFrame:
        """Upsert features for the drivers in ``feed`` and return the upserted rows. Idempotent.

        Streaming callers pass an increasing ``batch_number``, starting at 1, so a retried batch isn't written twice.
        """
        messages = self._with_bucket(
            feed.filter(has_required_keys()).select(*_PING_COLUMNS)
        )
        message_table = self._table("messages")
        new_messages = messages.distinct()
        buckets = get_distinct_buckets(messages)
        if message_table.exists(before=batch_number):
            new_messages = filter_new_rows(
                new_messages,
                message_table.read(before=batch_number, within=buckets),
                ["seq"],
            )
        message_table.add(new_messages, batch_number)

        pings = self._all_pings_of_senders(messages, buckets)
        metadata_df = pings.groupBy(*DRIVER_KEY).agg(
            when(bool_and("from_feed"), "new").otherwise("refreshed").alias("status"),
            count_if("from_feed").alias("feed_messages"),
        )
        return self.features.add(
            self._with_bucket(metadata_df.join(FINAL.build(pings), list(DRIVER_KEY))),
            batch_number,
        )

    def _table(self, name: str, keys: tuple[str, ...] = ()) -> StoredTable:
        return StoredTable(
            self.history.sparkSession,
            files.join(self.folder, name),
            keys,
            BUCKET_PARTITION_COLUMNS,
            ("driver_id",),
        )

    @cached_property
    def _buckets(self) -> int:
        return get_or_init_bucket_count(
            self.history.sparkSession,
            self.folder,
            lambda: self.history.count() // PINGS_PER_BUCKET,
        )

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        return with_bucket(df, self._buckets)

    def _all_pings_of_senders(
        self, messages: DataFrame, buckets: list[int]
    ) -> DataFrame:
        """Return all pings for the drivers in ``messages``, offsetting ``seq`` so feed rows sort after all history."""
        history, feed = (
            self._table(name)
            .read(within=buckets)
            .select(*_PING_COLUMNS, lit(name == "messages").alias("from_feed"))
            for name in ("history", "messages")
        )
        pings = materialize(
            filter_by_changed_keys(history.unionByName(feed), messages, DRIVER_KEY)
        )
        min_seq, max_seq = (
            bound or 0 for bound in pings.agg(F.min("seq"), F.max("seq")).first()
        )
        seq_span = max_seq - min_seq + 1
        seq_type = (
            "bigint"
            if max(seq_span, max_seq + seq_span) <= _MAX_BIGINT
            else "decimal(21, 0)"
        )
        seq_offset = when(
            col("from_feed"), lit(str(seq_span)).cast(seq_type)
        ).otherwise(0)
        return pings.withColumn("seq", col("seq") + seq_offset)
