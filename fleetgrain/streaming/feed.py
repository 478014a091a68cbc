"""Tables updated incrementally from the ping feed. Results are independent of batch boundaries, order and restarts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    inline,
    struct,
)

from fleetgrain.functions.clock import DAY_S, HOUR_S, day_number, date_key_to_epoch_s
from fleetgrain.functions.numbers import floor_div, null_if_negative
from fleetgrain.jobs.ping_store import (
    DAY_PARTITION_COLUMNS,
    get_day_partitions,
    is_valid_dated_row,
    with_day_partition,
)
from fleetgrain.operators.cleaning import is_on_call
from fleetgrain.operators.distance import compute_daily_distance
from fleetgrain.operators.features import (
    EXPLORE,
    merge_summaries,
    summarise_rows,
    with_row_features,
)
from fleetgrain.operators.joins import filter_by_changed_keys
from fleetgrain.operators.trips import merge_slots_into_trips, summarise_slots
from fleetgrain.schema import DRIVER_KEY, UNLABELLED_FIELDS, to_ddl
from fleetgrain.sources.buckets import (
    BUCKET_PARTITION_COLUMNS,
    get_distinct_buckets,
    get_or_init_bucket_count,
    with_bucket,
)
from fleetgrain.sources.scratch import materialize
from fleetgrain.sources.stored import StoredTable
from fleetgrain.streaming.base import MessageDedupJob, PingDedupJob

_DRIVER_KEY_SCHEMA = "dataset string, driver_id bigint"


class KeptPings(PingDedupJob):
    """Keeps one ping per driver and timestamp, regardless of how late a duplicate arrives."""

    schema = f"{_DRIVER_KEY_SCHEMA}, epoch_s bigint, seq bigint, {to_ddl(UNLABELLED_FIELDS[2:])}"

    def update(self, pings: DataFrame, batch_id: int) -> None:
        self.add_first_pings(pings, batch_id)

    def main_table(self) -> StoredTable:
        return self.kept


class DriverStatistics(MessageDedupJob):
    """Maintains per-driver exploration features by merging each batch's new messages into stored aggregates.

    The aggregates are partitioned by driver into ``buckets`` buckets. The first batch fixes that count permanently.
    """

    schema = f"{_DRIVER_KEY_SCHEMA}, " + ", ".join(
        f"{name} {'bigint' if name in ('trip_max', 'call0', 'call1') else 'double'}"
        for name in EXPLORE.features
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_delay_s: int | None = None,
        buckets: int = 32,
    ) -> None:
        super().__init__(spark, folder, max_delay_s)
        self.buckets = buckets
        self.summaries = self.table(
            "summaries", keys=DRIVER_KEY, partition_by=BUCKET_PARTITION_COLUMNS
        )

    def update(self, pings: DataFrame, batch_id: int) -> None:
        num_buckets = get_or_init_bucket_count(
            self.spark, self.folder, lambda: self.buckets
        )
        new_messages = self.add_messages(pings, batch_id)
        updates_df = summarise_rows(new_messages)
        if self.summaries.exists(before=batch_id):
            stored_df = self.summaries.read(
                before=batch_id,
                within=get_distinct_buckets(with_bucket(new_messages, num_buckets)),
            ).drop("bucket")
            updates_df = merge_summaries(
                updates_df.unionByName(
                    stored_df.join(updates_df, list(DRIVER_KEY), "left_semi")
                )
            )
        self.summaries.add(with_bucket(updates_df, num_buckets), batch_id)

    def main_table(self) -> StoredTable:
        return self.summaries

    def presented(self, stored_df: DataFrame) -> DataFrame:
        return with_row_features(stored_df)


class DailyDistance(MessageDedupJob):
    """Maintains kilometres per driver and day. Any new ping, however late, causes its day to be recomputed."""

    schema = f"{_DRIVER_KEY_SCHEMA}, date_key int, pings bigint, km double"

    @property
    def days(self) -> StoredTable:
        """The daily distance table, with one row per driver and date."""
        return self.table(
            "days", keys=(*DRIVER_KEY, "date_key"), partition_by=DAY_PARTITION_COLUMNS
        )

    def accepts(self) -> Column:
        return is_valid_dated_row()

    def update(self, pings: DataFrame, batch_id: int) -> None:
        affected_pings = new_messages = self.add_messages(pings, batch_id)
        if self.messages.exists(before=batch_id):
            affected_pings = materialize(
                filter_by_changed_keys(
                    self.messages.read(within=get_day_partitions(new_messages)),
                    new_messages,
                    (*DRIVER_KEY, "day"),
                )
            )
        day_start_s = date_key_to_epoch_s(col("date_key"))
        self.days.add(
            with_day_partition(
                compute_daily_distance(affected_pings).withColumn(
                    "epoch_s", day_start_s
                )
            ).drop("epoch_s"),
            batch_id,
        )

    def main_table(self) -> StoredTable:
        return self.days


class HourlyActivity(PingDedupJob):
    """Aggregates the fleet's pings, drivers, phone use and speed by hour, recomputing each affected hour."""

    schema = (
        "dataset string, hour_start_s bigint, pings bigint, drivers bigint, call_pings bigint, "
        "sp_mean double, sp_max double"
    )

    def __init__(
        self, spark: SparkSession, folder: str, max_delay_s: int = DAY_S
    ) -> None:
        super().__init__(spark, folder, max_delay_s)
        self.hours = self.table("hours", keys=("dataset", "hour_start_s"))

    def update(self, pings: DataFrame, batch_id: int) -> None:
        hour_column = {"hour_start_s": floor_div(col("epoch_s"), HOUR_S) * HOUR_S}
        affected_pings = upserted_pings = self.add_first_pings(
            pings, batch_id
        ).withColumns(hour_column)
        if self.kept.exists(before=batch_id):
            affected_pings = filter_by_changed_keys(
                self.kept.read(within=get_day_partitions(upserted_pings)).withColumns(
                    hour_column
                ),
                upserted_pings,
                self.hours.keys,
            )
        speed = null_if_negative(col("speed"))
        hourly_stats = affected_pings.groupBy(*self.hours.keys).agg(
            count("*").alias("pings"),
            count_distinct("driver_id").alias("drivers"),
            count_if(is_on_call()).alias("call_pings"),
            avg(speed).alias("sp_mean"),
            F.max(speed).alias("sp_max"),
        )
        self.hours.add(hourly_stats, batch_id)

    def main_table(self) -> StoredTable:
        return self.hours


class GapTrips(PingDedupJob):
    """Sessionises pings into trips by time gap, including open trips. A late ping can extend a trip or merge two.

    Trips are split at midnight and stored by driver and day. Only affected days are recomputed, so a batch reads
    no other day, however long a trip lasts. Segments with no trip-ending gap between them are merged on read.
    """

    schema = f"{_DRIVER_KEY_SCHEMA}, start_s bigint, end_s bigint, pings bigint, driving_minutes double, sp_max double"

    def __init__(
        self, spark: SparkSession, folder: str, max_delay_s: int = DAY_S
    ) -> None:
        super().__init__(spark, folder, max_delay_s)
        self.trips = self.table(
            "trips",
            keys=(*DRIVER_KEY, "day_number"),
            partition_by=DAY_PARTITION_COLUMNS,
        )

    def update(self, pings: DataFrame, batch_id: int) -> None:
        affected_pings = upserted_pings = self.add_first_pings(pings, batch_id)
        if self.kept.exists(before=batch_id):
            affected_pings = filter_by_changed_keys(
                self.kept.read(within=get_day_partitions(upserted_pings)),
                upserted_pings,
                (*DRIVER_KEY, "day"),
            )
        slots = summarise_slots(affected_pings).withColumn(
            "day_number", day_number(col("start_s"))
        )
        trip_segments = with_day_partition(
            merge_slots_into_trips(slots, keys=self.trips.keys), "start_s"
        )
        trips_agg = collect_list(struct("start_s", "end_s", "pings", "sp_max")).alias(
            "trips"
        )
        self.trips.add(
            trip_segments.groupBy(*self.trips.keys, "day").agg(trips_agg), batch_id
        )

    def main_table(self) -> StoredTable:
        return self.trips

    def presented(self, stored_df: DataFrame) -> DataFrame:
        return merge_slots_into_trips(
            stored_df.select(*DRIVER_KEY, inline("trips")).withColumn(
                "slot", col("start_s")
            )
        )
