"""Ping tables partitioned by day, so that a load or merge touches only the affected partitions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
)

from fleetgrain.concurrency import run_concurrently
from fleetgrain.functions.clock import day_number, is_valid_epoch, ping_date_key
from fleetgrain.functions.geo import has_position
from fleetgrain.operators.cleaning import dedup_pings, has_required_keys
from fleetgrain.operators.joins import filter_new_rows
from fleetgrain.schema import DRIVER_KEY, READING_COLUMNS
from fleetgrain.sources import files
from fleetgrain.sources.scratch import short_lived_scratch
from fleetgrain.sources.stored import StoredTable

PING_KEY = (*DRIVER_KEY, "epoch_s")
DAY_PARTITION_COLUMNS = ("day",)
# Each day from 2000 to 2099 has its own partition. Earlier and later timestamps go to one overflow partition each.
_FIRST_DAY, _LAST_DAY = 10957, 47481


def with_day_partition(pings: DataFrame, time_col: str = "epoch_s") -> DataFrame:
    """Add the ``day`` partition column: the UTC day number of ``time_col``, clamped to the partition range."""
    day = greatest(day_number(col(time_col)), lit(_FIRST_DAY - 1))
    return pings.withColumn("day", least(day, lit(_LAST_DAY + 1)))


def get_day_partitions(pings: DataFrame) -> list[int]:
    """Collect the distinct day partitions. Clamping limits them to about a century, even with bad timestamps."""
    return [
        row.day for row in with_day_partition(pings).select("day").distinct().collect()
    ]


def is_valid_dated_row() -> Column:
    """Check whether a row has the required keys and a timestamp that converts to a date key."""
    return has_required_keys() & is_valid_epoch(col("epoch_s"))


@dataclass(frozen=True)
class DailyPingStore:
    """Cleaned pings partitioned by dataset and UTC date. Reloading a day overwrites only that partition."""

    spark: SparkSession
    folder: str

    @property
    def _pings(self) -> StoredTable:
        return StoredTable(
            self.spark,
            files.join(self.folder, "pings"),
            partition_by=("dataset", "date_key"),
        )

    @property
    def quarantine(self) -> StoredTable:
        """Table of rows missing a driver or a valid timestamp, deduplicated across loads."""
        return StoredTable(
            self.spark, files.join(self.folder, "quarantine"), keys=("dataset", "seq")
        )

    def load(self, df: DataFrame) -> None:
        """Clean and store raw rows. Partitions are overwritten, so ``df`` must be complete for each day it covers."""
        valid_df = dedup_pings(df.filter(is_valid_dated_row())).withColumn(
            "date_key", ping_date_key()
        )
        rejected_df = df.filter(~is_valid_dated_row()).distinct()
        run_concurrently(
            self.spark,
            [
                lambda: self.quarantine.add(rejected_df),
                lambda: self._pings.replace_partitions(valid_df),
            ],
        )

    def read(self, dataset: str = "*", date_key: int | str = "*") -> DataFrame:
        """Read the stored pings, pruning partitions by dataset and date if given."""
        return self._pings.read_partitions(dataset, date_key)

    def summary(self) -> DataFrame:
        """Return ping counts, driver counts and the time range for each dataset and date."""
        return (
            self.read()
            .groupBy("dataset", "date_key")
            .agg(
                count("*").alias("pings"),
                count_distinct("driver_id").alias("drivers"),
                count_if(has_position()).alias("located_pings"),
                F.min("epoch_s").alias("first_s"),
                F.max("epoch_s").alias("last_s"),
            )
        )


@dataclass(frozen=True)
class MergedPingStore:
    """Insert-only store that merges multiple sources into one ping per driver and timestamp."""

    spark: SparkSession
    folder: str

    @property
    def _pings(self) -> StoredTable:
        return StoredTable(
            self.spark,
            files.join(self.folder, "pings"),
            partition_by=DAY_PARTITION_COLUMNS,
        )

    @property
    def quarantine(self) -> StoredTable:
        """Table of rows missing a driver or timestamp, deduplicated across merges."""
        return StoredTable(
            self.spark,
            files.join(self.folder, "quarantine"),
            keys=("origin", "dataset", "seq"),
        )

    def exists(self) -> bool:
        """Check whether a merge has already created the ping table."""
        return self._pings.exists()

    @short_lived_scratch()
    def merge(self, df: DataFrame, origin: str) -> None:
        """Insert the first row for each driver and timestamp not already in the store. Idempotent."""
        df = df.select(*PING_KEY, lit(origin).alias("origin"), "seq", *READING_COLUMNS)
        pings = df.filter(has_required_keys())
        # Reassign origin so it is pruned from the aggregation, where a string column would force a sort.
        new_pings = with_day_partition(
            dedup_pings(pings).withColumn("origin", lit(origin))
        )
        if self.exists():
            new_pings = filter_new_rows(
                new_pings, self._pings.read(within=get_day_partitions(pings)), PING_KEY
            )
        rejected_df = df.filter(~has_required_keys()).distinct()
        run_concurrently(
            self.spark,
            [
                lambda: self.quarantine.add(rejected_df),
                lambda: self._pings.add(new_pings),
            ],
        )

    def read(self) -> DataFrame:
        """Read all stored pings, with the source of each in the ``origin`` column."""
        return self._pings.read().drop("day")
