"""Data quality checks for raw pings: profiling, previews, invalid values, duplicates and late arrivals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    try_subtract,
    unix_seconds,
)

from fleetgrain.functions.clock import DAY_S, HOUR_S, date_key, utc_date
from fleetgrain.functions.geo import has_position, has_valid_position
from fleetgrain.operators.ordered import SplitPoints
from fleetgrain.operators.statistics import describe_groups
from fleetgrain.reporting import report
from fleetgrain.schema import DRIVER_KEY, POSITION_COLUMNS, READING_COLUMNS
from fleetgrain.sources.scratch import materialize


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per numeric column with the total row count, non-null count, min and max."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            count(name).alias("non_null"),
            F.min(name).cast("double").alias("min_value"),
            F.max(name).cast("double").alias("max_value"),
        )
        for name in df.columns
    ]
    return df.agg(array(*column_stats).alias("figures")).select(inline("figures"))


def head(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first rows of a single dataset in file order, with the row number in ``place``."""
    row_number = F.row_number().over(Window.partitionBy("dataset").orderBy("seq"))
    return (
        df.orderBy("seq")
        .limit(num_rows)
        .select("dataset", row_number.alias("place"), *df.drop("dataset").columns)
    )


def _with_out_of_order_flag(df: DataFrame) -> DataFrame:
    """Add ``is_out_of_order``, true if the same driver has a row with a lower ``seq`` and a later timestamp."""
    chunks = (
        SplitPoints.sample(df, DRIVER_KEY, ["seq"])
        .pieces(df)
        .running_max(["seq"], {"latest_s": col("epoch_s")})
    )
    return chunks.rows.withColumn("is_out_of_order", col("epoch_s") < col("latest_s"))


def count_quality_issues_by_driver(df: DataFrame) -> DataFrame:
    """Count the data quality issues that distort each driver's features, and report rows with no driver."""
    has_driver = col("driver_id").isNotNull()
    report("ping quality", rows_without_driver=df.filter(~has_driver).count())
    issue_flags = {
        "no_time": col("epoch_s").isNull(),
        "no_position": ~has_position(),
        "bad_position": has_position() & ~has_valid_position(),
        "no_height": col("height").isNull(),
        "no_speed": col("speed").isNull(),
    }
    return (
        _with_out_of_order_flag(df.filter(has_driver).withColumns(issue_flags))
        .groupBy(*DRIVER_KEY)
        .agg(
            count("*").alias("pings"),
            *[count_if(name).alias(name) for name in issue_flags],
            (count("epoch_s") - count_distinct("epoch_s")).alias("repeated"),
            count_if("is_out_of_order").alias("out_of_order"),
        )
    )


def find_duplicate_conflicts(pings: DataFrame) -> DataFrame:
    """Return one row per duplicated driver and timestamp, with distinct counts of readings, positions and trip IDs."""
    candidates = (
        SplitPoints.sample(pings, DRIVER_KEY, ["epoch_s", "seq"])
        .pieces(pings)
        .possible_repeats("epoch_s")
    )

    def count_variants(*names: str) -> Column:
        return count_distinct(struct(*names))

    return (
        candidates.groupBy(*DRIVER_KEY, "epoch_s")
        .agg(
            count("*").alias("copies"),
            F.min("seq").alias("kept_seq"),
            F.max("seq").alias("last_seq"),
            count_variants(*READING_COLUMNS).alias("versions"),
            count_variants(*POSITION_COLUMNS).alias("positions"),
            count_variants("trip_id").alias("trip_ids"),
        )
        .filter(col("copies") > 1)
    )


def delay_s() -> Column:
    """Return the whole seconds from a message's event time to its arrival; negative if the device clock is ahead."""
    return try_subtract(unix_seconds("received_at"), "epoch_s")


def summarise_feed_lateness(messages: DataFrame) -> DataFrame:
    """Summarise feed message delays and out-of-order counts per dataset and arrival date."""
    keys = ["dataset", "date_key"]
    delay = col("delay_s")
    arrival_day = date_key(utc_date(unix_seconds("received_at")))
    delays = messages.select(
        *DRIVER_KEY,
        "seq",
        "epoch_s",
        arrival_day.alias("date_key"),
        delay_s().alias("delay_s"),
    )
    delays = materialize(delays.distinct())
    counts = (
        _with_out_of_order_flag(delays)
        .groupBy(*keys)
        .agg(
            count("*").alias("messages"),
            count_if(delay < 0).alias("early"),
            count_if(delay > HOUR_S).alias("over_hour"),
            count_if(delay > DAY_S).alias("over_day"),
            count_if("is_out_of_order").alias("out_of_order"),
        )
    )
    delay_stats = describe_groups(delays, keys, "delay_s")
    delay_stats = delay_stats.select(
        *keys, col("median").alias("median_delay_s"), col("max").alias("max_delay_s")
    )
    return counts.join(delay_stats, keys, "left")
