"""Time-ordered tracks per driver, with time and distance deltas between consecutive pings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_subtract, when

from fleetgrain.functions.clock import day_number
from fleetgrain.functions.geo import haversine_km, planar_distance
from fleetgrain.functions.numbers import floor_div, zero_if_null
from fleetgrain.operators.ordered import SplitPoints, ChunkedGroups
from fleetgrain.schema import DRIVER_KEY, POSITION_COLUMNS, TIME_ORDER


def delta_from_previous(name: str) -> Column:
    """Return the change in a column since the previous ping; null if either value is null."""
    return try_subtract(name, f"prev_{name}")


def step_endpoints() -> list[Column]:
    """Return the longitude and latitude of the previous ping, followed by those of the current ping."""
    return [
        col(name) for name in ("prev_longitude", "prev_latitude", *POSITION_COLUMNS)
    ]


def step_km() -> Column:
    """Return the great-circle distance from the previous ping; null if any coordinate is null."""
    return haversine_km(*step_endpoints())


@dataclass(frozen=True)
class Tracks:
    """Pings and the timestamps at which hot drivers' tracks are split into chunks."""

    pings: DataFrame
    cuts: SplitPoints

    @classmethod
    def of(cls, pings: DataFrame) -> Tracks:
        """Build tracks, sampling to detect hot drivers. Every ping must have a driver and a timestamp."""
        return cls(pings, SplitPoints.sample(pings, DRIVER_KEY, ["epoch_s"]))

    def kept(self) -> ChunkedGroups:
        """Deduplicate by driver and timestamp, keeping the first ping in file order."""
        return self.cuts.pieces_without_repeats(self.pings, ["epoch_s"])

    def by_time(self, *lag_columns: str) -> ChunkedGroups:
        """Return deduplicated pings with ``gap_s`` (null on a driver's first) and ``prev_<column>`` for each lag column."""
        return (
            self.kept()
            .previous(TIME_ORDER, ["epoch_s", *lag_columns])
            .with_columns({"gap_s": delta_from_previous("epoch_s")})
        )

    def by_position(self) -> ChunkedGroups:
        """Keep the first ping per timestamp and position, and add ``gap_s``, ``difflon``, ``difflat`` and ``step``.

        A null coordinate is treated as 0, which adds a large spurious step to 0 and another back.
        """
        deduped = self.cuts.pieces_without_repeats(
            self.pings, ["epoch_s", *POSITION_COLUMNS], then_by=["seq"]
        )
        return _with_planar_steps(deduped, TIME_ORDER)

    def with_repeats(self) -> ChunkedGroups:
        """Like :meth:`by_position`, but retain duplicates with their time and distance deltas set to 0."""
        flagged = self.cuts.pieces(self.pings).mark_repeats(
            ["epoch_s", *POSITION_COLUMNS], "is_repeat"
        )
        # Sort duplicates last within their chunk, so that no real step starts from a duplicate.
        steps = _with_planar_steps(flagged, ["is_repeat", *TIME_ORDER])
        delta_columns = "gap_s", "difflon", "difflat", "step"
        return steps.with_columns(
            {
                name: when(col("is_repeat"), 0).otherwise(col(name))
                for name in delta_columns
            }
        )


def _with_planar_steps(points: ChunkedGroups, order_by: Sequence[str]) -> ChunkedGroups:
    difflon, difflat = (
        when(col("prev_epoch_s").isNull(), 0.0).otherwise(
            zero_if_null(name) - zero_if_null(f"prev_{name}")
        )
        for name in POSITION_COLUMNS
    )
    return (
        points.previous(order_by, ["epoch_s", *POSITION_COLUMNS])
        .with_columns(
            {
                "gap_s": delta_from_previous("epoch_s"),
                "difflon": difflon,
                "difflat": difflat,
            }
        )
        .with_columns({"step": planar_distance(col("difflon"), col("difflat"))})
    )


def compute_steps_by_minute(pings: DataFrame) -> DataFrame:
    """Keep the first ping per timestamp, and add ``gap_s`` in time order and ``step`` ordered by minute, then file order.

    An axis with a null coordinate at either endpoint contributes 0 to the step.
    """
    pings = pings.withColumn("minute", floor_div(col("epoch_s"), 60))
    deduped = SplitPoints.sample(pings, DRIVER_KEY, ["minute"]).pieces_without_repeats(
        pings, ["epoch_s"]
    )
    steps = (
        deduped.previous(TIME_ORDER, ["epoch_s"])
        .previous(["minute", "seq"], POSITION_COLUMNS)
        .rows
    )
    step = planar_distance(
        zero_if_null(delta_from_previous("longitude")),
        zero_if_null(delta_from_previous("latitude")),
    )
    return steps.withColumns({"gap_s": delta_from_previous("epoch_s"), "step": step})


def compute_steps_within_days(pings: DataFrame) -> DataFrame:
    """Add the ``seq`` and position of the driver's previous ping on the same UTC day. Duplicates are retained."""
    lag_columns = ("seq", *POSITION_COLUMNS)
    steps = (
        SplitPoints.sample(pings, DRIVER_KEY, TIME_ORDER)
        .pieces(pings)
        .previous(TIME_ORDER, ["epoch_s", *lag_columns])
        .rows
    )
    same_day = day_number(col("prev_epoch_s")) == day_number(col("epoch_s"))
    return steps.withColumns(
        {f"prev_{name}": when(same_day, col(f"prev_{name}")) for name in lag_columns}
    )
