"""Window operations that stay exact and balanced under data skew.

A window processes each group in a single task, and adaptive query execution cannot split it. So a hot
group, such as a terminal number shared by thousands of vehicles, is split into consecutive chunks
("pieces"), each windowed independently. Chunk boundaries are handled in two ways:

* To find a row's predecessor, rows on a split point ("cut") are copied to the next chunk as context rows.
* For running totals, each chunk is aggregated to one row, which is carried forward to later chunks. All
  running totals share one materialized copy of the hot groups' rows.

Hot groups and their split points are found by sampling. The sample only affects load balancing, never
the result. If no group is hot, the query plan is that of a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fleetgrain.functions.numbers import zero_if_null
from fleetgrain.operators.cleaning import deduplicate_by_key
from fleetgrain.sources.scratch import materialize

PIECE = "_piece"
_HOT = "_hot"
_CONTEXT = "_context"

HOT_ROWS_SETTING = "spark.fleetgrain.hotGroupRows"
# Groups below the minimum are cheap to sort; groups above the maximum would strain a task's memory.
MIN_HOT_ROWS = 60_000
MAX_HOT_ROWS = 500_000
# Maximum split points per table; chunks grow to stay within it. Bounds every collect and broadcast here.
MAX_CUTS = 1_000_000
PIECES_PER_HOT_SIZE = 8
SAMPLES_PER_PIECE = 32


class SkewLimits(NamedTuple):
    """The hot group threshold and the target chunk size, in rows."""

    hot_rows: int
    piece_rows: int


def compute_skew_limits(
    spark: SparkSession, total_rows: int, crowded_rows: int = 0
) -> SkewLimits:
    """Compute the hot group threshold and the chunk size.

    A group is hot once it fills a shuffle partition by itself, which would double its task's work.
    Only ``crowded_rows``, the row count of all hot groups, enlarges chunks to stay within ``MAX_CUTS``.
    """
    partition_rows = total_rows // int(spark.conf.get("spark.sql.shuffle.partitions"))
    hot_threshold = int(
        spark.conf.get(HOT_ROWS_SETTING, None)
        or min(max(partition_rows, MIN_HOT_ROWS), MAX_HOT_ROWS)
    )
    return SkewLimits(
        hot_threshold,
        max(hot_threshold // PIECES_PER_HOT_SIZE, crowded_rows // MAX_CUTS + 1),
    )


def _broadcast_join_null_safe(
    df: DataFrame, small_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Broadcast join a table of at most ``MAX_CUTS`` entries, using null-safe key equality."""
    aliases = {key: f"_key{i}" for i, key in enumerate(keys)}
    conditions = [col(key).eqNullSafe(col(name)) for key, name in aliases.items()]
    return df.join(
        broadcast(small_df.withColumnsRenamed(aliases)), conditions, how
    ).drop(*aliases.values())


def _sort_key(columns: Sequence[str]) -> Column:
    """Combine ``columns`` into a single comparable sort key."""
    return struct(*columns) if len(columns) > 1 else col(columns[0])


@dataclass(frozen=True)
class SplitPoints:
    """The split points of a table's hot groups. Each is a value of ``columns`` that occurs in the data."""

    keys: tuple[str, ...]
    columns: tuple[str, ...]
    # One row per hot group, with its sorted ``_cuts`` and its estimated ``_rows``; None if no group is hot.
    lookup: DataFrame | None = None
    most_cuts: int = 0
    # Whether a single value of ``columns``, which cannot be split, has enough rows to fill several chunks.
    has_hot_value: bool = False
    # False if there are too many hot groups to list. Only the largest are then split; the rest rely on spilling.
    ordinary_are_small: bool = True
    # False if hot groups have so many rows that the chunk size exceeds the hot group threshold.
    pieces_are_small: bool = True

    @classmethod
    def sample(
        cls, df: DataFrame, keys: Sequence[str], columns: Sequence[str]
    ) -> SplitPoints:
        """Find split points by sampling ``keys`` and ``columns`` in one pass. ``columns`` must not contain nulls.

        The split points are then fixed, so a retried task assigns each row to the same chunk.
        """
        fraction = min(
            SAMPLES_PER_PIECE / compute_skew_limits(df.sparkSession, 0).piece_rows, 1.0
        )
        sample_df = df.select(*keys, *columns).sample(fraction, seed=0).persist()
        try:
            return cls(tuple(keys), tuple(columns))._found_in(sample_df, fraction)
        finally:
            sample_df.unpersist()

    def _found_in(self, sample_df: DataFrame, fraction: float) -> SplitPoints:
        spark = sample_df.sparkSession
        size = col("_rows")
        sizes_df = sample_df.groupBy(*self.keys).agg(
            (count("*") / fraction).cast("bigint").alias("_rows")
        )
        max_group_rows, total_rows = (
            value or 0 for value in sizes_df.agg(F.max(size), F.sum(size)).first()
        )
        hot_threshold = compute_skew_limits(spark, total_rows).hot_rows
        if max_group_rows < hot_threshold:
            return self
        hot_group_count, hot_row_count = (
            sizes_df.filter(size >= hot_threshold)
            .agg(count("*"), zero_if_null(F.sum(size)))
            .first()
        )
        chunk_size = compute_skew_limits(spark, total_rows, hot_row_count).piece_rows
        split_threshold = (
            hot_threshold
            if hot_group_count <= MAX_CUTS
            else max(hot_threshold, chunk_size)
        )
        base_result = replace(
            self,
            ordinary_are_small=split_threshold == hot_threshold,
            pieces_are_small=chunk_size <= hot_threshold,
        )

        # With many split points, take fewer samples for each, so no task sorts more than a few times MAX_CUTS rows.
        hot_groups_df = sizes_df.filter(size >= split_threshold)
        split_count = hot_row_count // chunk_size
        stride = min(
            SAMPLES_PER_PIECE,
            round(chunk_size * fraction),
            max(4 * MAX_CUTS // (split_count + 1), 4),
        )
        split_table = (
            _broadcast_join_null_safe(sample_df, hot_groups_df, self.keys, "left_semi")
            .sample(min(stride / (chunk_size * fraction), 1.0), seed=1)
            .withColumn(
                "_rank",
                row_number().over(
                    Window.partitionBy(*self.keys).orderBy(*self.columns)
                ),
            )
            .filter(col("_rank") % stride == 0)
            .groupBy(*self.keys, _sort_key(self.columns).alias("_cut"))
            .agg(count("*").alias("_strides"))
            .unionByName(hot_groups_df, allowMissingColumns=True)
            .groupBy(*self.keys)
            .agg(
                sort_array(collect_list("_cut")).alias("_cuts"),
                coalesce(F.max(size), lit(hot_threshold)).alias("_rows"),
                zero_if_null(F.max("_strides")).alias("_of_one_value"),
            )
            .toArrow()
        )
        if not split_table.num_rows:
            return base_result
        return replace(
            base_result,
            lookup=spark.createDataFrame(split_table.drop_columns("_of_one_value")),
            most_cuts=pc.max(pc.list_value_length(split_table["_cuts"])).as_py(),
            has_hot_value=pc.max(split_table["_of_one_value"]).as_py()
            > max(hot_threshold // chunk_size // 2, 1),
        )

    @property
    def any_hot(self) -> bool:
        """Whether any group is split."""
        return self.lookup is not None

    def ordinary(self, df: DataFrame) -> DataFrame:
        """Return the rows of groups that are not split."""
        return (
            _broadcast_join_null_safe(df, self.lookup, self.keys, "left_anti")
            if self.any_hot
            else df
        )

    def hot(self, df: DataFrame) -> DataFrame:
        """Return the rows of the hot groups."""
        return _broadcast_join_null_safe(df, self.lookup, self.keys, "left_semi")

    def with_salt(self, df: DataFrame, name: str, unique: str) -> DataFrame:
        """Add a salt that hashes hot groups into fixed-size buckets by a ``unique`` column; null for other groups."""
        bucket_count = ceil(
            col("_rows") / compute_skew_limits(df.sparkSession, 0).piece_rows
        )
        joined_df = _broadcast_join_null_safe(
            df, self.lookup.drop("_cuts"), self.keys, "left"
        )
        return joined_df.withColumn(name, pmod(xxhash64(unique), bucket_count)).drop(
            "_rows"
        )

    def with_piece_number(self, df: DataFrame) -> DataFrame:
        """Add each row's zero-based chunk index within its group."""
        if not self.any_hot:
            return df.withColumn(PIECE, lit(0))
        return self._search(df).withColumn(PIECE, explode(array(PIECE))).drop("_cuts")

    def pieces(self, df: DataFrame) -> ChunkedGroups:
        """Split ``df`` into chunks. It must hold the same rows that the split points were sampled from."""
        if not self.any_hot:
            return ChunkedGroups(df, self.keys, is_cut=False)
        chunk_index = col(PIECE)
        is_boundary = get("_cuts", chunk_index) == _sort_key(self.columns)
        chunked_df = (
            self._search(df)
            .withColumn(_HOT, col("_cuts").isNotNull())
            .withColumn(
                _CONTEXT,
                explode(when(is_boundary, lit([False, True])).otherwise(lit([False]))),
            )
            .withColumn(PIECE, chunk_index + col(_CONTEXT).cast("int"))
        )
        return ChunkedGroups(chunked_df.drop("_cuts"), self.keys, is_cut=True)

    def pieces_without_repeats(
        self, df: DataFrame, dedup_keys: Sequence[str], then_by: Sequence[str] = ()
    ) -> ChunkedGroups:
        """Like :meth:`pieces`, but deduplicate each group on ``dedup_keys``, keeping the lowest ``seq``.

        Rows with equal ``dedup_keys`` must have equal split columns, so that duplicates land in the same chunk
        and are dropped without an extra shuffle. If there are too many for one task, an aggregation removes
        them first and the result is split again, with ``then_by`` as additional tie-breakers.
        """
        if self.has_hot_value:
            deduped_df = materialize(deduplicate_by_key(df, (*self.keys, *dedup_keys)))
            return SplitPoints.sample(
                deduped_df, self.keys, (*self.columns, *then_by)
            ).pieces(deduped_df)
        return self.pieces(df).drop_repeats(dedup_keys)

    def _search(self, df: DataFrame) -> DataFrame:
        """Find each row's chunk index, the number of split points below it, by binary search in generated code.

        Each step references the previous one three times. Callers therefore pass the result through a generator;
        otherwise a join on it would make Catalyst inline the search, at a cost exponential in its depth.
        """
        chunk_index = col(PIECE)
        sort_key = _sort_key(self.columns)
        df = _broadcast_join_null_safe(
            df, self.lookup.drop("_rows"), self.keys, "left"
        ).withColumn(PIECE, lit(0))
        for bit in reversed(range(self.most_cuts.bit_length())):
            candidate = chunk_index + (1 << bit)
            df = df.withColumn(
                PIECE,
                when(get("_cuts", candidate - 1) < sort_key, candidate).otherwise(
                    chunk_index
                ),
            )
        return df


@dataclass(frozen=True)
class ChunkedGroups:
    """Chunked groups that support window operations in any sort order starting with the split columns."""

    placed: DataFrame
    keys: tuple[str, ...]
    is_cut: bool
    # The hot groups' rows of ``placed``, backed by a materialized copy; None until a running total needs it.
    hot_copy: DataFrame | None = None

    @property
    def rows(self) -> DataFrame:
        """The rows with any added columns, excluding context rows and internal columns."""
        return self.placed.filter(self._is_own).drop(_HOT, PIECE, _CONTEXT)

    def with_columns(self, columns: Mapping[str, Column]) -> ChunkedGroups:
        """Add or replace columns."""
        hot_df = self.hot_copy and self.hot_copy.withColumns(dict(columns))
        return replace(
            self, placed=self.placed.withColumns(dict(columns)), hot_copy=hot_df
        )

    def spread(self, tasks: int) -> ChunkedGroups:
        """Repartition by chunk into ``tasks`` partitions, which subsequent windows reuse."""
        return replace(self, placed=self.placed.repartition(tasks, *self._partition))

    def summaries(self, number: str, *aggregates: Column) -> DataFrame:
        """Aggregate split data per chunk without reshuffling. ``number`` holds the chunk index, null unless hot."""
        summary_df = (
            self.placed.filter(self._is_own).groupBy(*self._partition).agg(*aggregates)
        )
        return summary_df.withColumn(number, when(col(_HOT), col(PIECE))).drop(
            _HOT, PIECE
        )

    def drop_repeats(self, dedup_keys: Sequence[str]) -> ChunkedGroups:
        """Deduplicate each chunk on ``dedup_keys``, treating nulls as equal and keeping the lowest ``seq``."""
        flagged = self.mark_repeats(dedup_keys, "_is_repeat")
        return replace(
            flagged, placed=flagged.placed.filter(~col("_is_repeat")).drop("_is_repeat")
        )

    def mark_repeats(self, dedup_keys: Sequence[str], name: str) -> ChunkedGroups:
        """Add a column flagging the duplicates that :meth:`drop_repeats` would drop."""
        dedup_window = Window.partitionBy(*self._partition, *dedup_keys).orderBy("seq")
        # Repartition by chunk, not by this finer window, so that subsequent windows reuse the shuffle. Coarse
        # keys are omitted: Catalyst removes a constant key from windows, which would trigger another shuffle.
        shuffled_df = self.placed.repartition(
            *[key for key in self._partition if key not in self.keys[:-1]]
        )
        return replace(
            self,
            placed=shuffled_df.withColumn(
                name, lag("seq").over(dedup_window).isNotNull()
            ),
            hot_copy=None,
        )

    def possible_repeats(self, column: str) -> DataFrame:
        """Return a small superset of the rows whose ``column`` value is duplicated within their group.

        The last row of a hot group's chunk cannot be compared with the next row, so it is always included.
        """
        value = col(column)
        window = self._window([column, "seq"])
        next_value = lead(value).over(window)
        is_hot_chunk_end = (
            next_value.isNull() & col(_HOT) if self.is_cut else lit(False)
        )
        has_duplicate = (lag(value).over(window) == value) | (next_value == value)
        flagged = self.with_columns({"_possible": has_duplicate | is_hot_chunk_end})
        return flagged.rows.filter("_possible").drop("_possible")

    def previous(
        self, order_by: Sequence[str], columns: Sequence[str]
    ) -> ChunkedGroups:
        """Add ``prev_<column>``, the value from the group's previous row; null for the first row."""
        window = self._window(order_by)
        return self.with_columns(
            {f"prev_{name}": lag(name).over(window) for name in columns}
        )

    def numbered(self, order_by: Sequence[str], name: str) -> ChunkedGroups:
        """Add a one-based row number within each group."""
        return self.running_sum(order_by, {name: lit(1)}).with_columns(
            {name: col(name) + 1}
        )

    def running_sum(
        self, order_by: Sequence[str], values: Mapping[str, Column], ahead: bool = False
    ) -> ChunkedGroups:
        """Add each value's sum over the group's preceding rows (following if ``ahead``); 0 if none has a value."""
        summed = self._running(
            order_by,
            values,
            ahead,
            F.sum,
            F.sum,
            lambda local, carry: zero_if_null(local) + zero_if_null(carry),
        )
        return summed.with_columns({name: zero_if_null(name) for name in values})

    def running_max(
        self, order_by: Sequence[str], values: Mapping[str, Column], ahead: bool = False
    ) -> ChunkedGroups:
        """Add each value's max over the group's preceding rows (following if ``ahead``); null if none has a value."""
        return self._running(order_by, values, ahead, F.max, F.max, greatest)

    def nearest(
        self, order_by: str, values: Mapping[str, Column], ahead: bool = False
    ) -> ChunkedGroups:
        """Add each expression's nearest non-null value from the group's preceding rows (following if ``ahead``)."""

        def last_non_null(value: Column) -> Column:
            return last(value, ignorenulls=True)

        def last_non_null_in_chunk(value: Column) -> Column:
            return (min_by if ahead else max_by)(
                value, when(value.isNotNull(), col(order_by))
            )

        return self._running(
            [order_by], values, ahead, last_non_null, last_non_null_in_chunk, coalesce
        )

    def _running(
        self,
        order_by: Sequence[str],
        values: Mapping[str, Column],
        descending: bool,
        window_agg: Callable[[Column], Column],
        chunk_agg: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> ChunkedGroups:
        """Aggregate the preceding rows within each chunk, then combine with the carry-over from preceding chunks."""

        def aggregate_preceding(value: Column, window: WindowSpec) -> Column:
            return window_agg(value).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        masked_values = {
            name: when(self._is_own, value) for name, value in values.items()
        }
        row_window = self._window(order_by, descending)
        local_aggs = {
            name: aggregate_preceding(value, row_window)
            for name, value in masked_values.items()
        }
        if not self.is_cut:
            return self.with_columns(local_aggs)
        hot_df = self.hot_copy or materialize(self.placed.filter(_HOT))
        chunk_window = Window.partitionBy(*self.keys).orderBy(
            desc(PIECE) if descending else PIECE
        )
        carry_df = materialize(
            hot_df.groupBy(*self._partition)
            .agg(
                *[chunk_agg(value).alias(name) for name, value in masked_values.items()]
            )
            .select(
                *self._partition,
                *[
                    aggregate_preceding(col(name), chunk_window).alias(
                        f"_carried_{name}"
                    )
                    for name in masked_values
                ],
            )
        )

        def with_running_aggregates(df: DataFrame) -> DataFrame:
            joined_df = _broadcast_join_null_safe(
                df.withColumns(local_aggs), carry_df, self._partition, "left"
            )
            combined_df = joined_df.withColumns(
                {
                    name: combine(col(name), col(f"_carried_{name}"))
                    for name in masked_values
                }
            )
            return combined_df.drop(*[f"_carried_{name}" for name in masked_values])

        return replace(
            self,
            placed=with_running_aggregates(self.placed),
            hot_copy=with_running_aggregates(hot_df),
        )

    def _window(self, order_by: Sequence[str], descending: bool = False) -> WindowSpec:
        return Window.partitionBy(*self._partition).orderBy(
            *map(desc if descending else asc, order_by)
        )

    @property
    def _partition(self) -> tuple[str, ...]:
        # Keys are ordered coarse to fine. Reverse them, as Spark sorts fastest on a high-cardinality leading column.
        return (*self.keys[::-1], _HOT, PIECE) if self.is_cut else self.keys[::-1]

    @property
    def _is_own(self) -> Column:
        return ~col(_CONTEXT) if self.is_cut else lit(True)
