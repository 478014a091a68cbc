"""Min-max scaling with separate fit and transform steps, so that bounds can be persisted and reused.

MLlib's scaler is unsuitable: it does not accept nulls and scales constant columns to 0.5.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from fleetgrain.sources.scratch import create_small_dataframe

# Sentinel for missing model inputs. It is below the scaled range, so a tree can isolate it with a split.
MISSING_FILL_VALUE = -1.0


def _minmax_scale_sql(value: str, low: str, high: str) -> str:
    return f"try_divide({value} - {low}, {high} - {low})"


@dataclass(frozen=True)
class MinMaxBounds:
    """The min and max of each column, in column order. Both are None for an all-null column."""

    bounds: dict[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> MinMaxBounds:
        """Compute the bounds of all columns in one pass."""
        bounds_row = df.selectExpr(
            *[f"array(double(min({name})), double(max({name})))" for name in columns]
        ).first()
        return cls({name: tuple(min_max) for name, min_max in zip(columns, bounds_row)})

    @classmethod
    def from_frame(cls, bounds_df: DataFrame) -> MinMaxBounds:
        """Load bounds from a DataFrame produced by :meth:`to_frame`."""
        return cls(
            {
                row.feature: (row.low, row.high)
                for row in sorted(bounds_df.collect(), key=lambda row: row.place)
            }
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Convert the bounds to a DataFrame for storage, with one row per column."""
        rows = [
            (position, name, *min_max)
            for position, (name, min_max) in enumerate(self.bounds.items(), 1)
        ]
        return create_small_dataframe(
            spark, rows, "place int, feature string, low double, high double"
        )

    def scaled(self, name: str) -> Column:
        """Scale a column to the unit range without clipping; null if the value is null or the bounds are equal."""
        return expr(_minmax_scale_sql(name, *self._literals(name)))

    def model_inputs(self, df: DataFrame) -> DataFrame:
        """Replace each fitted column with its scaled value, filling nulls with ``MISSING_FILL_VALUE``."""
        fill_value = lit(MISSING_FILL_VALUE)
        return df.withColumns(
            {name: coalesce(self.scaled(name), fill_value) for name in self.bounds}
        )

    def itemize(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Unpivot to one row per key and column, with the raw value, the bounds and the scaled value."""
        stack_args = ", ".join(
            f"'{name}', double({name}), {', '.join(self._literals(name))}"
            for name in self.bounds
        )
        stacked = df.selectExpr(
            *keys,
            f"stack({len(self.bounds)}, {stack_args}) AS (feature, raw_value, low, high)",
        )
        return stacked.withColumn(
            "scaled", expr(_minmax_scale_sql("raw_value", "low", "high"))
        )

    def _literals(self, name: str) -> list[str]:
        return [
            "double(NULL)" if bound is None else f"double('{bound}')"
            for bound in self.bounds[name]
        ]
