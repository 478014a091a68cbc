"""Build the design matrix: scaled features for every driver, and targets for labelled drivers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetgrain.concurrency import run_concurrently
from fleetgrain.operators.boxcox import BoxCoxTransform
from fleetgrain.operators.features import FINAL, FeatureSet
from fleetgrain.operators.labels import get_labelled_drivers, get_labels_after_dedup
from fleetgrain.operators.scaling import MinMaxBounds
from fleetgrain.schema import DRIVER_KEY, TEST
from fleetgrain.sources.scratch import materialize


@dataclass(frozen=True)
class Targets:
    """The labelled drivers with ``y`` and ``target``, and the Box-Cox lambda if one was used."""

    rows: DataFrame
    lam: float | None = None


def boxcox_targets(pings: DataFrame) -> Targets:
    """Build targets by clipping labels to a lower bound, applying Box-Cox and scaling to [0, 1]."""
    labels_df = materialize(get_labelled_drivers(pings))
    boxcox = BoxCoxTransform.fit(labels_df)
    return Targets(boxcox.transform(labels_df), boxcox.lam)


def build_minmax_targets(pings: DataFrame) -> Targets:
    """Build targets from the labels of deduplicated pings, applying only min-max scaling to [0, 1]."""
    labels_df = materialize(get_labels_after_dedup(pings))
    return Targets(
        labels_df.withColumn("target", MinMaxBounds.fit(labels_df, ["y"]).scaled("y"))
    )


def materialize_features(
    pings: DataFrame, feature_set: FeatureSet = FINAL
) -> tuple[DataFrame, MinMaxBounds]:
    """Materialize the unscaled features and return them with their min-max bounds across all drivers."""
    features_df = materialize(feature_set.build(pings))
    return features_df, MinMaxBounds.fit(features_df, feature_set.inputs)


@dataclass(frozen=True)
class DesignMatrix:
    """Unscaled features for every driver, with their scaling bounds and the targets."""

    features: DataFrame
    scaling: MinMaxBounds
    targets: Targets

    @classmethod
    def of(
        cls,
        pings: DataFrame,
        feature_set: FeatureSet = FINAL,
        build_targets: Callable[[DataFrame], Targets] = boxcox_targets,
    ) -> DesignMatrix:
        """Aggregate train and test pings by driver. Scaling bounds are fitted on both datasets."""
        tasks = [
            lambda: materialize_features(pings, feature_set),
            lambda: build_targets(pings),
        ]
        (features_df, scaling), targets = run_concurrently(pings.sparkSession, tasks)
        return cls(features_df, scaling, targets)

    @property
    def inputs(self) -> tuple[str, ...]:
        """The model's feature column names, in order."""
        return tuple(self.scaling.bounds)

    def matrix(self) -> DataFrame:
        """Return scaled features for every driver, with ``y`` and ``target`` (null for unlabelled drivers)."""
        targets_df = self.targets.rows.select(*DRIVER_KEY, "y", "target")
        return self.scaling.model_inputs(self.features).join(
            targets_df, list(DRIVER_KEY), "left"
        )

    def labelled(self, split: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return scaled features and targets for labelled drivers, with the columns added by ``split``."""
        targets_df = split(self.targets.rows.select(*DRIVER_KEY, "y", "target"))
        return self.scaling.model_inputs(self.features).join(
            targets_df, list(DRIVER_KEY)
        )

    def test_inputs(self) -> DataFrame:
        """Return scaled features for the drivers in the test set."""
        return self.scaling.model_inputs(self.features.filter(col("dataset") == TEST))
