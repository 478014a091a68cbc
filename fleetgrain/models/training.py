"""Model training on a holdout split, with reporting of hyperparameters and validation metrics."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, var_pop, when

from fleetgrain.models.boosting import Boosting, BoostingRun, boost
from fleetgrain.models.design import DesignMatrix
from fleetgrain.models.held import CachedTrainingData, held_for_training
from fleetgrain.models.trees import BoostedTrees
from fleetgrain.operators.splits import FIT, VALIDATION, holdout
from fleetgrain.reporting import report
from fleetgrain.sources.scratch import materialize_once


class TargetStats(NamedTuple):
    """Driver count, target mean and target population variance for one role or fold."""

    drivers: int
    mean: float
    variance: float


def compute_target_stats(
    labelled: DataFrame, group_col: str
) -> dict[object, TargetStats]:
    """Compute target statistics per role or fold. Raise ``ValueError`` if fewer than two groups have targets."""
    variance = when(F.min("target") == F.max("target"), 0.0).otherwise(
        var_pop("target")
    )
    rows = (
        labelled.groupBy(group_col)
        .agg(count("target"), avg("target"), variance)
        .collect()
    )
    stats_by_group = {
        key: TargetStats(*stats) for key, *stats in sorted(rows) if stats[0]
    }
    if len(stats_by_group) < 2:
        raise ValueError(
            "training needs at least two labelled drivers with different labels"
        )
    return stats_by_group


def baseline_rmse(role_stats: dict[object, TargetStats]) -> float:
    """Return the validation RMSE of always predicting the training set's mean target."""
    return math.sqrt(
        role_stats[VALIDATION].variance
        + (role_stats[VALIDATION].mean - role_stats[FIT].mean) ** 2
    )


def boost_by_role(training_data: CachedTrainingData, settings: Boosting) -> BoostingRun:
    """Run boosting, using the ``role`` column to select the training and validation sets."""
    return boost(training_data, col("role") == FIT, col("role") == VALIDATION, settings)


def report_settings(settings: Boosting, **extra_fields: object) -> None:
    """Report the boosting hyperparameters."""
    report("boosting settings", **asdict(settings), **extra_fields)


def report_splits(model: BoostedTrees) -> None:
    """Report the split count per feature in descending order."""
    report(
        "splits per feature",
        **{importance.feature: importance.splits for importance in model.importances()}
    )


@dataclass(frozen=True)
class TrainingResult:
    """A completed boosting run, the labelled drivers with their roles, and the RMSE of predicting the mean."""

    run: BoostingRun
    labelled: DataFrame
    baseline_rmse: float

    @property
    def model(self) -> BoostedTrees:
        """The model at the best boosting round."""
        return self.run.model

    def predictions(self) -> DataFrame:
        """Return all labelled drivers with a ``pred`` column."""
        return self.model.predict(self.labelled)

    def validation_predictions(self) -> DataFrame:
        """Return the validation drivers with a ``pred`` column."""
        return self.model.predict(self.labelled.filter(col("role") == VALIDATION))


def train_by_role(
    labelled: DataFrame, inputs: Sequence[str], settings: Boosting
) -> TrainingResult:
    """Train on drivers with feature, ``target`` and ``role`` columns, and report split sizes, settings and metrics."""
    labelled = materialize_once(labelled)
    role_stats = compute_target_stats(labelled, "role")
    report(
        "holdout",
        fit_drivers=role_stats[FIT].drivers,
        validation_drivers=role_stats[VALIDATION].drivers,
    )
    report_settings(settings)
    with held_for_training(labelled, inputs, role_stats[FIT].drivers) as training_data:
        run = boost_by_role(training_data, settings)
    result = TrainingResult(run, labelled, baseline_rmse(role_stats))
    report(
        "validation",
        best_round=run.model.size,
        ended_by="max_rounds" if len(run.roots) == settings.max_rounds else "patience",
        rmse=run.validation_rmse,
        baseline_rmse=result.baseline_rmse,
        mse_per_round=run.validation_mse,
    )
    return result


def report_design(design: DesignMatrix) -> None:
    """Report the feature table's dimensions and the Box-Cox exponent applied to the targets."""
    report(
        "design",
        drivers=design.features.count(),
        inputs=len(design.inputs),
        boxcox_exponent=design.targets.lam,
    )


def train(design: DesignMatrix, settings: Boosting) -> TrainingResult:
    """Train on the design matrix's labelled drivers, holding out 20% to select the best round."""
    report_design(design)
    return train_by_role(design.labelled(holdout), design.inputs, settings)
