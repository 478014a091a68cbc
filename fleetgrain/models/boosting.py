"""Squared-loss gradient boosting (Friedman, 2001) over MLlib's distributed regression trees.

MLlib's ``GBTRegressor`` gives its first tree full weight regardless of the learning rate, and stops at
the first round that fails to improve. On noisy loss labels that leaves a model of one or two trees.
This implementation starts from the mean, applies shrinkage to every tree and uses early stopping with patience.
MLlib still trains each tree across the cluster, and the result is a standard ``GBTRegressionModel``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column
from pyspark.sql.functions import avg, col

from fleetgrain.concurrency import MAX_THREADS
from fleetgrain.models.held import (
    MAX_BINS,
    CachedTrainingData,
    cache_by_bucket,
    cached_in_place,
)
from fleetgrain.models.trees import BoostedTrees, Node, TreeSeries
from fleetgrain.operators.splits import SEED
from fleetgrain.sources.scratch import LoopCheckpointer

# Cache the residuals every N rounds so that later rounds don't re-evaluate earlier trees.
ROUNDS_PER_STORE = 16
# Residuals are normally cached in place. Every Nth time, they are checkpointed and reshuffled to truncate the lineage.
STORES_PER_WRITE = 8


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for one fit. If ``patience`` is None, early stopping is disabled and all trees are kept."""

    num_leaves: int = 31
    max_depth: int | None = None
    learning_rate: float = 0.1
    max_rounds: int = 100
    patience: int | None = None
    seed: int = SEED
    min_leaf_drivers: int = 20

    def __post_init__(self) -> None:
        if (
            self.num_leaves < 2
            or self.max_rounds < 1
            or not 0 < self.learning_rate <= 1
        ):
            raise ValueError(
                f"boosting needs two leaves, one round and a rate in (0, 1], not {self}"
            )

    def hurried(self) -> Boosting:
        """Return a copy with a high learning rate and low patience for quick runs. Early stopping still ends the fit."""
        return replace(self, learning_rate=0.4, patience=2)

    def last_round(self, validation_mse: Sequence[float]) -> int:
        """Return the round after which boosting stops if the validation error does not improve further."""
        if self.patience is None:
            return self.max_rounds
        return min(self.max_rounds, best_round(validation_mse) + self.patience)


# Per-job hyperparameters.
BATCH_BOOSTING = Boosting(
    num_leaves=31, max_depth=16, learning_rate=0.001, max_rounds=20000, patience=200
)
EXPLORE_BOOSTING = Boosting(
    num_leaves=3, learning_rate=0.1, max_rounds=2000, patience=200
)
V2_BOOSTING = Boosting(
    num_leaves=127,
    max_depth=8,
    learning_rate=0.05,
    max_rounds=20000,
    patience=500,
    seed=2018,
)
V3_BOOSTING = Boosting(
    num_leaves=63, max_depth=8, learning_rate=0.05, max_rounds=20000, patience=200
)
# For studies that compare many fits.
STUDY_BOOSTING = Boosting(
    num_leaves=15, learning_rate=0.05, max_rounds=20000, patience=50
)


def best_round(validation_mse: Sequence[float]) -> int:
    """Return the earliest round (1-based) with the lowest validation error."""
    return (
        min(range(len(validation_mse)), key=validation_mse.__getitem__, default=0) + 1
    )


@dataclass(frozen=True)
class BoostingRun:
    """The selected model, plus the tree and error metrics of every completed round."""

    model: BoostedTrees
    roots: list[Node]
    fit_mse: list[float]
    validation_mse: list[float]

    @property
    def validation_rmse(self) -> float:
        """The selected model's root mean squared error on the validation set."""
        return math.sqrt(self.validation_mse[self.model.size - 1])


class WarmStart(NamedTuple):
    """An existing ``model`` whose first ``rounds`` trees can be reused because the fit would reproduce them."""

    rounds: int
    model: BoostedTrees


def boost(
    data: CachedTrainingData,
    is_train: Column,
    is_validation: Column | None,
    settings: Boosting,
    warm_start: WarmStart | None = None,
) -> BoostingRun:
    """Fit boosted trees to the cached data's ``target``. With early stopping, keep trees up to the best validation round."""
    if is_validation is None and settings.patience is not None:
        raise ValueError("early stopping needs validation rows")
    # MLlib may add 0 to its sampled values. Reserve an extra bin so it doesn't merge bins based on row weights.
    max_bins = MAX_BINS + 1
    learner = DecisionTreeRegressor(
        minInstancesPerNode=settings.min_leaf_drivers,
        maxBins=max_bins,
        seed=settings.seed,
    )
    parallelism = max(MAX_THREADS // data.fits, 1)
    trees = TreeSeries(
        learner,
        settings.learning_rate,
        settings.num_leaves,
        settings.max_depth,
        parallelism,
    )
    target_mean = data.rows.filter(is_train).agg(avg("target")).first()[0]
    split_dfs = [
        data.rows.filter(condition).select(
            "lot",
            col(vector_col).alias("features"),
            (col("target") - target_mean).alias("label"),
        )
        for condition, vector_col in ((is_train, "binned"), (is_validation, "features"))
        if condition is not None
    ]
    roots, validation_mse, cached_rounds, checkpointer = [], [], 0, LoopCheckpointer()

    with ExitStack() as cache_stack:
        while len(trees) < (last_round := settings.last_round(validation_mse)):
            if len(trees) == cached_rounds + ROUNDS_PER_STORE:
                split_dfs, cached_rounds = [
                    trees.residuals(df, cached_rounds) for df in split_dfs
                ], len(trees)
                if cached_rounds % (ROUNDS_PER_STORE * STORES_PER_WRITE):
                    new_caches = [cached_in_place(df) for df in split_dfs]
                else:
                    new_caches = [
                        cache_by_bucket(df, data.tasks)
                        for df in checkpointer.store(split_dfs)
                    ]
                cache_stack.close()
                split_dfs = [cache_stack.enter_context(cache) for cache in new_caches]
            while len(trees) < min(last_round, cached_rounds + ROUNDS_PER_STORE):
                if warm_start and len(trees) < warm_start.rounds:
                    roots.append(trees.take_next(warm_start.model))
                else:
                    roots.append(
                        trees.grow(trees.residuals(split_dfs[0], cached_rounds))
                    )
            if is_validation is not None:
                validation_mse[cached_rounds:] = trees.errors(
                    split_dfs[1], cached_rounds
                )

    num_trees = len(trees) if settings.patience is None else best_round(validation_mse)
    fit_mse = list(
        accumulate(
            (_compute_residual_mse(root, settings.learning_rate) for root in roots), min
        )
    )
    return BoostingRun(
        BoostedTrees(data.inputs, target_mean, trees.ensemble(num_trees)),
        roots,
        fit_mse,
        validation_mse,
    )


def _compute_residual_mse(root: Node, learning_rate: float) -> float:
    """Compute the training MSE after applying a tree, using its node statistics to avoid scanning the data."""
    explained = (
        sum(leaf.drivers * leaf.value**2 for _, leaf in root.leaves()) / root.drivers
    )
    return (
        root.variance + root.value**2 - learning_rate * (2 - learning_rate) * explained
    )
