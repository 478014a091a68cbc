"""Drivers held ready for many passes of a tree learner: binned once, and laid out alike on every cluster."""

import json
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, xxhash64

from fleetgrain.models.trees import assemble_feature_vector
from fleetgrain.schema import DRIVER_KEY
from fleetgrain.sources.scratch import materialize_once, short_lived_scratch

MAX_BINS = 64
# Bins are placed at the quantiles of so many drivers, chosen by a hash of their ids.
BINNING_DRIVERS = 20_000
# Below this many rows a task's start-up costs more than its share of a tree.
MIN_TASK_ROWS = 10_000
MAX_TASK_ROWS = 1_000_000
# Every task sends histograms for every node, so beyond this many, tasks get fuller before they get more.
_USUAL_TASKS = 64
# In boosting a task does so anew for every tree, and reports to the driver at every level, however few rows it has.
# So beyond a few tasks there is another only for rows that outweigh its histograms.
_BOOSTING_TASKS = 4
_BOOSTING_TASK_ROWS = 250_000


class CachedTrainingData(NamedTuple):
    """Cached ``rows`` with the vectors ``features`` and ``binned``, in so many ``tasks`` by their ``lot``.

    So many ``fits`` share the cluster.
    """

    rows: DataFrame
    inputs: tuple[str, ...]
    tasks: int
    fits: int = 1


@contextmanager
def held_for_training(
    drivers: DataFrame, inputs: Sequence[str], count: int, fits: int = 1
) -> Iterator[CachedTrainingData]:
    """Hold about ``count`` drivers. Neither the number of cores nor how the pings were stored affects a fit.

    Several ``fits`` that run side by side fill the cluster together, so each gets fewer tasks.
    """
    tasks = _choose_num_partitions(
        count, _BOOSTING_TASKS, min(_BOOSTING_TASK_ROWS * fits, MAX_TASK_ROWS)
    )
    with short_lived_scratch():
        # Stored first, so that no round has to plan how the drivers came about.
        stored = materialize_once(drivers).withColumn("lot", xxhash64(*DRIVER_KEY))
        sample = stored.orderBy("lot").limit(BINNING_DRIVERS).select(*inputs).toArrow()
        centres = [
            _compute_bin_centres(values.to_numpy().astype(float))
            for values in sample.columns
        ]
        vectors = stored.withColumns(
            {
                "features": assemble_feature_vector(inputs),
                "binned": _nearest_bin_centres(inputs, centres),
            }
        )
        with cache_by_bucket(vectors.drop(*inputs), tasks) as rows:
            yield CachedTrainingData(rows, tuple(inputs), tasks, fits)


def cache_as_vectors(
    drivers: DataFrame, inputs: Sequence[str], count: int
) -> AbstractContextManager[DataFrame]:
    """The same layout without bins, for learners that take the vector ``features`` as it is."""
    vectors = drivers.withColumns(
        {"lot": xxhash64(*DRIVER_KEY), "features": assemble_feature_vector(inputs)}
    )
    return cache_by_bucket(vectors.drop(*inputs), _choose_num_partitions(count))


def cache_by_bucket(rows: DataFrame, tasks: int) -> AbstractContextManager[DataFrame]:
    """Cache rows in partitions, and in an order, that only their ``lot`` decides."""
    return cached_in_place(rows.repartition(tasks, "lot").sortWithinPartitions("lot"))


@contextmanager
def cached_in_place(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows in the partitions and the order that they have."""
    cached = rows.persist()
    try:
        yield cached
    finally:
        cached.unpersist()


def _choose_num_partitions(
    count: int, usual_tasks: int = _USUAL_TASKS, full_rows: int = MAX_TASK_ROWS
) -> int:
    return max(min(count // MIN_TASK_ROWS, usual_tasks), count // full_rows, 1)


def _compute_bin_centres(values: np.ndarray) -> list[float]:
    distinct = np.unique(values)
    if len(distinct) > MAX_BINS:
        distinct = np.unique(
            np.quantile(values, np.arange(MAX_BINS) / MAX_BINS, method="lower")
        )
    return distinct.tolist()


def _nearest_bin_centres(inputs: Sequence[str], centres: list[list[float]]) -> Column:
    """Each input's nearest centre, by binary search.

    MLlib splits halfway between neighbouring values, which is where one bin ends and the next begins. So a tree
    that was grown on the centres divides the real values in the same way.
    """
    steps = ", ".join(
        str(1 << bit) for bit in reversed(range((MAX_BINS - 1).bit_length()))
    )
    further = "(at, step) -> if(value > (get(own, at + step - 1) + get(own, at + step)) / 2, at + step, at)"
    values = f"CAST(array({', '.join(inputs)}) AS array<double>)"
    listing = ", ".join(
        f"CAST(split('{json.dumps(own)[1:-1]}', ', ') AS array<double>)"
        for own in centres
    )
    search = f"(value, own) -> own[aggregate(array({steps}), 0, {further})]"
    return array_to_vector(expr(f"zip_with({values}, array({listing}), {search})"))
