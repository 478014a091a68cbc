"""Test boosting against a brute-force reference, plus explanations and segmentation, on small synthetic datasets."""

import inspect
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import expr
from fleetgrain.models import boosting, explain, held, segments, trees
from fleetgrain.models.boosting import BATCH_BOOSTING, Boosting
from fleetgrain.models.training import train_by_role
from fleetgrain.models.trees import TreeSeries
from fleetgrain.sources.scratch import create_small_dataframe

FEATURE_COLUMNS = ("strong", "weak", "noise", "constant")
NUM_DRIVERS = 300
BOOSTING_PARAMS = Boosting(num_leaves=5, learning_rate=0.5, max_rounds=5)

RNG = np.random.default_rng(0)
X = np.column_stack(
    [RNG.integers(0, 6, (NUM_DRIVERS, 3)) / 5, np.full(NUM_DRIVERS, -1.0)]
)
TARGET = 3 + X[:, 0] ** 2 + 0.3 * X[:, 1] + RNG.normal(0, 0.1, NUM_DRIVERS)
FOLD = np.arange(NUM_DRIVERS) % 3
IS_FIT = FOLD > 0


def make_training_df(spark, x=X, target=TARGET):
    rows = [
        ("train", i, *x[i], target[i], "fit" if IS_FIT[i] else "validation", FOLD[i])
        for i in range(len(x))
    ]
    feature_ddl = ", ".join(f"{name} double" for name in FEATURE_COLUMNS)
    schema = f"dataset string, driver_id bigint, {feature_ddl}, target double, role string, fold int"
    return create_small_dataframe(spark, rows, schema)


def brute_force_boosting(is_fit, config):
    """Return per-round predictions for all drivers, and each split's feature and squared error reduction."""
    splits = []

    def squared_error(values):
        return values.var() * len(values)

    def find_best_split(residual, leaf_mask):
        fit_mask, candidates = leaf_mask & is_fit, []
        for feature in range(len(FEATURE_COLUMNS)):
            values = np.unique(X[is_fit, feature])
            for threshold in (values[1:] + values[:-1]) / 2:
                sides = [
                    residual[fit_mask & side]
                    for side in (X[:, feature] <= threshold, X[:, feature] > threshold)
                ]
                if min(map(len, sides)) >= config.min_leaf_drivers:
                    loss_delta = sum(map(squared_error, sides)) - squared_error(
                        residual[fit_mask]
                    )
                    candidates.append((loss_delta, feature, threshold))
        return min(candidates, default=(0.0,))

    def fit_predict_tree(residual):
        leaves = [(np.full(NUM_DRIVERS, True), 0)]
        while len(leaves) < config.num_leaves:
            splittable = [
                i for i, (_, depth) in enumerate(leaves) if depth != config.max_depth
            ]
            loss_delta, *split = min(
                [(*find_best_split(residual, leaves[i][0]), i) for i in splittable],
                default=(0.0,),
            )
            if loss_delta >= 0:
                break
            feature, threshold, i = split
            splits.append((FEATURE_COLUMNS[feature], -loss_delta))
            (leaf_mask, depth), left_mask = leaves.pop(i), X[:, feature] <= threshold
            leaves += [
                (leaf_mask & left_mask, depth + 1),
                (leaf_mask & ~left_mask, depth + 1),
            ]
        return sum(
            leaf_mask * residual[leaf_mask & is_fit].mean() for leaf_mask, _ in leaves
        )

    predictions = [np.full(NUM_DRIVERS, TARGET[is_fit].mean())]
    for _ in range(config.max_rounds):
        predictions.append(
            predictions[-1]
            + config.learning_rate * fit_predict_tree(TARGET - predictions[-1])
        )
    return np.array(predictions[1:]), splits


def column(df, name):
    return [row[name] for row in df.orderBy("driver_id").collect()]


@pytest.fixture(scope="module")
def training(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(boosting, "ROUNDS_PER_STORE", 2)
        return train_by_role(make_training_df(spark), FEATURE_COLUMNS, BOOSTING_PARAMS)


def test_predictions_and_errors_match_brute_force(training):
    expected_by_round, _ = brute_force_boosting(IS_FIT, BOOSTING_PARAMS)
    assert column(training.predictions(), "pred") == pytest.approx(
        expected_by_round[-1]
    )
    assert training.run.fit_mse == pytest.approx(
        ((expected_by_round - TARGET)[:, IS_FIT] ** 2).mean(axis=1)
    )
    assert training.run.validation_mse == pytest.approx(
        ((expected_by_round - TARGET)[:, ~IS_FIT] ** 2).mean(axis=1)
    )
    assert training.baseline_rmse**2 == pytest.approx(
        ((TARGET[~IS_FIT] - TARGET[IS_FIT].mean()) ** 2).mean()
    )


def test_importances_match_brute_force(training):
    _, splits = brute_force_boosting(IS_FIT, BOOSTING_PARAMS)
    importances = training.model.importances()
    for importance in importances:
        gains = [gain for feature, gain in splits if feature == importance.feature]
        assert importance.splits == len(gains)
        assert importance.gain_share == pytest.approx(
            sum(gains) / sum(gain for _, gain in splits)
        )
    assert importances[0].feature == "strong" and [
        importance.place for importance in importances
    ] == [1, 2, 3, 4]


def test_training_survives_cache_eviction_and_leaves_no_cached_rdds(spark, monkeypatch):
    original_grow = TreeSeries.grow
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs

    def evict_cache_then_grow(tree_series, examples):
        for rdd in get_cached_rdds().values():
            rdd.unpersist(True)
        return original_grow(tree_series, examples)

    config = replace(BOOSTING_PARAMS, max_rounds=2)
    with monkeypatch.context() as patch:
        patch.setattr(TreeSeries, "grow", evict_cache_then_grow)
        with_eviction = train_by_role(make_training_df(spark), FEATURE_COLUMNS, config)
    baseline = train_by_role(
        make_training_df(spark).repartition(5), FEATURE_COLUMNS, config
    )
    assert column(with_eviction.predictions(), "pred") == column(
        baseline.predictions(), "pred"
    )
    assert not get_cached_rdds()


def test_early_stopping_waits_for_patience_and_keeps_best_round(spark):
    overfit_config = Boosting(
        num_leaves=16, learning_rate=0.9, max_rounds=500, patience=2, min_leaf_drivers=2
    )
    result = train_by_role(make_training_df(spark), FEATURE_COLUMNS, overfit_config)
    errors = result.run.validation_mse
    assert result.model.size == np.argmin(errors) + 1 == len(errors) - 2
    residuals = (
        np.array(column(result.validation_predictions(), "pred")) - TARGET[~IS_FIT]
    )
    assert (residuals**2).mean() == pytest.approx(min(errors))


def test_last_round_respects_patience_and_max_rounds():
    config = Boosting(max_rounds=6, patience=2)
    loss_curves = [[], [3, 4, 3], [3, 4, 2], [5, 4, 3, 2, 1]]
    assert [config.last_round(curve) for curve in loss_curves] == [3, 3, 5, 6]


def generate_drivers(spark, num_drivers, target_expr):
    """Generate synthetic drivers with uniformly distributed features."""
    feature_exprs = [
        f"pmod(xxhash64(id, '{name}'), 100003) / 100003d AS {name}"
        for name in FEATURE_COLUMNS
    ]
    drivers = spark.range(num_drivers).selectExpr(
        "'train' AS dataset", "id AS driver_id", "int(id % 2) AS fold", *feature_exprs
    )
    return drivers.selectExpr(
        "*",
        f"{target_expr} AS target",
        "if(driver_id % 5 = 0, 'validation', 'fit') AS role",
    )


# A step function where each step exceeds all lower steps combined, so the best tree is a chain of splits.
SKEWED_TARGET_EXPR = "pow(3, floor(strong * 16)) / 1e7"


@pytest.mark.parametrize(
    ("leaves", "max_depth", "shape"),
    [(3, None, (3, 2)), (12, 16, (12, 11)), (31, 4, (5, 4))],
)
def test_leaves_and_depth_are_limited_separately(spark, leaves, max_depth, shape):
    drivers = generate_drivers(spark, 2000, SKEWED_TARGET_EXPR).withColumn(
        "strong", expr("floor(strong * 16) / 16")
    )
    (root,) = train_by_role(
        drivers, ["strong"], Boosting(leaves, max_depth, max_rounds=1)
    ).model.roots
    num_effective_splits = sum(gain > 1e-12 for _, gain in root.splits())
    assert (num_effective_splits + 1, root.depth) == shape and len(
        root.leaves()
    ) <= leaves


def test_deep_tree_grows_without_expanding_pruned_branches(spark, monkeypatch):
    drivers = generate_drivers(spark, 6000, f"{SKEWED_TARGET_EXPR} + noise / 1e7")
    drivers = drivers.withColumn("strong", expr("floor(strong * 16) / 16"))
    config = Boosting(14, 16, max_rounds=1, min_leaf_drivers=2)
    original_read = trees._TreeSerializer.read
    node_counts, depths = [], []

    def read_spy(serializer, tree):
        node_counts.append(tree.numNodes())
        depths.append(tree.depth())
        return original_read(serializer, tree)

    with monkeypatch.context() as patch:
        patch.setattr(trees._TreeSerializer, "read", read_spy)
        incremental_fit = train_by_role(drivers, FEATURE_COLUMNS, config)
    assert (
        incremental_fit.run.roots[0].depth > 8 >= max(depths)
        and max(node_counts) < 2**9
    )

    monkeypatch.setattr(trees, "_SPARE_LEVELS", 16)
    full_depth_fit = train_by_role(drivers, FEATURE_COLUMNS, config)
    shapes = [
        [(depth, leaf.drivers) for depth, leaf in fit.model.roots[0].leaves()]
        for fit in (incremental_fit, full_depth_fit)
    ]
    assert shapes[0] == shapes[1]
    assert column(incremental_fit.predictions(), "pred") == pytest.approx(
        column(full_depth_fit.predictions(), "pred"), rel=1e-12
    )


def test_trees_grown_branch_by_branch_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(trees, "_SPARE_LEVELS", -1)
    config = replace(BOOSTING_PARAMS, num_leaves=8, max_rounds=2)
    predictions = column(
        train_by_role(make_training_df(spark), FEATURE_COLUMNS, config).predictions(),
        "pred",
    )
    assert predictions == pytest.approx(brute_force_boosting(IS_FIT, config)[0][-1])


def test_training_on_large_dataset_ends_by_early_stopping(spark, reports):
    drivers = generate_drivers(spark, 50_000, "sin(6 * strong) + weak * weak + noise")
    run = train_by_role(
        drivers, ["strong", "weak"], replace(BATCH_BOOSTING.hurried(), max_depth=6)
    ).run
    assert run.model.size > 12 and len(run.roots) == run.model.size + 2
    assert reports()["validation"][0]["ended_by"] == "patience"
    assert all(len(root.leaves()) <= 31 for root in run.roots)


def test_training_is_independent_of_task_count(spark, monkeypatch):
    drivers = generate_drivers(spark, 30_000, "sin(6 * strong) + weak * noise")
    predictions = []
    for rows_per_task in (12_000, 4_000):
        monkeypatch.setattr(held, "MIN_TASK_ROWS", rows_per_task)
        model = train_by_role(
            drivers, FEATURE_COLUMNS, Boosting(num_leaves=6, max_rounds=2)
        ).model
        predictions.append(
            column(model.predict(drivers).select("driver_id", "pred"), "pred")
        )
    np.testing.assert_allclose(*predictions, rtol=0, atol=1e-12)


def test_too_few_drivers_predicts_mean_or_raises_when_unlabelled(spark):
    result = train_by_role(
        make_training_df(spark, X[:9]),
        FEATURE_COLUMNS,
        replace(BOOSTING_PARAMS, max_rounds=2),
    )
    assert column(result.predictions(), "pred") == pytest.approx(
        [TARGET[:9][IS_FIT[:9]].mean()] * 9
    )
    assert all(
        (importance.splits, importance.gain_share) == (0, 0)
        for importance in result.model.importances()
    )
    with pytest.raises(ValueError, match="labelled drivers"):
        train_by_role(
            make_training_df(spark, X[:9], [None] * 9), FEATURE_COLUMNS, BOOSTING_PARAMS
        )


def test_contributions_sum_to_prediction_minus_base_value(spark, training):
    result = explain.compute_feature_contributions(
        training.model, make_training_df(spark)
    ).toPandas()
    contributions = result.pivot(
        index="driver_id", columns="feature", values="contribution"
    )
    drivers = result.groupby("driver_id").first()
    assert list(contributions.sum(axis=1)) == pytest.approx(
        list(drivers.pred - drivers.base_value), abs=1e-9
    )
    assert drivers.base_value[0] == pytest.approx(drivers.pred[IS_FIT].mean())
    assert not contributions["constant"].any()
    assert np.corrcoef(contributions["strong"], X[:, 0] ** 2)[0, 1] > 0.95


def test_lift_ranks_by_descending_score_then_id(spark):
    rows = [("train", i, float(i < 5), 1.0 if i < 15 else 0.1) for i in range(20)]
    lift = explain.compute_decile_lift(
        create_small_dataframe(
            spark, rows, "dataset string, driver_id bigint, y double, pred double"
        )
    )
    deciles = lift.orderBy("decile").collect()
    assert [row.positives for row in deciles] == [2, 2, 1] + [0] * 7
    assert [row.captured_share for row in deciles] == [0.4, 0.8] + [1] * 8
    assert [row.mean_pred for row in deciles] == [1] * 7 + [0.55, 0.1, 0.1]


@pytest.mark.parametrize(
    "points",
    [
        X,
        np.repeat(np.unique(X, axis=0)[:8], [200, 1, 1, 1, 1, 1, 2, 2], axis=0),
        X[[0, 0, 1]],
    ],
    ids=["spread out", "just eight points", "two points"],
)
def test_segments_converge_and_are_numbered_by_size(spark, points):
    result = segments.segment_drivers(make_training_df(spark, points), FEATURE_COLUMNS)
    assignments = result.drivers.orderBy("driver_id").toPandas()
    centroids = (
        result.centres.orderBy("segment").toPandas()[list(FEATURE_COLUMNS)].to_numpy()
    )
    assert len(centroids) == min(8, len(np.unique(points, axis=0)))
    for segment, centroid in enumerate(centroids):
        assert centroid == pytest.approx(
            points[assignments.segment == segment].mean(axis=0)
        )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert list(assignments.distance) == pytest.approx(
        distances[assignments.index, assignments.segment], abs=1e-9
    )
    assert (distances.min(axis=1) < assignments.distance - 1e-9).mean() <= 0.01
    sort_keys = [
        (-len(group), group.driver_id.min())
        for _, group in assignments.groupby("segment")
    ]
    assert sort_keys == sorted(sort_keys)
    assert list(assignments.segment_drivers) == [
        -sort_keys[segment][0] for segment in assignments.segment
    ]
