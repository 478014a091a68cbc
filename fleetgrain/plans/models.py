"""Queries that train models on the ping tables and report scores, evaluation metrics and feature importance.

To finish within minutes, they use higher learning rates than the jobs do, and report the settings used.
Training is not truncated by a round limit: each fit runs until its validation error stops improving.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetgrain.jobs.scoring import SCORE_FILE, score_delivery, train_model
from fleetgrain.jobs.studies import segment
from fleetgrain.models import explain, selection, tuning
from fleetgrain.models.boosting import BATCH_BOOSTING, STUDY_BOOSTING
from fleetgrain.models.classifier import predict_loss_probability
from fleetgrain.models.design import DesignMatrix
from fleetgrain.models.training import TrainingResult, train
from fleetgrain.operators.features import V4
from fleetgrain.operators.splits import FOLDS, with_folds
from fleetgrain.schema import DRIVER_KEY
from fleetgrain.sources import files
from fleetgrain.sources.csv_files import read_scores, write_scores
from fleetgrain.sources.scratch import (
    materialize,
    create_small_dataframe,
    create_scratch_dir,
)
from fleetgrain.sources.tables import read_csv_lines, read_pings

FAST_BATCH_BOOSTING = BATCH_BOOSTING.hurried()
FAST_STUDY_BOOSTING = STUDY_BOOSTING.hurried()
# The tuning grid's round counts are divided by this factor and its learning rates multiplied by it.
GRID_SPEEDUP_FACTOR = 50.0


def _train_batch_model(
    spark: SparkSession, data_dir: str
) -> tuple[DesignMatrix, TrainingResult]:
    design = DesignMatrix.of(read_pings(spark, data_dir))
    return design, train(design, FAST_BATCH_BOOSTING)


def driver_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every test driver with the batch model."""
    design, training = _train_batch_model(spark, data_dir)
    return training.model.predict(design.test_inputs()).select("driver_id", "pred")


def score_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the test drivers' scores to a single ``Id,Pred`` CSV file and read them back."""
    path = files.join(create_scratch_dir(spark), SCORE_FILE)
    write_scores(driver_scores(spark, data_dir), path)
    return read_scores(spark, path)


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target, batch model prediction and residual for every training and validation driver."""
    _, training = _train_batch_model(spark, data_dir)
    return training.predictions().selectExpr(
        "driver_id", "role", "y", "target", "pred", "target - pred AS residual"
    )


def fitted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaf count, depth, root split and resulting training MSE of every tree fitted for the batch model."""
    design, training = _train_batch_model(spark, data_dir)
    rows = [
        (
            tree_no,
            len(root.leaves()),
            root.depth,
            design.inputs[root.feature] if root.children else None,
            fit_mse,
        )
        for tree_no, (root, fit_mse) in enumerate(
            zip(training.run.roots, training.run.fit_mse), 1
        )
    ]
    return create_small_dataframe(
        spark,
        rows,
        "tree int, leaves int, depth int, first_split string, fit_mse double",
    )


def early_stopping_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch model's training and validation MSE for each round until early stopping."""
    run = _train_batch_model(spark, data_dir)[1].run
    hyperparams = (
        FAST_BATCH_BOOSTING.learning_rate,
        FAST_BATCH_BOOSTING.max_rounds,
        FAST_BATCH_BOOSTING.patience,
    )
    return create_small_dataframe(
        spark,
        [
            (round_no, *errors, round_no == run.model.size, *hyperparams)
            for round_no, errors in enumerate(zip(run.fit_mse, run.validation_mse), 1)
        ],
        "round_no int, fit_mse double, validation_mse double, is_best boolean, "
        "learning_rate double, max_rounds int, patience int",
    )


def early_stopping_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch model's round count, best round and validation RMSE, plus the mean-prediction baseline RMSE."""
    _, training = _train_batch_model(spark, data_dir)
    row = (
        len(training.run.fit_mse),
        training.model.size,
        training.run.validation_rmse,
        training.baseline_rmse,
    )
    return create_small_dataframe(
        spark,
        [row],
        "rounds_run int, best_round int, validation_rmse double, baseline_rmse double",
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's split count and share of total gain in the batch model."""
    model = _train_batch_model(spark, data_dir)[1].model
    rows = [(*importance, model.size) for importance in model.importances()]
    return create_small_dataframe(
        spark,
        rows,
        "feature string, splits bigint, gain_share double, place int, trees int",
    )


def feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the batch model's features by descending split count."""
    return (
        feature_importance(spark, data_dir)
        .select("place", "feature", "splits")
        .orderBy("place")
    )


def score_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of validation drivers' total loss captured by each of the batch model's score deciles."""
    _, training = _train_batch_model(spark, data_dir)
    return explain.compute_decile_lift(training.validation_predictions())


def score_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each test driver's score into a base value and per-feature contributions."""
    design, training = _train_batch_model(spark, data_dir)
    return explain.compute_feature_contributions(
        training.model, design.test_inputs()
    ).drop("dataset")


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the CSV delivery's drivers with both a reloaded model and the in-memory original."""
    model_dir = create_scratch_dir(spark)
    original_model = train_model(
        read_pings(spark, data_dir), model_dir, FAST_BATCH_BOOSTING
    )
    scored = score_delivery(
        read_csv_lines(spark, data_dir), model_dir, create_scratch_dir(spark)
    )
    return original_model.score(scored, "pred_before_saving").select(
        *DRIVER_KEY, "missing_inputs", "pred", "pred_before_saving"
    )


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation on the tuning job's 16 hyperparameter combinations and flag the best."""
    design = DesignMatrix.of(read_pings(spark, data_dir), V4)
    result = tuning.search(
        design.labelled(with_folds), design.inputs, shortening=GRID_SPEEDUP_FACTOR
    )
    fold_sizes = {fold: stats.drivers for fold, stats in result.folds.items()}
    return create_small_dataframe(
        spark,
        [
            (
                *params,
                fold,
                fold_sizes.get(fold, 0),
                r2.get(fold),
                result.mean_r2(params),
                params == result.best,
                result.shortening,
            )
            for params, r2 in result.r2.items()
            for fold in range(FOLDS)
        ],
        "learning_rate double, max_depth int, n_rounds int, num_leaves int, fold int, fold_drivers bigint, "
        "r2 double, mean_r2 double, is_best boolean, shortening double",
    )


def refitted_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the best grid search model on all labelled drivers and return its feature importances."""
    design = DesignMatrix.of(read_pings(spark, data_dir), V4)
    folds_df = materialize(design.labelled(with_folds))
    model = tuning.refit(
        folds_df,
        design.inputs,
        tuning.search(folds_df, design.inputs, shortening=GRID_SPEEDUP_FACTOR),
    )
    return create_small_dataframe(
        spark,
        model.importances(),
        "feature string, splits bigint, gain_share double, place int",
    )


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-fold prediction for every labelled driver."""
    design = DesignMatrix.of(read_pings(spark, data_dir))
    scored = tuning.out_of_fold_scores(
        design.labelled(with_folds), design.inputs, FAST_STUDY_BOOSTING
    )
    return scored.select("driver_id", "fold", "target", "baseline", "pred")


def feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five feature sets by validation error, using the same drivers, target, split and settings."""
    return selection.compare_feature_sets(
        read_pings(spark, data_dir), settings=FAST_STUDY_BOOSTING
    )


def backward_feature_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run backward feature elimination, dropping the previous model's four least-used features at each step."""
    return selection.eliminate_features(
        DesignMatrix.of(read_pings(spark, data_dir)), settings=FAST_STUDY_BOOSTING
    )


def positive_label_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a positive loss for labelled and test drivers."""
    return predict_loss_probability(read_pings(spark, data_dir))


def driver_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all drivers into eight segments by driving behaviour, writing the centroids to a scratch directory."""
    return segment(read_pings(spark, data_dir), create_scratch_dir(spark))
