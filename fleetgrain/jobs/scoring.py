"""Production jobs: train and score all test drivers in one run, or train once and score later deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, size

from fleetgrain.concurrency import run_concurrently
from fleetgrain.jobs.ingest import delivery_to_features, load_pings
from fleetgrain.jobs.run import job_run
from fleetgrain.models.boosting import BATCH_BOOSTING, Boosting
from fleetgrain.models.design import DesignMatrix
from fleetgrain.models.scorer import Scorer
from fleetgrain.models.training import report_splits, train
from fleetgrain.operators.features import FINAL
from fleetgrain.operators.scaling import MinMaxBounds
from fleetgrain.schema import DRIVER_KEY, TEST
from fleetgrain.sources import files
from fleetgrain.sources.csv_files import write_scores
from fleetgrain.sources.stored import StoredTable, store

SCORE_FILE = "test.csv"


def score_drivers(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_dir: str,
    config: Boosting = BATCH_BOOSTING,
) -> str:
    """Train a model from ping CSV files, write one CSV file with a score per test driver, and return its path.

    Scores are on the scale of the target, the Box-Cox transformed label scaled to [0, 1].
    """
    path = files.join(output_dir, SCORE_FILE)
    with job_run(spark, output_dir):
        design = DesignMatrix.of(load_pings(spark, train_path, test_path, output_dir))
        model = train(design, config).model
        report_splits(model)
        write_scores(model.predict(design.test_inputs()), path)
    return path


def train_model(
    pings: DataFrame, model_dir: str, config: Boosting = BATCH_BOOSTING
) -> Scorer:
    """Train the batch model and save it with its config, feature order, scaling bounds and Box-Cox lambda."""
    with job_run(pings.sparkSession, model_dir):
        design = DesignMatrix.of(pings)
        scorer = Scorer(
            train(design, config).model, design.scaling, config, design.targets.lam
        )
        scorer.save(pings.sparkSession, model_dir)
    return scorer


def score_delivery(lines: DataFrame, model_dir: str, output_dir: str) -> DataFrame:
    """Score the drivers in a CSV delivery with a saved model, and write features and scores to ``scores``."""
    scorer = Scorer.load(lines.sparkSession, model_dir, FINAL.inputs)
    missing_input_count = len(FINAL.inputs) - size(array_compact(array(*FINAL.inputs)))
    features = delivery_to_features(lines, output_dir).withColumn(
        "missing_inputs", missing_input_count
    )
    return store(scorer.score(features), output_dir, "scores")


def write_design_matrix(pings: DataFrame, output_dir: str) -> DataFrame:
    """Return the design matrix for all drivers, and write its ``labelled`` and ``test`` subsets as tables."""
    matrix = DesignMatrix.of(pings).matrix()
    tasks = [
        lambda: store(matrix.filter(col("y").isNotNull()), output_dir, "labelled"),
        lambda: store(
            matrix.filter(col("dataset") == TEST).drop("y", "target"),
            output_dir,
            "test",
        ),
    ]
    run_concurrently(pings.sparkSession, tasks)
    return matrix


def fit_bounds(pings: DataFrame, scaler_dir: str) -> None:
    """Fit min-max scaling bounds on the driver features and write them to the ``bounds`` table."""
    store(
        MinMaxBounds.fit(FINAL.build(pings), FINAL.inputs).to_frame(pings.sparkSession),
        scaler_dir,
        "bounds",
    )


def apply_bounds(pings: DataFrame, scaler_dir: str) -> DataFrame:
    """Scale driver features with the bounds saved by :func:`fit_bounds`, returning one row per driver and feature."""
    bounds = MinMaxBounds.from_frame(
        StoredTable(pings.sparkSession, files.join(scaler_dir, "bounds")).read()
    )
    return bounds.itemize(FINAL.build(pings), DRIVER_KEY)
