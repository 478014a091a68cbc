"""Estimate the probability of a non-zero loss, which regression on zero-inflated labels doesn't provide."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from fleetgrain.concurrency import run_concurrently
from fleetgrain.models.design import materialize_features
from fleetgrain.models.held import cache_as_vectors
from fleetgrain.models.trees import assemble_feature_vector
from fleetgrain.operators.labels import get_labelled_drivers
from fleetgrain.operators.splits import FIT, SEED, holdout
from fleetgrain.reporting import report
from fleetgrain.schema import DRIVER_KEY, TEST
from fleetgrain.sources.scratch import materialize

# A random forest trains all its trees in the same few passes, and its averaged leaf class proportions are usable probabilities.
RANDOM_FOREST_PARAMS = {
    "numTrees": 40,
    "maxDepth": 6,
    "minInstancesPerNode": 10,
    "featureSubsetStrategy": "onethird",
    "seed": SEED,
}
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "binary"}}


def predict_loss_probability(pings: DataFrame) -> DataFrame:
    """Predict the probability of a label above 0 for every labelled driver and test driver."""
    tasks = [
        lambda: materialize_features(pings),
        lambda: materialize(get_labelled_drivers(pings)),
    ]
    (features_df, scaling), labels_df = run_concurrently(pings.sparkSession, tasks)
    feature_cols = tuple(scaling.bounds)
    role = when(col("dataset") == TEST, TEST).otherwise(col("role"))
    drivers_df = (
        scaling.model_inputs(features_df)
        .join(holdout(labels_df), list(DRIVER_KEY), "left")
        .select(
            *DRIVER_KEY,
            role.alias("role"),
            (col("y") > 0).alias("is_positive"),
            *feature_cols
        )
        .filter(col("role").isNotNull())
    )
    label = (
        col("is_positive")
        .cast("double")
        .alias("label", metadata=_BINARY_LABEL_METADATA)
    )
    report("forest settings", **RANDOM_FOREST_PARAMS)
    with cache_as_vectors(
        drivers_df.filter(col("role") == FIT).select("*", label),
        feature_cols,
        labels_df.count(),
    ) as train_df:
        model = RandomForestClassifier(**RANDOM_FOREST_PARAMS).fit(train_df)
    predictions_df = model.transform(
        drivers_df.withColumn("features", assemble_feature_vector(feature_cols))
    )
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return predictions_df.select(*DRIVER_KEY, "role", "is_positive", probability)
