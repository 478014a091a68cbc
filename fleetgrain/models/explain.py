"""Model explainability: per-feature contributions and decile lift."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    try_divide,
)

from fleetgrain.functions.numbers import zero_if_null
from fleetgrain.models.trees import BoostedTrees, assemble_feature_vector
from fleetgrain.operators.joins import join_lookup
from fleetgrain.operators.splits import with_deciles
from fleetgrain.schema import DRIVER_KEY
from fleetgrain.sources.scratch import materialize, create_small_dataframe


def compute_feature_contributions(model: BoostedTrees, drivers: DataFrame) -> DataFrame:
    """Return one row per driver and feature, with its signed contribution to ``pred - base_value``.

    Each split on a driver's decision path changes the expected value, and that change is attributed to
    the split feature (Saabas, 2014). Contributions are precomputed once per leaf and joined to each
    driver's leaf assignments.
    """
    weighted_trees = list(zip(model.roots, model.ensemble.treeWeights))
    base_value = model.intercept + sum(
        weight * root.value for root, weight in weighted_trees
    )
    leaf_rows = [
        (
            tree,
            leaf,
            [
                weight * sum(delta for feature, delta in path if feature == i)
                for i in range(len(model.inputs))
            ],
        )
        for tree, (root, weight) in enumerate(weighted_trees)
        for leaf, path in enumerate(root.paths())
    ]
    leaf_lookup = create_small_dataframe(
        drivers.sparkSession, leaf_rows, "tree int, leaf int, moves array<double>"
    )

    leaf_model = model.ensemble.copy().setLeafCol("leaves").setPredictionCol("")
    driver_leaves = leaf_model.transform(
        drivers.withColumn("features", assemble_feature_vector(model.inputs))
    ).select(
        *DRIVER_KEY,
        posexplode(vector_to_array(col("leaves")).cast("array<int>")).alias(
            "tree", "leaf"
        )
    )
    sums = [zero_if_null(F.sum(col("moves")[i])) for i in range(len(model.inputs))]
    totals = (
        join_lookup(driver_leaves, leaf_lookup, ["tree", "leaf"])
        .groupBy(*DRIVER_KEY)
        .agg(array(*sums).alias("totals"))
    )

    contributions = arrays_zip(
        lit(list(model.inputs)).alias("feature"),
        array(*model.inputs).alias("input_value"),
        col("totals").alias("contribution"),
    )
    scored = model.predict(drivers).join(totals, list(DRIVER_KEY))
    return scored.select(
        *DRIVER_KEY, inline(contributions), lit(base_value).alias("base_value"), "pred"
    )


def compute_decile_lift(scored: DataFrame) -> DataFrame:
    """Group one dataset's drivers into deciles by descending ``pred``, with the cumulative share of loss ``y``."""
    scored = materialize(
        scored.select(*DRIVER_KEY, "y", "pred", (-col("pred")).alias("falling"))
    )
    deciles = (
        with_deciles(scored, ["falling", "driver_id"])
        .groupBy("dataset", "decile")
        .agg(
            count("*").alias("drivers"),
            count_if(col("y") > 0).alias("positives"),
            # Clamp to the score range so that floating-point error cannot make the mean increase across tied deciles.
            least(greatest(avg("pred"), F.min("pred")), F.max("pred")).alias(
                "mean_pred"
            ),
            avg("y").alias("mean_y"),
            F.sum("y").alias("loss"),
        )
    )
    cumulative_window = Window.partitionBy("dataset").orderBy("decile")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    captured_share = try_divide(
        F.sum("loss").over(cumulative_window), F.sum("loss").over(total_window)
    )
    return deciles.withColumn("captured_share", captured_share).drop("dataset", "loss")
