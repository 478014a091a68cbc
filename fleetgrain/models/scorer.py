"""Scoring and persistence for a trained model and its preprocessing parameters."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, fields

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from fleetgrain.models.boosting import Boosting
from fleetgrain.models.trees import BoostedTrees
from fleetgrain.operators.scaling import MinMaxBounds
from fleetgrain.sources import files

MANIFEST = "model.json"


class UnusableModelError(ValueError):
    """Raised when a saved model is incomplete or was trained on different features."""


@dataclass(frozen=True)
class Scorer:
    """A tree ensemble with its feature scaling bounds and training metadata."""

    model: BoostedTrees
    scaling: MinMaxBounds
    settings: Boosting
    boxcox_exponent: float | None

    def score(self, features: DataFrame, output_col: str = "pred") -> DataFrame:
        """Add a prediction column to unscaled features, leaving the existing columns unchanged."""
        scaled = self.scaling.model_inputs(
            features.withColumn("_unscaled", struct(*features.columns))
        )
        return self.model.predict(scaled, output_col).select("_unscaled.*", output_col)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model. The manifest is written last, so an interrupted save leaves the previous model, if any."""
        trees_dir = f"trees-{uuid.uuid4().hex[:12]}"
        self.model.ensemble.save(files.join(model_dir, trees_dir))
        manifest = {
            "inputs": self.model.inputs,
            "bounds": self.scaling.bounds,
            "settings": asdict(self.settings),
            "boxcox_exponent": self.boxcox_exponent,
            "intercept": self.model.intercept,
            "trees": trees_dir,
            "nodes": self.model.ensemble.totalNumNodes,
        }
        files.write_whole(
            spark, files.join(model_dir, MANIFEST), json.dumps(manifest, indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str, inputs: Sequence[str]) -> Scorer:
        """Load a saved model, validating that it is complete and that its features match ``inputs`` in order."""
        try:
            manifest = json.loads(
                files.read_text(spark, files.join(model_dir, MANIFEST))
            )
            ensemble = GBTRegressionModel.load(files.join(model_dir, manifest["trees"]))
            model = BoostedTrees(
                tuple(manifest["inputs"]), manifest["intercept"], ensemble
            )
            scaling = MinMaxBounds(
                {name: tuple(manifest["bounds"][name]) for name in model.inputs}
            )
            settings = Boosting(
                **{
                    field.name: manifest["settings"][field.name]
                    for field in fields(Boosting)
                }
            )
            scorer = cls(model, scaling, settings, manifest["boxcox_exponent"])
            is_complete = ensemble.totalNumNodes == manifest["nodes"]
        except (
            KeyError,
            TypeError,
            ValueError,
            Py4JJavaError,
            PySparkException,
        ) as error:
            raise UnusableModelError(
                f"the model in {model_dir} is incomplete"
            ) from error
        if not is_complete:
            raise UnusableModelError(f"the model in {model_dir} is incomplete")
        if model.inputs != tuple(inputs) or ensemble.numFeatures != len(inputs):
            raise UnusableModelError(
                f"the model in {model_dir} takes other inputs: {', '.join(model.inputs)}"
            )
        return scorer
