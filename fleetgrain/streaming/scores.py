"""Incremental rescoring of test drivers with a frozen model as their pings arrive on the feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from fleetgrain.jobs.feature_store import FeatureStore
from fleetgrain.models.scorer import Scorer
from fleetgrain.operators.features import FINAL
from fleetgrain.schema import TEST
from fleetgrain.sources.buckets import BUCKET_PARTITION_COLUMNS, get_distinct_buckets
from fleetgrain.sources.stored import StoredTable
from fleetgrain.streaming.base import FeedJob

_DRIVER_METRIC_COLUMNS = ("bucket", "driver_id", "feed_messages", "dis", "dri_time")


def build_history_store(history: DataFrame, folder: str) -> FeatureStore:
    """Return the test-driver feature store used by :class:`DriverScores`. It can be built before a model exists."""
    return FeatureStore(folder, history.filter(col("dataset") == TEST))


class DriverScores(FeedJob):
    """Maintains each test driver's current score alongside the baseline score from historical data."""

    schema = "driver_id bigint, feed_messages bigint, dis double, dri_time double, first_pred double, pred double"

    def __init__(self, history: DataFrame, model_folder: str, folder: str) -> None:
        super().__init__(history.sparkSession, folder)
        self.scorer = Scorer.load(self.spark, model_folder, FINAL.inputs)
        self.store = build_history_store(history, self.folder)
        self.scores = self.table(
            "scores", keys=("driver_id",), partition_by=BUCKET_PARTITION_COLUMNS
        )

    def start(self, stream: DataFrame, **trigger: object) -> StreamingQuery:
        """Compute baseline scores from the history if they are missing, then start or resume the job."""
        if not self.scores.exists():
            self.store.build()
            baseline_scores = self.scorer.score(self.store.features.read())
            self.scores.replace(
                baseline_scores.select(
                    *_DRIVER_METRIC_COLUMNS, col("pred").alias("first_pred"), "pred"
                )
            )
        return super().start(stream, **trigger)

    def update(self, pings: DataFrame, batch_id: int) -> None:
        # Commit 0 of these tables is reserved for the historical load.
        commit_id = batch_id + 1
        updated_scores = self.scorer.score(
            self.store.refresh(pings.filter(col("dataset") == TEST), commit_id)
        )
        baseline_scores = self.scores.read(
            before=commit_id, within=get_distinct_buckets(updated_scores)
        ).select("driver_id", "first_pred")
        self.scores.add(
            updated_scores.join(baseline_scores, "driver_id", "left").select(
                *_DRIVER_METRIC_COLUMNS, "first_pred", "pred"
            ),
            commit_id,
        )

    def main_table(self) -> StoredTable:
        return self.scores
