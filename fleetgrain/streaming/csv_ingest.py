"""Streaming ingestion of ping CSV files, each validated against its own header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrain.schema import PING_FIELDS, to_ddl
from fleetgrain.sources import csv_lines
from fleetgrain.sources.csv_files import with_line_sequence
from fleetgrain.sources.stored import StoredTable
from fleetgrain.streaming.base import StreamJob


class LineIngest(StreamJob):
    """Appends each accepted line to ``pings``, and each rejected one to ``quarantine``, exactly once."""

    schema = f"seq bigint, file_name string, dataset string, {to_ddl(PING_FIELDS)}"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.pings = self.table("pings", only=csv_lines.IS_ACCEPTED)
        self.quarantine = self.table("quarantine")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.add(
            csv_lines.rejected_lines(
                self.pings.add(csv_lines.parse_by_name(batch_df), batch_id)
            ),
            batch_id,
        )

    def main_table(self) -> StoredTable:
        return self.pings

    def presented(self, stored_df: DataFrame) -> DataFrame:
        return csv_lines.get_accepted_pings(stored_df)


class FileIngest(LineIngest):
    """A :class:`LineIngest` for raw CSV files that assigns line sequence numbers in arrival order."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        ingested_files = self.table("files")
        last_seq = (
            ingested_files.read(before=batch_id).agg(F.max("last_seq")).first()[0]
            if ingested_files.exists(before=batch_id)
            else None
        )
        lines = with_line_sequence(batch_df, first_seq=(last_seq or 0) + 1)
        ingested_files.add(
            lines.groupBy("file_name").agg(F.max("seq").alias("last_seq")), batch_id
        )
        super().process(lines, batch_id)
