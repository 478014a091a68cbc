"""Shared setup and teardown for batch job runs."""

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from fleetgrain.reporting import collected_reports
from fleetgrain.sources import files
from fleetgrain.sources.scratch import short_lived_scratch

REPORT_FILE = "report.json"


@contextmanager
def job_run(spark: SparkSession, output_dir: str) -> Iterator[None]:
    """Clean up the run's scratch space on exit, and write its reports to ``output_dir`` on success."""
    with short_lived_scratch(), collected_reports() as reports:
        yield
    files.write_whole(
        spark,
        files.join(output_dir, REPORT_FILE),
        json.dumps(reports, indent=2, ensure_ascii=False),
    )
