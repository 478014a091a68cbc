"""Run vectorised Python in Spark tasks, limiting Arrow batch size regardless of the session configuration."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from itertools import islice
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetgrain.llm.frames import column
from fleetgrain.session import get_shared_dir
from fleetgrain.sources import files

# Maximum input batch size, unless a single row is larger.
BATCH_BYTES = 2**20
_OUTPUT_ROWS = 256

# Takes a batch and returns one sequence of values per output column.
BatchFunction = Callable[[pa.RecordBatch], Sequence[Sequence]]

_supplied_contexts, _supplying = WeakSet(), Lock()


def map_batches(
    rows: DataFrame, func: BatchFunction, schema: str | StructType
) -> DataFrame:
    """Apply ``func`` to each size-limited Arrow batch and return the results as a DataFrame."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_large_batches(batches):
            yield _to_record_batch(func(batch), arrow_schema)

    _distribute_package(rows.sparkSession)
    return rows.mapInArrow(process_partition, spark_schema)


def map_stream(
    rows: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func`` in order and return the rows it yields."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        inputs = (
            row
            for batch in _split_large_batches(batches)
            for row in zip(*batch.to_pydict().values())
        )
        outputs = iter(func(inputs))
        while output_rows := list(islice(outputs, _OUTPUT_ROWS)):
            yield _to_record_batch(list(zip(*output_rows)), arrow_schema)

    _distribute_package(rows.sparkSession)
    return rows.mapInArrow(process_partition, schema)


def with_computed_columns(
    rows: DataFrame,
    inputs: Mapping[str, Column],
    func: BatchFunction,
    schema: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add the columns that ``func`` computes from ``inputs``, replacing existing columns of the same name."""
    added_schema = StructType.fromDDL(schema)
    passthrough_cols = rows.drop(*added_schema.names, *drop).columns
    aliased_cols = [
        column(name).alias(f"_{index}") for index, name in enumerate(passthrough_cols)
    ]
    input_df = rows.select(
        *aliased_cols, *[expr.alias(name) for name, expr in inputs.items()]
    )
    output_schema = StructType(
        [*input_df.schema.fields[: len(passthrough_cols)], *added_schema.fields]
    )
    result_df = map_batches(
        input_df,
        lambda batch: [*batch.columns[: len(passthrough_cols)], *func(batch)],
        output_schema,
    )
    return result_df.toDF(*passthrough_cols, *added_schema.names)


def _split_large_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > BATCH_BYTES:
            yield from _split_large_batches(
                [batch.slice(0, batch.num_rows // 2), batch.slice(batch.num_rows // 2)]
            )
        elif batch.num_rows:
            yield batch


def _to_record_batch(columns: Sequence[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _distribute_package(spark: SparkSession) -> None:
    """Ship this package via the shared directory, once per SparkContext, so executors don't need it installed."""
    package_dir = Path(__file__).parents[1]
    with _supplying:
        # A package imported from an archive has already been distributed with --py-files.
        if package_dir.is_dir() and spark.sparkContext not in _supplied_contexts:
            spark.sparkContext.addPyFile(_zip_package(spark, package_dir))
            _supplied_contexts.add(spark.sparkContext)


def _zip_package(spark: SparkSession, package_dir: Path) -> str:
    """Write the package's modules to a new ZIP file and return its URI."""
    with zipfile.ZipFile(archive := io.BytesIO(), "w") as writer:
        for source in sorted(package_dir.rglob("*.py")):
            writer.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    temp_dir = files.TempDirectory(spark, get_shared_dir(spark)).path
    zip_path = spark._jvm.org.apache.hadoop.fs.Path(
        files.join(temp_dir, f"{Path(temp_dir).name}.zip")
    )
    fs = zip_path.getFileSystem(spark._jsc.hadoopConfiguration())
    with closing(fs.create(zip_path)) as stream:
        stream.write(bytearray(archive.getvalue()))
    return fs.makeQualified(zip_path).toString()
