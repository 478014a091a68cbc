"""Materialize intermediate results in the cluster's shared directory so that they survive executor loss."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetgrain.session import get_shared_dir
from fleetgrain.sources import files

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("short_lived", default=None)
_materialized: WeakSet[DataFrame] = WeakSet()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory that is deleted when the application or the enclosing :func:`short_lived_scratch` exits."""
    temp_dir = files.TempDirectory(spark, get_shared_dir(spark))
    if (cleanup_stack := _scratch_scope.get()) is not None:
        cleanup_stack.callback(temp_dir.remove)
    return temp_dir.path


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete this context's scratch directories on exit, so they don't accumulate in a long-running application."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scratch_scope.reset, _scratch_scope.set(cleanup_stack))
        yield


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to scratch space and truncate its lineage, so that several jobs can reuse the result.

    ``compression`` overrides the session's Parquet codec.
    """
    materialized_df = _write_and_reload(
        df, files.join(create_scratch_dir(df.sparkSession), "rows"), compression
    )
    _materialized.add(materialized_df)
    return materialized_df


def materialize_once(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless it was returned directly by :func:`materialize`."""
    return df if df in _materialized else materialize(df)


class LoopCheckpointer:
    """Checkpoints the state of an iterative computation, keeping only the latest checkpoint on disk."""

    def __init__(self) -> None:
        self._folder: files.TempDirectory | None = None

    def store(self, state: Sequence[DataFrame]) -> list[DataFrame]:
        """Write the new state before deleting the previous checkpoint, which it may depend on."""
        spark = state[0].sparkSession
        checkpoint_dir = files.TempDirectory(spark, get_shared_dir(spark))
        checkpointed_state = [
            _write_and_reload(df, files.join(checkpoint_dir.path, str(index)))
            for index, df in enumerate(state)
        ]
        if self._folder:
            self._folder.remove()
        self._folder = checkpoint_dir
        return checkpointed_state


def _write_and_reload(
    df: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as per-feature statistics, via Arrow so that no Python worker is needed."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
