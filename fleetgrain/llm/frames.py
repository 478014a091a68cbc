"""Shared helpers for the text operators: document keys, materialization, and joining results back to documents.

A document is identified by its ``doc_id`` and ``text``, with null text treated as empty. Rows that match on
both are the same document and get the same result. Documents are ordered by ``doc_id``, nulls last, and
then by a hash of the text, so the ordering never depends on a table's physical layout.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from fleetgrain.sources import files
from fleetgrain.sources.scratch import create_scratch_dir, short_lived_scratch
from fleetgrain.sources.tables import table_path

# The two non-null columns that identify and order documents inside the operators.
DOCUMENT_KEY = ("doc_rank", "text_hash")
DOCUMENT_KEY_SCHEMA = "doc_rank bigint, text_hash bigint"
MAX_BIGINT = 2**63 - 1

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full Parquet table from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def column(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def empty_if_null(name: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def document_key() -> list[Column]:
    """Build the ``DOCUMENT_KEY`` columns from ``doc_id`` and ``text``."""
    doc_id = col("doc_id").cast("bigint")
    values = (
        coalesce(doc_id, lit(MAX_BIGINT)),
        xxhash64(empty_if_null("text"), doc_id.isNull()),
    )
    return [value.alias(name) for value, name in zip(values, DOCUMENT_KEY)]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def join_document_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join results, one row per ``DOCUMENT_KEY``, as a struct column. Return the DataFrame and that column's name.

    The struct is null for a document without results. Spark picks the join strategy from the runtime size of the
    results, and splits partitions that are skewed by heavily duplicated rows.
    """
    name = unique_column_name(docs, "_found")
    join_keys = [unique_column_name(docs, f"_{key}") for key in DOCUMENT_KEY]
    keyed_docs = docs.withColumns(dict(zip(join_keys, document_key())))
    result_structs = results.select(*DOCUMENT_KEY, struct(*results.columns)).toDF(
        *join_keys, name
    )
    return keyed_docs.join(result_structs, join_keys, how).drop(*join_keys), name


def with_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Add the columns of ``results``, one row per ``DOCUMENT_KEY``, replacing columns with the same name."""
    joined, struct_col = join_document_results(docs, results)
    result_cols = results.drop(*DOCUMENT_KEY).columns
    return (
        joined.drop(*result_cols)
        .withColumns({name: col(struct_col)[name] for name in result_cols})
        .drop(struct_col)
    )


def join_aggregates(
    df: DataFrame, aggregates: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with its own aggregates on ``key``, tolerating key skew.

    The aggregates are materialized first. Joining them directly would pin the partitioning, and adaptive query
    execution could then not split the partition of a hot key.
    """
    return df.join(store(aggregates), key, how)


def store(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared scratch directory, where it survives executor loss, and read it back."""
    return _write_and_reload(df, create_scratch_dir(df.sparkSession))


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df``, then delete any intermediate data it wrote."""
    output_dir = create_scratch_dir(spark)
    with short_lived_scratch():
        return _write_and_reload(build_df(), output_dir)


def materialize_steps(
    df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply each step to the materialized output of the previous one. Only the latest output stays on disk."""
    spark, previous_dir = df.sparkSession, None
    for step in steps:
        output_dir = files.TempDirectory(spark, create_scratch_dir(spark))
        with short_lived_scratch():
            df = _write_and_reload(step(df), output_dir.path)
        if previous_dir:
            previous_dir.remove()
        previous_dir = output_dir
    return df


def _write_and_reload(df: DataFrame, output_dir: str) -> DataFrame:
    spark = df.sparkSession
    path = files.join(output_dir, "rows")
    # The shuffle files are not needed after the write. Spark would otherwise keep them until the next GC.
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
