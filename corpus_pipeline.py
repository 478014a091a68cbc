"""Corpus pipeline: quality filtering, near-duplicate and substring deduplication, decontamination and tokenization.

Each stage consumes the full output of the previous one. All but the last preserve the ``documents`` columns.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct

from fleetgrain.llm import bpe
from fleetgrain.llm.decontamination import drop_contaminated
from fleetgrain.llm.frames import column, read_table, materialize_steps
from fleetgrain.llm.quality import drop_low_quality
from fleetgrain.llm.simhash import drop_near_duplicates
from fleetgrain.llm.suffix_dedup import remove_repeated_bytes
from fleetgrain.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or are outliers for their language and source."""
    return drop_low_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (SimHash over three-word shingles, Hamming distance <= 2)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove spans that duplicate an earlier 100-byte substring, and drop documents that become empty as a result."""
    metadata = struct(*map(column, docs.drop("text").columns)).alias("others")
    deduped_df = remove_repeated_bytes(docs.select("doc_id", "text", metadata))
    filtered_df = deduped_df.filter(
        (size("removed_spans") == 0) | (col("text") != "")
    ).select("others.*", "text")
    return filtered_df.withColumn("n_chars", length("text").cast("bigint")).select(
        *map(column, docs.columns)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``data_dir``."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode documents as little-endian 32-bit ``packed_ids``, with SHA-256 digests of the ids and decoded text."""
    return bpe.round_trip(docs.select("doc_id", "lang", "source", "text")).selectExpr(
        "doc_id",
        "lang",
        "source",
        "length(packed_ids) div 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "packed_ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeats),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each stage's output as Parquet for the next."""
    steps = [
        lambda docs, stage=stage: stage(spark, docs, data_dir) for _, stage in STAGES
    ]
    return materialize_steps(read_table(spark, data_dir, "documents"), steps)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "data", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the result as Parquet")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
