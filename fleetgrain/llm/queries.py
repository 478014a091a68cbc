"""Queries that run the text operators with default parameters on the full tables in a data directory.

For operators with large output, the query returns sizes and digests that can be used to compare runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    get,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from fleetgrain.llm import bpe
from fleetgrain.llm.decontamination import flag_contaminated
from fleetgrain.llm.frames import read_table
from fleetgrain.llm.html_extraction import extract_main_text
from fleetgrain.llm.quality import evaluate_quality
from fleetgrain.llm.sentence_dedup import remove_repeated_sentences
from fleetgrain.llm.simhash import find_near_duplicates
from fleetgrain.llm.suffix_dedup import remove_repeated_bytes


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark item count, highest similarity and matches."""
    flagged = flag_contaminated(
        _texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    n_items = size("matches").cast("bigint")
    similarity = coalesce(get("matches", 0).similarity, lit(0.0))
    return flagged.select(
        "doc_id",
        "contaminated",
        n_items.alias("n_items"),
        similarity.alias("similarity"),
        "matches",
    )


def repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after passage deduplication, with counts of removed sentences and words."""
    return remove_repeated_sentences(_texts(spark, data_dir)).select(
        "doc_id",
        col("n_sentences").cast("bigint"),
        size("removed_sentences").cast("bigint").alias("n_removed_sentences"),
        col("n_removed_words").cast("bigint"),
        "text",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's removed byte and span counts and output digest."""
    n_removed = aggregate(
        "removed_spans",
        lit(0).cast("bigint"),
        lambda total, span: total + span.stop - span.start,
    )
    return remove_repeated_bytes(_texts(spark, data_dir)).select(
        "doc_id",
        (length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    extracted = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, base rule failure flag, keep/drop flag and Mahalanobis distance."""
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored = evaluate_quality(read_table(spark, data_dir, "documents"))
    return scored.select("doc_id", *stat_cols, "base_failed", "kept", "distance")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0")
    return find_near_duplicates(_texts(spark, data_dir)).select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded text."""
    return bpe.round_trip(_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "length(packed_ids) div 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
