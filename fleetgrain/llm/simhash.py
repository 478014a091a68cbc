"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and Golay-code blocking keys.

Fingerprints are deduplicated first, so exact copies add no search cost. Those that share a fuzzy key become
candidate pairs, which are verified by Hamming distance and grouped into connected components.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    min_by,
    struct,
    to_json,
)
from xxhash import xxh64_intdigest

from fleetgrain.llm import golay
from fleetgrain.llm.arrays import unpack_bits, pack_bits
from fleetgrain.llm.components import connected_components, spanning_edges
from fleetgrain.llm.frames import (
    DOCUMENT_KEY,
    column,
    document_key,
    join_document_results,
    empty_if_null,
    store,
    materialize_with_cleanup,
    with_document_results,
    join_aggregates,
)
from fleetgrain.llm.tasks import map_batches, with_computed_columns

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# A key with more fingerprints than this is a hot key: its edges are built without collecting them into one bucket.
BUCKET_SIZE = 512
_SEED = 42
_CHUNK_SIZE = 2**15


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Add each text's ``fingerprint`` and the ``component_id`` of its near-duplicate group.

    Text is split on ASCII whitespace, and only A to Z are lowercased. The fingerprint is a signed long, with each
    bit set if it is set in over half of the word shingles' XXH64 hashes. A text shorter than ``shingle_words`` is
    one shingle. Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. ``bucket_size`` does not affect the result.

    Null, empty and blank texts have fingerprint 0 and are matched normally. Long texts are not truncated.
    Duplicate rows are preserved. ``component_id`` is null only if every id in the component is null. Other
    columns pass through unless an output column has the same name. Empty input produces empty output.
    """
    groups = _assign_duplicate_groups(docs, shingle_words, max_distance, bucket_size)
    return with_document_results(
        docs,
        groups.select(
            *DOCUMENT_KEY, "fingerprint", col("leader.doc_id").alias("component_id")
        ),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group found by :func:`find_near_duplicates`: the one with the smallest ``doc_id``.

    Null ids sort last, and ties are broken by row content. The input schema is preserved.
    """
    groups = _assign_duplicate_groups(docs, shingle_words, max_distance, BUCKET_SIZE)
    canonical_keys = groups.filter(
        struct(*DOCUMENT_KEY, "doc_id") == col("leader")
    ).select(*DOCUMENT_KEY)
    joined, result_col = join_document_results(docs, canonical_keys, "inner")
    row = struct(*map(column, docs.columns))
    tiebreaker = to_json(struct(*map(column, docs.drop("text").columns)))
    if groups.filter("copies > 1").isEmpty():
        return joined.drop(result_col)
    return (
        joined.groupBy(result_col)
        .agg(min_by(row, tiebreaker).alias("row"))
        .select("row.*")
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the unsigned SimHash of UTF-8 encoded text."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _CHUNK_SIZE):
        bit_counts += unpack_bits(hashes[start : start + _CHUNK_SIZE]).sum(
            axis=0, dtype=np.uint16
        )
    return int(pack_bits(2 * bit_counts > len(hashes))[0])


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Build edges between distinct fingerprints with the same connectivity as all pairs within ``max_distance``."""
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {golay.MAX_DISTANCE}")

    def compute_fuzzy_keys(batch: pa.RecordBatch) -> list:
        arrays = golay.fuzzy_keys(
            batch["fingerprint"].to_numpy().view(np.uint64), max_distance
        )
        return [values.view(np.int64) for values in arrays]

    keyed = map_batches(
        fingerprints.select("fingerprint").distinct(),
        compute_fuzzy_keys,
        "key bigint, fingerprint bigint",
    )
    candidates = store(
        join_aggregates(keyed, keyed.groupBy("key").count().filter("count > 1"), "key")
    )
    is_hot_key = col("count") > bucket_size
    buckets = (
        candidates.filter(~is_hot_key)
        .groupBy("key")
        .agg(collect_list("fingerprint").alias("members"))
    )
    edges = map_batches(
        buckets,
        partial(_verify_candidate_pairs, max_distance=max_distance),
        "first bigint, second bigint",
    )
    hot_key_fingerprints = (
        candidates.filter(is_hot_key).select("fingerprint").distinct()
    )
    # A retried task may choose different edges. Materialize them now so that no shuffle mixes two attempts.
    return store(edges).union(_build_midpoint_edges(hot_key_fingerprints, max_distance))


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return each document with its row count (``copies``), ``fingerprint`` and canonical document (``leader``)."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(batch: pa.RecordBatch) -> list:
        values = [
            fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        return [np.array(values, np.uint64).view(np.int64)]

    def build_groups() -> DataFrame:
        texts = docs.select(
            *document_key(),
            col("doc_id").cast("bigint"),
            empty_if_null("text").alias("text"),
        )
        inputs = {"text": col("text").cast("binary")}
        hashed = with_computed_columns(
            texts, inputs, compute_fingerprints, "fingerprint bigint", drop=["text"]
        )
        hashed = store(hashed.groupBy(*hashed.columns).agg(count("*").alias("copies")))
        components = connected_components(
            build_fingerprint_edges(hashed, max_distance, bucket_size)
        )
        assignments = hashed.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        assignments = store(
            assignments.withColumn("root", coalesce("root", "fingerprint"))
        )
        canonical_docs = assignments.groupBy("root").agg(
            F.min(struct(*DOCUMENT_KEY, "doc_id")).alias("leader")
        )
        return join_aggregates(assignments, canonical_docs, "root")

    return materialize_with_cleanup(docs.sparkSession, build_groups)


def _verify_candidate_pairs(batch: pa.RecordBatch, max_distance: int) -> list:
    """Compare all pairs in each bucket and return a spanning forest connecting those within ``max_distance``."""
    members = batch["members"].flatten().to_numpy()
    bucket_ids = batch["members"].value_parent_indices().to_numpy()
    bucket_ids = np.append(bucket_ids, -1)
    src = members[:0]
    dst = members[:0]
    indices = np.arange(len(members))
    offset = 1
    while len(indices := indices[bucket_ids[indices] == bucket_ids[indices + offset]]):
        left = members[indices]
        right = members[indices + offset]
        is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        src = np.append(src, left[is_match])
        dst = np.append(dst, right[is_match])
        offset = offset + 1
        if len(src) > 2 * len(members):
            src, dst = spanning_edges(src, dst)
    return list(spanning_edges(src, dst))


def _build_midpoint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build edges between hot-key fingerprints at a cost linear in the number of fingerprints.

    Two fingerprints are within ``max_distance`` if and only if they share a midpoint in Hamming space. All
    fingerprints around a midpoint match each other, so an edge from each to the smallest connects them all.
    """

    def explode_midpoints(radius: int) -> DataFrame:
        masks = lit(golay.hamming_masks(radius, 64).view(np.int64))
        exploded = fingerprints.withColumn("mask", explode(masks))
        return exploded.select(
            "fingerprint", col("fingerprint").bitwiseXOR(col("mask")).alias("midpoint")
        )

    min_fingerprints = (
        explode_midpoints(max_distance // 2)
        .groupBy("midpoint")
        .agg(F.min("fingerprint").alias("least"))
    )
    edges = explode_midpoints(max_distance - max_distance // 2).join(
        min_fingerprints, "midpoint"
    )
    return edges.filter("fingerprint != least").select("fingerprint", "least")
