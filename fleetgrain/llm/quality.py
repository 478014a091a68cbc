"""Document quality filtering with two fixed rules plus outlier detection per language and source.

Thresholds such as symbol count or word length need no manual tuning per language or source. A robust estimate
is fitted to each group, and a document is rejected when its statistics are a multivariate outlier. Everything
runs as Spark expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    min_by,
    posexplode,
    size,
    sqrt,
    to_json,
    xxhash64,
)

from fleetgrain.llm.frames import (
    document_key,
    unique_column_name,
    store,
    materialize_with_cleanup,
    join_aggregates,
)
from fleetgrain.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    squared_mahalanobis_distance,
)
from fleetgrain.llm.text_statistics import STATISTICS, compute_text_statistics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Fraction of a normal distribution that lies within the outlier distance threshold.
CONFIDENCE = 0.9999
MIN_GROUP_TEXTS = 30

# Maps each feature, transformed to be roughly normal, to its standard deviation floor. Length is excluded because
# it does not indicate low quality. Even if most of a group has no repetition, the last two floors allow a document
# to repeat two fifths of its lines or words, since good documents repeat up to one line in three.
FEATURES = {
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_capitals / word_chars)": 0.06,
    "sqrt(n_non_letters / word_chars)": 0.06,
    "sqrt(n_dup_lines / n_lines)": 0.12,
    "sqrt(n_repeat_words / n_words)": 0.12,
}
# Features are quantized to multiples of 1 / _GRID so their sums are exact regardless of summation order.
_GRID = 1024


def evaluate_quality(
    docs: DataFrame,
    confidence: float = CONFIDENCE,
    min_group_texts: int = MIN_GROUP_TEXTS,
) -> DataFrame:
    """Compute quality metrics and a keep/drop flag for each row of ``doc_id``, ``text``, ``lang`` and ``source``.

    Returns ``doc_id``, the counts from :func:`compute_text_statistics`, ``base_failed`` (under 50 words, or over
    half of them in repeated windows), the Mahalanobis ``distance`` of the remaining texts, and ``kept``. Estimates
    are fitted on texts that pass the base rules, with feature vectors deduplicated so that copies cannot skew
    the fit. A language and source group with fewer than ``min_group_texts`` distinct vectors falls back to the
    language-level estimate, and a language with too few falls back to the corpus-level estimate.

    Null and empty texts have no words and fail. Long texts are not truncated. A null language or source is
    treated as a separate value. Duplicate rows and null ids are preserved, other columns are ignored, and empty
    input produces empty output.
    """
    return _compute_verdicts(docs, confidence, min_group_texts).drop("row_hash")


def drop_low_quality(docs: DataFrame, confidence: float = CONFIDENCE) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving the input schema."""
    id_col = unique_column_name(docs, "_doc_id")
    hash_col = unique_column_name(docs, "_row_hash")
    rejected = (
        _compute_verdicts(docs, confidence, MIN_GROUP_TEXTS)
        .filter("NOT kept")
        .select("doc_id", "row_hash")
        .distinct()
    )
    join_condition = col("doc_id").eqNullSafe(col(id_col)) & (
        _row_hash() == col(hash_col)
    )
    return docs.join(rejected.toDF(id_col, hash_col), join_condition, "left_anti")


def _row_hash() -> Column:
    return xxhash64(*document_key(), _scope_ids())


def _scope_ids() -> Column:
    """Return a row's hashed scope ids, narrowest first: language and source, language, then corpus."""
    group_cols = [col(name).cast("string") for name in ("lang", "source")]
    return array(
        *[xxhash64(to_json(array(lit(""), *group_cols[:depth]))) for depth in (2, 1, 0)]
    )


def _compute_verdicts(
    docs: DataFrame, confidence: float, min_group_texts: int
) -> DataFrame:
    def score_documents() -> DataFrame:
        texts = docs.select(
            "doc_id",
            _row_hash().alias("row_hash"),
            _scope_ids().alias("scopes"),
            "text",
        )
        base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
        features = ", ".join(
            f"rint({feature} * {_GRID}) / {_GRID}" for feature in FEATURES
        )
        doc_features = store(compute_text_statistics(texts)).selectExpr(
            "*",
            f"{base_failed} AS base_failed",
            f"IF({base_failed}, NULL, array({features})) AS point",
        )
        joined = doc_features.withColumn("group", col("scopes")[0]).join(
            _compute_group_estimates(doc_features, min_group_texts), "group", "left"
        )
        squared_distance = squared_mahalanobis_distance(len(FEATURES))
        is_kept = ~col("base_failed") & (
            squared_distance <= chi_square_quantile(confidence, len(FEATURES))
        )
        result_cols = [
            "base_failed",
            F.round(sqrt(squared_distance), 6).alias("distance"),
            is_kept.alias("kept"),
        ]
        return joined.select("row_hash", "doc_id", *STATISTICS, *result_cols)

    return materialize_with_cleanup(docs.sparkSession, score_documents)


def _compute_group_estimates(
    doc_features: DataFrame, min_group_texts: int
) -> DataFrame:
    """Fit an estimate for each ``group`` using its narrowest scope with enough samples."""
    exploded = doc_features.filter("NOT base_failed").select(
        "*", posexplode("scopes").alias("width", "scope")
    )
    points = store(exploded.select("scope", "point").distinct())
    is_widest = col("width") == size("scopes") - 1
    candidate_scopes = exploded.select(
        col("scopes")[0].alias("group"), "width", "scope", is_widest.alias("widest")
    ).distinct()
    scope_counts = join_aggregates(
        candidate_scopes, points.groupBy("scope").count(), "scope"
    )
    eligible_scopes = scope_counts.filter(f"widest OR count >= {min_group_texts}")
    selected_scopes = store(
        eligible_scopes.groupBy("group").agg(min_by("scope", "width").alias("scope"))
    )
    estimates = fit_robust_covariance(
        store(points.join(selected_scopes, "scope", "left_semi")),
        list(FEATURES.values()),
    )
    return store(
        selected_scopes.join(estimates, "scope").select("group", "centre", "precision")
    )
