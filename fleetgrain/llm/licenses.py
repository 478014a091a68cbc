"""Detect each file's license from its own notice, falling back to the nearest license file up the directory tree.

Notices are matched to templates by the cosine similarity of their TF-IDF vectors over unigrams and bigrams. The
vectors are stored as sparse rows, so the comparison is a join on terms, and a notice shared by many files is
scored only once. Everything runs as native Spark expressions.

Most text is pruned before scoring. Each template contributes enough of its terms as cues that a text containing
none of them cannot reach the similarity threshold. Neither can a text dominated by out-of-vocabulary terms.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    array_remove,
    coalesce,
    col,
    concat,
    count_distinct,
    exists,
    explode,
    flatten,
    greatest,
    isnotnull,
    length,
    lit,
    ln,
    lower,
    max_by,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from fleetgrain.llm.frames import empty_if_null, store, materialize_with_cleanup
from fleetgrain.llm.license_templates import ALL_RIGHTS_RESERVED, built_in_templates

MIN_SIMILARITY = 0.6

_LICENSE_FILE_PATTERN = r"(?i)^(?:(?:un)?licen[cs]e|copying|copyright)(?:[-._].*)?$"
# A line that is blank or contains only comment markers ends a paragraph.
_PARAGRAPH_BREAK_PATTERN = r"\n[ \t\r#*/;%!<>-]*+\n"
_SENTENCE_BREAK_PATTERN = r"(?<=[.!?])[ \t]++(?=\p{Lu})"
# Maximum number of paragraphs a notice can span.
_NOTICE_PARAGRAPHS = 4


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Detect the license of each file, given rows of ``doc_id``, ``repo``, ``path`` and ``text``.

    ``templates`` has ``license`` and ``text`` columns and defaults to the built-in templates. They are compared
    with sentences, lines and paragraph windows anywhere in a file, and with the full text of a license file
    (LICENSE, COPYING, etc.). The most similar template is chosen, with ties going to the license name that sorts
    last, but any license grant takes precedence over a bare "all rights reserved". A file without a notice
    inherits from the best-matching license file in the nearest enclosing directory that has one. Outside license
    files, a single word counts as a notice only if it is an entire template or contains "license".

    Returns ``doc_id``, ``repo``, ``path``, the file's ``own_license``, the effective ``license`` with its
    ``similarity``, and the path it was ``inherited_from``; each is null when absent.

    Null or empty text has no notice, and text is searched in full regardless of length. A null repository is
    treated as a separate repository, and a null path as being at the repository root. Duplicate rows and null IDs
    are preserved, other columns are ignored, and empty input yields an empty DataFrame.
    """
    spark = files.sparkSession

    def run_scan() -> DataFrame:
        template_vectors = _TemplateVectors(
            built_in_templates(spark) if templates is None else templates
        )
        path_parts = array_remove(
            array_remove(split(empty_if_null("path"), "/"), ""), "."
        )
        is_license_file = coalesce(
            try_element_at(path_parts, lit(-1)).rlike(_LICENSE_FILE_PATTERN), lit(False)
        )
        repo_root = to_json(array(col("repo").cast("string")))
        file_notices = store(
            files.select(
                "doc_id",
                "repo",
                "path",
                array_prepend(
                    F.slice(path_parts, 1, greatest(F.size(path_parts) - 1, lit(0))),
                    repo_root,
                ).alias("folder"),
                is_license_file.alias("is_license_file"),
                _extract_notices(
                    empty_if_null("text"),
                    is_license_file,
                    template_vectors,
                    min_similarity,
                ).alias("notices"),
            )
        ).withColumn("notices_hash", xxhash64("notices"))
        matches = store(
            _find_best_matches(file_notices, template_vectors, min_similarity)
        )
        return _resolve_inherited_licenses(
            store(file_notices.drop("notices").join(matches, "notices_hash", "left"))
        )

    return materialize_with_cleanup(spark, run_scan)


def compute_template_similarities(
    notices: DataFrame, templates: DataFrame
) -> DataFrame:
    """Compute the best cosine ``similarity`` per ``license`` for each distinct ``text``, keyed by ``text_hash``.

    A term's weight is ``1 + ln(tf)`` times ``1 + ln((1 + licenses) / (1 + licenses containing the term))``. Pairs
    with no terms in common produce no row.
    """
    return _TemplateVectors(templates).similarities(notices)


class _TemplateVectors:
    """L2-normalized TF-IDF vectors of the templates, and the document frequencies of their terms."""

    def __init__(self, templates: DataFrame) -> None:
        templates = (
            templates.dropna(subset=["license", "text"])
            .select("license", "text")
            .distinct()
        )
        template_licenses = templates.select(
            "license", xxhash64("text").alias("text_hash")
        )
        term_counts = store(
            _count_terms(templates).join(template_licenses, "text_hash")
        )
        self._licenses = term_counts.select("license").distinct().count()
        self._spread = store(
            term_counts.groupBy("term").agg(count_distinct("license").alias("licenses"))
        )
        vectors = self._unit_vectors(term_counts, "license", "text_hash")
        self._vectors = store(
            vectors.toDF("license", "template", "term", "template_weight")
        )

    def cues(self, min_similarity: float) -> list[str]:
        """Return cue terms, one of which a text needs to reach ``min_similarity``. Long, rare terms are preferred.

        For a text without a template's cues, cosine similarity is at most the norm of that template's other terms.
        """
        common_first = Window.partitionBy("license", "template").orderBy(
            length("term") * self._rarity(), "term"
        )
        prefix_norm = F.round(
            sqrt(F.sum(col("template_weight") ** 2).over(common_first)), 6
        )
        flagged_terms = self._vectors.join(self._spread, "term").select(
            "term", (prefix_norm >= min_similarity).alias("is_cue")
        )
        return sorted(
            row.term for row in flagged_terms.filter("is_cue").distinct().collect()
        )

    def lone_names(self) -> list[str]:
        """Return words that identify a license on their own: single-word templates and words like "Unlicense"."""
        standalone_terms = self._vectors.filter(
            "template_weight = 1 OR term RLIKE '^[^ ]*licens[^ ]*$'"
        )
        return sorted(
            row.term for row in standalone_terms.select("term").distinct().collect()
        )

    def within_reach(self, text: Column, min_similarity: float) -> Column:
        """Return false only if in-vocabulary terms make up too little of a text's norm to reach ``min_similarity``.

        The bound holds because their IDF is at most that of a term in one license, and ``(1 + ln(tf))**2 <= 4 / e * tf``.
        """
        vocabulary = sorted(row.term for row in self._spread.collect())
        max_sq_weight_per_occurrence = (
            4 / math.e * (1 + math.log((1 + self._licenses) / 2)) ** 2
        )
        min_oov_sq_weight = (1 + math.log(1 + self._licenses)) ** 2

        def compute_max_cosine(terms: Column, oov_terms: Column) -> Column:
            shared_sq_norm = max_sq_weight_per_occurrence * (
                F.size(terms) - F.size(oov_terms)
            )
            return sqrt(
                try_divide(
                    shared_sq_norm,
                    shared_sq_norm
                    + min_oov_sq_weight * F.size(array_distinct(oov_terms)),
                )
            )

        def compute_upper_bound(terms: Column) -> Column:
            return _evaluate_once(
                F.filter(terms, lambda term: ~term.isin(vocabulary)),
                lambda oov_terms: compute_max_cosine(terms, oov_terms),
            )

        return (
            F.round(_evaluate_once(_extract_terms(text), compute_upper_bound), 6)
            >= min_similarity
        )

    def similarities(self, notices: DataFrame) -> DataFrame:
        """See :func:`compute_template_similarities`."""
        products = self._unit_vectors(_count_terms(notices), "text_hash").join(
            self._vectors, "term"
        )
        cosine = F.round(F.sum(col("weight") * col("template_weight")), 6)
        by_template = products.groupBy("text_hash", "license", "template").agg(
            cosine.alias("similarity")
        )
        return by_template.groupBy("text_hash", "license").agg(
            F.max("similarity").alias("similarity")
        )

    def _rarity(self) -> Column:
        return 1 + ln((1 + self._licenses) / (1 + coalesce("licenses", lit(0))))

    def _unit_vectors(self, term_counts: DataFrame, *keys: str) -> DataFrame:
        weight = (1 + ln("count")) * self._rarity()
        weighted = store(
            term_counts.join(self._spread, "term", "left").withColumn("weight", weight)
        )
        norms = weighted.groupBy(*keys).agg(
            sqrt(F.sum(col("weight") ** 2)).alias("norm")
        )
        shared_terms = weighted.filter(isnotnull("licenses")).join(norms, list(keys))
        return shared_terms.select(
            *keys, "term", (col("weight") / col("norm")).alias("weight")
        )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``. A single-element array ensures the value is evaluated once, however often it is used."""
    return transform(array(value), func)[0]


def _extract_notices(
    text: Column,
    is_license_file: Column,
    templates: _TemplateVectors,
    min_similarity: float,
) -> Column:
    """Extract the distinct text spans that are candidate license notices."""
    cues = templates.cues(min_similarity)
    standalone_terms = templates.lone_names()

    def has_cue(span: Column) -> Column:
        return exists(_extract_terms(span), lambda term: term.isin(cues))

    def split_and_filter(span: Column, separator: str) -> Column:
        return F.filter(split(span, separator), has_cue)

    def extract_line_spans(line: Column) -> Column:
        return array_append(split_and_filter(line, _SENTENCE_BREAK_PATTERN), line)

    def build_paragraph_windows(paragraphs: Column) -> Column:
        def build_windows_at(_: Column, index: Column) -> Column:
            windows = [
                F.slice(paragraphs, index + 1, size + 1)
                for size in range(_NOTICE_PARAGRAPHS)
            ]
            return array(*[array_join(window, "\n") for window in windows])

        return flatten(transform(paragraphs, build_windows_at))

    def extract_candidate_spans(paragraphs: Column) -> Column:
        lines = flatten(
            transform(
                split_and_filter(array_join(paragraphs, "\n"), "\n"), extract_line_spans
            )
        )
        return concat(
            lines,
            build_paragraph_windows(paragraphs),
            when(is_license_file, array(text)).otherwise(array()),
        )

    def may_match(span: Column) -> Column:
        # In prose, a single word can match a template by chance, e.g. the German "Mit."
        is_informative = exists(
            _extract_terms(span),
            lambda term: term.contains(" ") | term.isin(standalone_terms),
        )
        return templates.within_reach(span, min_similarity) & (
            is_license_file | is_informative
        )

    return F.filter(
        array_distinct(
            _evaluate_once(
                split_and_filter(text, _PARAGRAPH_BREAK_PATTERN),
                extract_candidate_spans,
            )
        ),
        may_match,
    )


def _extract_terms(text: Column) -> Column:
    """Tokenize text into unigrams and bigrams, plus a null. Normalizes "2.0" to "2" and "licence" to "license"."""

    def append_bigrams(words: Column) -> Column:
        bigrams = zip_with(
            words, F.slice(words, 2, F.size(words)), lambda a, b: concat(a, lit(" "), b)
        )
        return concat(words, bigrams)

    normalized = regexp_replace(
        replace(lower(text), lit("licence"), lit("license")), r"\.(?<=\d\.)0\b", ""
    )
    return _evaluate_once(
        regexp_extract_all(normalized, lit(r"\p{L}+|\d+(?:\.\d+)?"), 0), append_bigrams
    )


def _count_terms(texts: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``term`` in each distinct ``text``."""
    # Deduplication partitions the texts by hash, so counting their terms needs no further shuffle.
    distinct_texts = texts.select(
        xxhash64("text").alias("text_hash"), "text"
    ).dropDuplicates(["text_hash"])
    terms = distinct_texts.select(
        "text_hash", explode(_extract_terms(col("text"))).alias("term")
    ).dropna()
    return terms.groupBy("text_hash", "term").count()


def _find_best_matches(
    file_notices: DataFrame, templates: _TemplateVectors, min_similarity: float
) -> DataFrame:
    """Return the best match, as ``own``, for each distinct list of notices. Better matches sort higher."""
    notices = file_notices.select("notices_hash", explode("notices").alias("text"))
    candidates = templates.similarities(notices).filter(
        col("similarity") >= min_similarity
    )
    notice_keys = notices.select(
        "notices_hash", xxhash64("text").alias("text_hash")
    ).distinct()
    match = struct(
        (col("license") != ALL_RIGHTS_RESERVED).alias("grants"), "similarity", "license"
    )
    return (
        notice_keys.join(store(candidates), "text_hash")
        .groupBy("notices_hash")
        .agg(F.max(match).alias("own"))
    )


def _resolve_inherited_licenses(file_matches: DataFrame) -> DataFrame:
    """Join each distinct directory with its ancestors that contain a license file, and inherit from the deepest."""
    licensed_dirs = file_matches.filter("is_license_file AND own IS NOT NULL").groupBy(
        col("folder").alias("ancestor")
    )
    licensed_dirs = store(
        licensed_dirs.agg(F.max(struct("own", "path")).alias("above"))
    )
    ancestors = transform("folder", lambda _, depth: F.slice("folder", 1, depth + 1))
    dir_ancestors = (
        file_matches.select("folder")
        .distinct()
        .withColumn("ancestor", explode(ancestors))
    )
    deepest = max_by("above", F.size("ancestor")).alias("above")
    nearest_licenses = (
        dir_ancestors.join(licensed_dirs, "ancestor").groupBy("folder").agg(deepest)
    )
    return file_matches.join(store(nearest_licenses), "folder", "left").selectExpr(
        "doc_id",
        "repo",
        "path",
        "own.license AS own_license",
        "coalesce(own, above.own).license AS license",
        "coalesce(own, above.own).similarity AS similarity",
        "IF(own IS NULL, above.path, NULL) AS inherited_from",
    )
