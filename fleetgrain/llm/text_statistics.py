"""Text statistics computed with native Spark expressions, without shuffles or Python UDFs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
)

from fleetgrain.llm.frames import empty_if_null

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_non_letters",
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 3


def compute_text_statistics(texts_df: DataFrame) -> DataFrame:
    """Replace ``text`` with the ``STATISTICS`` columns. Words are split on ASCII whitespace; null text has none.

    ``word_chars`` counts code points in words; ``n_symbols``, ``n_capitals`` and ``n_non_letters`` count them by
    character class. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by a word trigram that occurs more than once.
    """
    passthrough_cols = texts_df.drop("text").columns
    tokenized_df = texts_df.select(
        *passthrough_cols,
        regexp_extract_all(empty_if_null("text"), lit(_WORD_PATTERN), 0).alias(
            "_words"
        ),
        F.filter(
            split(empty_if_null("text"), "\n"), lambda line: line.rlike(_WORD_PATTERN)
        ).alias("_lines"),
    )
    tokenized_df = tokenized_df.withColumns(
        {"_chars": array_join("_words", ""), "_windows": _sorted_windows(col("_words"))}
    )
    tokenized_df = tokenized_df.withColumn(
        "_others", regexp_replace("_chars", r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "")
    )
    tokenized_df = tokenized_df.withColumn(
        "_non_letters", regexp_replace("_others", r"\p{L}+", "")
    )
    stat_exprs = (
        size("_words"),
        length("_chars"),
        regexp_count("_non_letters", lit(_SYMBOL_PATTERN)),
        size("_lines") - size(array_distinct("_lines")),
        _count_repeated_words(col("_windows")),
        size("_lines"),
        length("_others") - length("_non_letters"),
        length("_non_letters"),
    )
    return tokenized_df.select(
        *passthrough_cols,
        *[
            expr.cast("bigint").alias(name)
            for name, expr in zip(STATISTICS, stat_exprs)
        ],
    )


def _sorted_windows(words: Column) -> Column:
    """Return n-grams with their ``start`` index, sorted so duplicates are adjacent. Trailing n-grams are null-padded."""
    num_words = size(words)
    shifted = [
        F.slice(words, offset + 1, num_words).alias(f"word{offset}")
        for offset in range(_WINDOW_WORDS)
    ]
    return sort_array(
        arrays_zip(
            *shifted, sequence(lit(0), greatest(num_words - 1, lit(0))).alias("start")
        )
    )


def _count_repeated_words(ngrams: Column) -> Column:
    def equals_next(ngram: Column, index: Column) -> Column:
        next_ngram = get(ngrams, index + 1)
        return (
            (ngram.word2 == next_ngram.word2)
            & (ngram.word1 == next_ngram.word1)
            & (ngram.word0 == next_ngram.word0)
        )

    def get_duplicate_starts(ngram: Column, index: Column) -> Column:
        return when(
            equals_next(ngram, index), array(ngram.start, get(ngrams, index + 1).start)
        )

    starts = flatten(array_compact(transform(ngrams, get_duplicate_starts)))
    covered_indices = flatten(
        transform(starts, lambda start: sequence(start, start + (_WINDOW_WORDS - 1)))
    )
    return size(array_distinct(covered_indices))
