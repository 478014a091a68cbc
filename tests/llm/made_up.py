"""Synthetic text and DataFrames for the text operator tests."""

import random
from itertools import product

from fleetgrain.sources.scratch import create_small_dataframe

SYLLABLES = ("ka", "lo", "mi", "ter", "sé", "un", "bra", "do", "vü", "es", "pha", "ri")
VOCABULARY = [
    "".join(parts) for size in (1, 2, 3) for parts in product(SYLLABLES, repeat=size)
]

# Column names the operators use internally, plus one that looks like a nested struct field.
CONFLICTING_COLUMNS = (
    "doc_rank",
    "text_hash",
    "_found",
    "_doc_rank",
    "_doc_id",
    "_row_hash",
    "_0",
    "start",
    "source_",
    "a.b",
)


def words(seed, count):
    return random.Random(str(seed)).choices(VOCABULARY, k=count)


def generate_text(seed, count, sentence_words=10):
    """Generate ``count`` synthetic words, grouped into sentences with three sentences per line."""
    tokens = words(seed, count)
    sentences = [
        " ".join(tokens[start : start + sentence_words]).capitalize() + "."
        for start in range(0, count, sentence_words)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def documents(spark, rows):
    """Build a DataFrame from ``(doc_id, text)`` rows, shuffled and spread over several partitions."""
    shuffled = random.Random(0).sample(list(rows), len(rows))
    return create_small_dataframe(
        spark, shuffled, "doc_id bigint, text string"
    ).repartition(3)


def with_conflicting_columns(df, *extra_columns):
    return df.selectExpr(
        "*", *[f"'mine' AS `{name}`" for name in (*CONFLICTING_COLUMNS, *extra_columns)]
    )


def assert_conflicting_columns_preserved(rows):
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def in_any_order(rows):
    return sorted((tuple(row) for row in rows), key=repr)
