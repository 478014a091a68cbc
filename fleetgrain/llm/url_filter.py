"""Classify URLs with explicit rules, falling back to a trained model when no rule matches.

The model is a logistic regression on hashed character n-grams of the host and path, so it generalises to unlisted
hosts. Classification is a single Spark expression per row, with no shuffles, joins or Python UDFs.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    greatest,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    split,
    sqrt,
    transform,
    translate,
    when,
    xxhash64,
)

from fleetgrain.llm.frames import empty_if_null

ALLOW, BLOCK = "allow", "block"
BUCKETS = 2**16
GRAM_SIZES = (3, 4, 5)
# Maximum number of distinct labelled URLs used for training, sampled by hash.
MAX_EXAMPLES = 200_000


class Rule(NamedTuple):
    """An allow or block rule for a ``host`` and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host from the first ``://`` up to ``/``, ``?`` or ``#``; empty without ``://``."""
    return translate(
        regexp_extract(url, "://([^/?#]*)", 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def extract_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty without ``://``."""
    return regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression weights (one per n-gram hash bucket) and intercept for the log-odds of blocking a URL."""

    weights: tuple[float, ...]
    intercept: float

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        num_buckets: int = BUCKETS,
        reg_param: float = 1e-4,
        max_examples: int = MAX_EXAMPLES,
    ) -> UrlModel:
        """Fit the model on a ``url`` column and a boolean ``blocked`` label.

        Rows with a null in either column are dropped, as are duplicates. If every URL is labelled blocked, the
        model blocks everything; if none is, or the input is empty, it blocks nothing.
        """
        url = col("url")
        label = col("blocked").cast("double").alias("label")
        distinct_df = labelled_df.select(url.cast("string"), label).dropna().distinct()
        sample_df = distinct_df.orderBy(xxhash64(url), url, "label").limit(max_examples)
        labels = {row.label for row in sample_df.select("label").distinct().collect()}
        if len(labels) < 2:
            return cls((0.0,), math.inf if labels == {1.0} else -math.inf)
        ngrams_df = sample_df.select(
            "label", _hash_ngrams(extract_host(url), extract_path(url)).alias("grams")
        )
        hashed_df = HashingTF(
            numFeatures=num_buckets, binary=True, inputCol="grams", outputCol="present"
        ).transform(ngrams_df)
        train_df = Normalizer(inputCol="present", outputCol="features").transform(
            hashed_df
        )
        model = LogisticRegression(
            regParam=reg_param, standardization=False, maxIter=60, tol=1e-5
        ).fit(train_df)
        return cls(
            tuple(model.coefficients.toArray().round(6).tolist()),
            round(model.intercept, 6),
        )

    def probability(self, host: Column, path: Column) -> Column:
        """Return the URL's block probability. The weights are embedded in the query plan as one constant array."""
        weights = split(
            lit(",".join(f"{weight:.8g}" for weight in self.weights)), ","
        ).cast("array<double>")
        # Match the hash and modulo that HashingTF uses to bucket a long.
        buckets = transform(
            _hash_ngrams(host, path),
            lambda ngram: pmod(F.hash(ngram), lit(len(self.weights))),
        )

        def compute_margin(bucket_weights: Column) -> Column:
            return aggregate(
                array_distinct(buckets),
                array(lit(0.0), lit(0.0)),
                lambda acc, bucket: array(acc[0] + bucket_weights[bucket], acc[1] + 1),
                lambda acc: acc[0] / sqrt(greatest(acc[1], lit(1.0))),
            )

        # Spark evaluates local relations before constant folding. A one-element array avoids reparsing the weights per n-gram.
        return 1 / (
            1 + exp(-transform(array(weights), compute_margin)[0] - self.intercept)
        )


def classify_urls(
    pages_df: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_probability`` for each ``url``.

    The longest matching rule applies, with ties broken by longer host, then block over allow. ``rule`` holds its
    host and path. If no rule matches, ``rule`` is null and the URL is blocked if its probability exceeds ``threshold``.

    Null or empty URLs, and those without ``://``, are scored with an empty host and path. Long URLs are not
    truncated. Rows are classified independently, including duplicates. Other columns pass through unless an
    output column has the same name. Empty input gives empty output.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict is {ALLOW} or {BLOCK}")
    url = empty_if_null("url")
    host = col("host")
    path = col("path")
    ranked_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )

    def get_best_match_value(values: Sequence[str]) -> Column:
        dotted_host = concat(lit("."), host)
        matches = [
            dotted_host.endswith(f".{rule.host.lower()}") & path.startswith(rule.path)
            for rule in ranked_rules
        ]
        return coalesce(*map(when, matches, values), lit(None).cast("string"))

    scored_df = pages_df.withColumns(
        {"host": extract_host(url), "path": extract_path(url)}
    )
    scored_df = scored_df.withColumn("block_probability", model.probability(host, path))
    model_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    verdict = coalesce(
        get_best_match_value([rule.verdict for rule in ranked_rules]), model_verdict
    )
    return scored_df.withColumns(
        {
            "rule": get_best_match_value(
                [rule.host + rule.path for rule in ranked_rules]
            ),
            "verdict": verdict,
        }
    )


def _hash_ngrams(host: Column, path: Column) -> Column:
    """Hash the character n-grams of the host and path, after adding start and end markers to each."""

    def hash_component(component: Column, name: str) -> Column:
        padded = concat(lit("^"), lower(component), lit("$"))
        ngrams = [
            regexp_extract_all(padded, lit(f"(?s)(?=(.{{{size}}}))."))
            for size in GRAM_SIZES
        ]
        return transform(concat(*ngrams), lambda ngram: xxhash64(lit(name), ngram))

    return concat(hash_component(host, "host"), hash_component(path, "path"))
