"""Tests for sentence splitting, and passage deduplication against a brute-force reference."""

import random
from itertools import accumulate, combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh3_64_digest

from fleetgrain.llm.sentence_dedup import (
    PassageConfig,
    remove_repeated_sentences,
    split_sentences,
)
from tests.llm.made_up import (
    assert_conflicting_columns_preserved,
    documents,
    in_any_order,
    generate_text,
    with_conflicting_columns,
    words,
)


def all_spans(sentences, passage):
    """Return the word ranges of all qualifying sentence runs, and of an excerpt from each window with no long run."""
    boundaries = [0, *accumulate(len(sentence.split()) for sentence in sentences)]
    tokens = " ".join(sentences).split()
    runs = [
        (start, stop)
        for (start_sentence, start), (stop_sentence, stop) in combinations(
            enumerate(boundaries), 2
        )
        if stop_sentence - start_sentence >= passage.sentences
        or stop - start >= passage.words_alone
    ]
    long_runs = [(start, stop) for start, stop in runs if stop - start >= passage.words]
    excerpts = set()
    for window_start in range(len(tokens) - passage.words_alone + 1):
        if not any(
            window_start < start and stop < window_start + passage.words_alone
            for start, stop in long_runs
        ):
            candidate_starts = range(
                window_start,
                window_start + passage.words_alone - passage.excerpt_words + 1,
            )
            start = min(
                candidate_starts,
                key=lambda pos: xxh3_64_digest(tokens[pos].encode())[::-1],
            )
            excerpts.add((start, start + passage.excerpt_words))
    return {"run": runs, "excerpt": sorted(excerpts)}


def brute_force_dedup(rows, passage):
    """Return each document's fully removed sentence indices, remaining words and removed word count."""
    seen, results = set(), {}
    for doc_id, sentences in rows:
        tokens, duplicate_positions, removed_sentences, kept_tokens = (
            " ".join(sentences).split(),
            set(),
            [],
            [],
        )
        for span_type, spans in all_spans(sentences, passage).items():
            for start, stop in spans:
                if (span_key := (span_type, *tokens[start:stop])) in seen:
                    duplicate_positions.update(range(start, stop))
                seen.add(span_key)
        for i, (start, stop) in enumerate(
            pairwise([0, *accumulate(len(sentence.split()) for sentence in sentences)])
        ):
            remaining = [
                tokens[pos]
                for pos in range(start, stop)
                if pos not in duplicate_positions
            ]
            if not remaining:
                removed_sentences.append(i)
            else:
                kept_tokens += (
                    remaining
                    if stop - start - len(remaining) >= passage.least_cut_words
                    else tokens[start:stop]
                )
        results[doc_id] = (
            removed_sentences,
            kept_tokens,
            len(tokens) - len(kept_tokens),
        )
    return results


def test_splits_sentences_on_terminal_punctuation_and_line_breaks():
    text = '  Pi is 3.14. "Really?!" Yes\n\nSee a.b/c...  好。再见。'
    assert split_sentences(text) == [
        "Pi is 3.14. ",
        '"Really?!" ',
        "Yes\n\n",
        "See a.b/c...  ",
        "好。",
        "再见。",
    ]


@given(st.text('ab .!?\n")。\t\xa0'))
def test_splitting_is_lossless_except_for_leading_whitespace(text):
    assert "".join(split_sentences(text)) == text.lstrip()
    assert all(sentence.split() for sentence in split_sentences(text))


@pytest.mark.parametrize("passage", [PassageConfig(), PassageConfig(2, 1, 9)])
def test_dedup_matches_brute_force(spark, passage):
    rng = random.Random(1)
    sentence_pool = [
        " ".join(words(size, size)) + "." for size in (1, 2, 4, 8, 15, 30, 55)
    ]
    rows = [
        (
            doc_id,
            rng.choices(sentence_pool, [6, 6, 4, 3, 2, 1, 0.3], k=rng.randrange(25)),
        )
        for doc_id in range(60)
    ]
    texts = [
        (
            doc_id,
            "".join(sentence + rng.choice([" ", "\n", "  "]) for sentence in sentences),
        )
        for doc_id, sentences in rows
    ]
    result_rows = remove_repeated_sentences(documents(spark, texts), passage).collect()
    actual = {
        row.doc_id: (row.removed_sentences, row.text.split(), row.n_removed_words)
        for row in result_rows
    }
    assert actual == brute_force_dedup(rows, passage)


def test_deduplicates_fifty_word_mid_sentence_quotes_regardless_of_sentence_length(
    spark,
):
    quotes = [
        generate_text(f"quote {size}", 50, sentence_words=size).rstrip(".")
        for size in range(2, 52)
    ]
    contexts = {
        doc_id: [" ".join(words((side, doc_id), 30)) for side in "<>"]
        for doc_id in range(100)
    }
    rows = [
        (doc_id, f"{prefix} {quotes[doc_id % 50]} {suffix}")
        for doc_id, (prefix, suffix) in contexts.items()
    ]
    actual = dict(
        remove_repeated_sentences(documents(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert [(doc_id, actual[doc_id]) for doc_id in range(50)] == rows[:50]
    for doc_id, text in rows[50:]:
        assert actual[doc_id].startswith(contexts[doc_id][0]) and actual[
            doc_id
        ].endswith(contexts[doc_id][1])
        assert len(text.split()) - len(actual[doc_id].split()) >= PassageConfig().words


def test_keeps_only_first_occurrence_of_shared_passage_and_short_notice(spark):
    passage = generate_text("hot", 60, sentence_words=60)
    notice = "Sign up. It is free. Thanks."
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 30)} {passage}\n{generate_text(-doc_id, 30)}\n{notice}",
        )
        for doc_id in range(1, 200)
    ]
    actual = dict(
        remove_repeated_sentences(documents(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    deduplicated_texts = {
        doc_id: text.replace(f" {passage}", "").removesuffix(f"\n{notice}")
        for doc_id, text in rows[1:]
    }
    assert actual == dict(rows[:1]) | deduplicated_texts


def test_short_sentences_within_quote_do_not_prevent_dedup(spark):
    quote = f"{' '.join(words('opening', 24))}. Yes. No. Maybe. {' '.join(words('closing', 24))}"
    rows = [
        (doc_id, " ".join([*words(doc_id, 30), quote, *words(-doc_id, 30)]))
        for doc_id in (1, 2)
    ]
    removed_counts = dict(
        remove_repeated_sentences(documents(spark, rows))
        .select("doc_id", "n_removed_words")
        .collect()
    )
    assert removed_counts[1] == 0 and removed_counts[2] >= PassageConfig().excerpt_words


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    text = generate_text(1, 60)
    long_text = generate_text(2, 100_000)
    rows = [
        (1, text),
        (1, text),
        (None, text),
        (2, None),
        (3, f"{long_text}\n{long_text}"),
        (4, ""),
        (5, " \n"),
    ]
    actual = remove_repeated_sentences(
        with_conflicting_columns(documents(spark, rows), "n_sentences")
    ).collect()
    assert_conflicting_columns_preserved(actual)
    expected = [
        (1, text, 6),
        (1, text, 6),
        (None, "", 6),
        (2, None, 0),
        (3, long_text, 20_000),
        (4, "", 0),
        (5, " \n", 0),
    ]
    assert in_any_order(
        (row.doc_id, row.text, row.n_sentences) for row in actual
    ) == in_any_order(expected)
    assert remove_repeated_sentences(documents(spark, [])).count() == 0
    assert (
        remove_repeated_sentences(documents(spark, [(1, None), (2, " ")]))
        .filter("n_removed_words = 0")
        .count()
        == 2
    )
