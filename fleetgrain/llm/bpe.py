"""Byte-level byte-pair encoding (BPE) and decoding using the vocabulary of a ``tokenizers`` JSON file.

The encoder does not replay merges. A token sequence is the encoding of its text if and only if every adjacent
pair is compatible, meaning that the pair is the encoding of its own text. Each prefix of a word therefore has
exactly one possible last token. An Aho-Corasick automaton finds the tokens that are suffixes of the prefix, and
the encoder picks the one compatible with the last token of the preceding text. Backtracking through these tokens
from the end of the word gives its encoding in time linear in the word length.
"""

import json
import math
import os
import re
import sys
import unicodedata
from collections.abc import Callable, Sequence
from functools import cache, lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from fleetgrain.llm.frames import empty_if_null
from fleetgrain.llm.tasks import with_computed_columns

DEFAULT_FILE = "byte_bpe_50k.json"
MAX_FILE_BYTES = 64 * 2**20
# Per-worker encoding cache limits: the number of entries and the maximum length of a cached word.
_REMEMBERED, _REMEMBERED_CHARS = 2**18, 48
_TOKEN_ID_DTYPE = np.dtype("<u4")

# Unicode's White_Space property.
_WHITESPACE_CHARS = r"\t-\r \x85\xa0  -     　"
# Letters and numbers added in Unicode 16.0. The tokenizers library recognizes them, but Python 3.13 doesn't.
_NEW_IN_UNICODE_16 = {
    "L": "1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B 1138E "
    "11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C 18CFF 1E5D0-1E5ED 1E5F0",
    "N": "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA",
}
_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")


def encode(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenize ``text`` into ``token_ids``. Special tokens are recognized in the text but never inserted.

    The tokenizer file is read on the driver and defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    Null and empty texts produce no tokens, and no truncation or padding is applied. Each row is encoded
    independently, including duplicates. Other columns are preserved unless an output column has the same name.
    Empty input returns an empty DataFrame.
    """

    def encode_batch(vocabulary: Vocabulary, texts: pa.Array) -> list:
        return [
            _unpack_token_ids([vocabulary.encode(text) for text in texts.to_pylist()])
        ]

    return _apply_tokenizer(
        docs,
        tokenizer_file,
        empty_if_null("text"),
        encode_batch,
        "token_ids array<int>",
    )


def decode(df: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, including special tokens.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 is replaced with
    U+FFFD. Rows and other columns are handled as in :func:`encode`.
    """

    def decode_batch(vocabulary: Vocabulary, id_lists: pa.Array) -> list:
        return [
            [
                (
                    vocabulary.decode(ids.values.drop_null().to_numpy())
                    if ids.is_valid
                    else ""
                )
                for ids in id_lists
            ]
        ]

    return _apply_tokenizer(
        df,
        tokenizer_file,
        col("token_ids").cast("array<bigint>"),
        decode_batch,
        "decoded string",
    )


def round_trip(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one pass, for verifying that tokenization is lossless.

    Adds ``packed_ids``, the token ids as little-endian unsigned 32-bit integers (the training file format), and
    ``decoded``, the text decoded from those ids.
    """

    def round_trip_batch(vocabulary: Vocabulary, texts: pa.Array) -> list:
        packed = [vocabulary.encode(text) for text in texts.to_pylist()]
        return [
            packed,
            [vocabulary.decode(np.frombuffer(ids, _TOKEN_ID_DTYPE)) for ids in packed],
        ]

    return _apply_tokenizer(
        docs,
        tokenizer_file,
        empty_if_null("text"),
        round_trip_batch,
        "packed_ids binary, decoded string",
    )


class Vocabulary:
    """The tokens and merges of a tokenizer file. Token bytes are stored as Latin-1 strings, one character per byte."""

    def __init__(self, definition: str) -> None:
        model, added = _parse_tokenizer_definition(definition)
        ids = model["vocab"]
        char_to_byte = _byte_alphabet()
        # For each token, the rank of the merge that produces it (-1 for single bytes) and the merged pair.
        self._made_by = {ids[chr(code_point)]: -1 for code_point in char_to_byte}
        self._parts = {}
        self._ranks: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = ids[left], ids[right]
            # Skip unreachable merges, whose two tokens can never be adjacent.
            if (
                pair[0] in self._made_by
                and pair[1] in self._made_by
                and self.are_compatible(*pair)
            ):
                (
                    self._ranks[pair],
                    self._made_by[ids[left + right]],
                    self._parts[ids[left + right]],
                ) = (rank, rank, pair)

        tokens = {
            token_id: token.translate(char_to_byte)
            for token, token_id in ids.items()
            if token not in added
        }
        self._suffixes = ahocorasick.Automaton()
        for token_id in self._made_by:
            self._suffixes.add_word(
                tokens[token_id],
                (token_id, len(tokens[token_id]), token_id.to_bytes(4, "little")),
            )
        self._suffixes.make_automaton()

        # Reserve one extra slot for unknown ids.
        self._bytes = np.full(max([*tokens, *added.values()]) + 2, b"", object)
        for token_id, token in tokens.items():
            self._bytes[token_id] = token.encode("latin-1")
        for token, token_id in added.items():
            self._bytes[token_id] = token.encode()
        self._added = {
            token: token_id.to_bytes(4, "little") for token, token_id in added.items()
        }
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, sorted(added, key=len, reverse=True))) or '(?!)'})"
        )
        self._fits = lru_cache(_REMEMBERED)(self.are_compatible)
        self._encoded_word = lru_cache(_REMEMBERED)(self._encode_word)

    def are_compatible(self, left: int, right: int) -> bool:
        """Return whether the concatenated text of two tokens encodes to the same two tokens.

        Undoes their merges in descending rank order. The tokens are compatible unless, at some step, the pair at
        the boundary would have merged before either side was consumed by its own merge. Rank ties go to the
        leftmost merge.
        """
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank = self._made_by[left]
            right_rank = self._made_by[right]
            if left_rank > right_rank:
                left, rank_limit = self._parts[left][1], left_rank
            elif right_rank >= 0:
                right = self._parts[right][0]
                rank_limit = right_rank + 1
            else:
                return True
        return False

    def encode(self, text: str) -> bytes:
        """Encode text to token ids, packed as little-endian unsigned 32-bit integers."""
        pattern = _build_pretokenizer_pattern(
            sys.maxunicode if _NON_BMP_PATTERN.search(text) else 0xFFFF
        )
        packed = []
        for index, part in enumerate(self._around_added.split(text)):
            packed += (
                [self._added[part]]
                if index % 2
                else self._encode_words(pattern.findall(part))
            )
        return b"".join(packed)

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text."""
        indices = np.where(
            (ids >= 0) & (ids < len(self._bytes)), ids, len(self._bytes) - 1
        )
        return b"".join(self._bytes[indices].tolist()).decode(errors="replace")

    def _encode_words(self, words: list[str]) -> list[bytes]:
        encode_cached = self._encoded_word
        encode_uncached = self._encode_word
        return [
            (
                encode_cached(word)
                if len(word) <= _REMEMBERED_CHARS
                else encode_uncached(word)
            )
            for word in words
        ]

    def _encode_word(self, word: str) -> bytes:
        compatible, last_tokens = self._fits, []
        for end, token in self._suffixes.iter(word.encode().decode("latin-1")):
            if end == len(last_tokens) and (
                token[1] > end or compatible(last_tokens[end - token[1]][0], token[0])
            ):
                last_tokens.append(token)
        packed, end = [], len(last_tokens)
        while end:
            _, size, packed_id = last_tokens[end - 1]
            packed.append(packed_id)
            end -= size
        return b"".join(reversed(packed))


@lru_cache(1)
def _get_cached_vocabulary(definition: str) -> Vocabulary:
    """Return the vocabulary, cached per worker so that it and its word cache are reused across tasks."""
    return Vocabulary(definition)


def _apply_tokenizer(
    df: DataFrame,
    path: str | None,
    source: Column,
    batch_fn: Callable[[Vocabulary, pa.Array], list],
    schema: str,
) -> DataFrame:
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "name a tokenizer file, or set TOKENIZER_DIR to the folder that holds the default one"
        )
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    if file.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{file} is too large to send to every executor")
    _parse_tokenizer_definition(content := file.read_text("utf-8"))
    definition = df.sparkSession.sparkContext.broadcast(content)

    def process_batch(batch: pa.RecordBatch) -> list:
        return batch_fn(_get_cached_vocabulary(definition.value), batch["source"])

    return with_computed_columns(df, {"source": source}, process_batch, schema)


def _parse_tokenizer_definition(definition: str) -> tuple[dict, dict[str, int]]:
    """Parse the model and added tokens, rejecting settings for which ``tokenizers`` would produce different ids."""
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added = config.get("added_tokens") or []
    unsupported = [
        model.get("type") != "BPE" or pre_tokenizer.get("type") != "ByteLevel",
        config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token.get(name)
            for token in added
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported):
        raise ValueError(
            "only plain byte-level BPE tokenizers without a normalizer are supported"
        )
    return model, {token["content"]: token["id"] for token in added}


def _byte_alphabet() -> dict[int, int]:
    """Map vocabulary code points to bytes. Printable non-space bytes keep their value; the rest start at 256."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {byte: byte for byte in printable} | {
        256 + index: byte for index, byte in enumerate(remapped)
    }


@cache
def _build_pretokenizer_pattern(max_code_point: int) -> re.Pattern:
    """Build the byte-level pre-tokenizer regex. It is several times faster with BMP-only character classes."""
    categories = [
        unicodedata.category(chr(code_point))[0]
        for code_point in range(max_code_point + 1)
    ]
    for category, ranges in _NEW_IN_UNICODE_16.items():
        for span in (entry.split("-") for entry in ranges.split()):
            for code_point in range(
                int(span[0], 16), min(int(span[-1], 16), max_code_point) + 1
            ):
                categories[code_point] = category
    letter, number = (
        "".join(
            f"{chr(run.start())}-{chr(run.end() - 1)}"
            for run in re.finditer(f"{category}+", "".join(categories))
        )
        for category in "LN"
    )
    return re.compile(
        f"'(?:s|t|re|ve|m|ll|d)| ?[{letter}]+| ?[{number}]+| ?[^{_WHITESPACE_CHARS}{letter}{number}]+"
        f"|[{_WHITESPACE_CHARS}]+(?![^{_WHITESPACE_CHARS}])|[{_WHITESPACE_CHARS}]+"
    )


def _unpack_token_ids(packed: Sequence[bytes]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, packed)]) // _TOKEN_ID_DTYPE.itemsize
    return pa.ListArray.from_arrays(
        offsets, np.frombuffer(b"".join(packed), _TOKEN_ID_DTYPE).astype(np.int32)
    )
