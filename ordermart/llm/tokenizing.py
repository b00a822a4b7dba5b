"""Batch tokenization that encodes each distinct word once.

Token ids are packed into one binary value per text, as little-endian unsigned 32-bit integers,
which is the format that training data loaders memory-map.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from ordermart.llm.texts import (
    sizes_to_offsets,
    dictionary_encode,
    concat_segments,
    lookup_indices,
    split_words,
)

ID_TYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "word_bpe_49k.json"

# The split pattern and normalizers of word-level tokenizer files. With these, whitespace only
# separates words and never becomes part of a token.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
_NON_LATIN_1_PATTERN = r"[^\x00-\x1B\x20-\xFF]"

_MEMO_BYTES = 24 * 2**20
_STRINGS_PER_BATCH = 2**14


def read_tokenizer_definition(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to the word-level tokenizer in ``$TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Pass the path of a tokenizer file, or set TOKENIZER_DIR.")
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return Path(path).read_text(encoding="utf-8")


def byte_alphabet() -> str:
    """Return the byte-level alphabet: visible bytes map to themselves, others to U+0100 onward."""
    extra_code_points = iter(range(256, 512))
    return "".join(
        chr(byte if chr(byte).isprintable() and byte != 32 else next(extra_code_points))
        for byte in range(256)
    )


def _latin_1_pattern() -> re.Pattern:
    """Compile the split pattern with Unicode classes expanded for Latin-1, for faster matching."""

    def expand_category(match: re.Match) -> str:
        chars = map(chr, range(256))
        return "".join(
            char for char in chars if unicodedata.category(char).startswith(match[1])
        )

    return re.compile(re.sub(r"\\p\{(\w)\}", expand_category, _WORD_PATTERN))


class ArrowCache:
    """A size-bounded memoization cache with string keys, backed by Arrow arrays."""

    def __init__(self) -> None:
        self._keys = pa.array([], pa.string())
        self._values = pa.array([], pa.binary())

    def map(
        self, strings: pa.Array, compute: Callable[[list[str]], pa.Array]
    ) -> pa.Array:
        """Return the value for each string, calling ``compute`` only on distinct cache misses."""
        batch_keys, key_indices = dictionary_encode(strings.cast(pa.string()))
        batch_indices = lookup_indices(self._keys, batch_keys)
        cache_indices = np.full(len(batch_keys), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = batch_keys.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._keys) + np.arange(len(misses))
        computed = [
            compute(misses[start : start + _STRINGS_PER_BATCH].to_numpy(False).tolist())
            for start in range(0, len(misses), _STRINGS_PER_BATCH)
        ]
        self._keys = pa.concat_arrays([self._keys, misses])
        self._values = pa.concat_arrays([self._values, *computed])
        values = self._values.take(cache_indices)
        if self._keys.nbytes + self._values.nbytes > _MEMO_BYTES:
            self._keys, self._values = batch_keys, values
        return values.take(key_indices)


class BulkTokenizer:
    """Gives the ids that the tokenizers library gives for a byte-level BPE file.

    Nothing is added, truncated or padded; special tokens inside a text get their own ids. Broadcast
    an unused instance: each Python worker then builds its tables once and keeps what it has
    learned from task to task.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        config = json.loads(definition)
        added_tokens = config["added_tokens"]
        pre_tokenizers = config["pre_tokenizer"] or {}
        pre_tokenizers = pre_tokenizers.get("pretokenizers", [pre_tokenizers])
        if (
            config["model"]["type"] != "BPE"
            or pre_tokenizers[-1].get("type") != "ByteLevel"
        ):
            raise ValueError("The tokenizer must be a byte-level BPE.")
        flags = ("single_word", "lstrip", "rstrip", "normalized")
        if any(token[flag] for token in added_tokens for flag in flags):
            raise ValueError("Added tokens must match the text literally.")

        self._special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        special_pattern = "|".join(map(re.escape, longest_first)) or "(?!)"
        self._special = re.compile(f"({special_pattern})")
        self._unusual = re.compile(f"{_NON_LATIN_1_PATTERN}|{special_pattern}")
        normalizers = (config["normalizer"] or {}).get("normalizers", [])
        self._by_words = (
            pre_tokenizers[0].get("pattern") == {"Regex": _WORD_PATTERN}
            and not (
                pre_tokenizers[-1]["add_prefix_space"]
                or pre_tokenizers[-1]["use_regex"]
            )
            and [step["type"] for step in normalizers] == _WORD_NORMALIZERS
            and not re.search(r"\s", "".join(self._special_ids))
        )
        self._known_words = ArrowCache()
        self._known_pieces = ArrowCache()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        if not self._by_words:
            return self._encode_parts(texts.to_pylist())
        words, offsets = split_words(texts)
        return concat_segments(
            self._known_words.map(words, self._encode_parts), offsets
        )

    def merge_pieces(self, pieces: list[str]) -> list[bytes]:
        """Apply BPE merges to pieces in the byte-level alphabet and return their packed ids."""
        encoded = self._merger.encode(" ".join(pieces), add_special_tokens=False)
        ids = np.array(encoded.ids, ID_TYPE).tobytes()
        offsets = (
            np.searchsorted(encoded.word_ids, np.arange(len(pieces) + 1))
            * ID_TYPE.itemsize
        )
        return [ids[start:stop] for start, stop in pairwise(offsets.tolist())]

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _merger(self) -> Tokenizer:
        tokenizer = Tokenizer(self._library.model)
        tokenizer.pre_tokenizer = CharDelimiterSplit(" ")
        return tokenizer

    def _encode_parts(self, parts: list[str]) -> pa.Array:
        pieces_per_part = list(self._split(parts))
        pieces = pa.array(chain.from_iterable(pieces_per_part), pa.string())
        ids = self._known_pieces.map(pieces, self._encode_pieces)
        return concat_segments(ids, sizes_to_offsets(list(map(len, pieces_per_part))))

    def _split(self, parts: list[str]) -> Iterator[list[str]]:
        """Pre-tokenize each part into pieces. Only special tokens are prefixed with a space."""
        find_pieces = _latin_1_pattern().findall
        alphabet = byte_alphabet()
        for part in parts:
            # Latin-1 is already NFC-normalized and is classified the same way in every Unicode
            # version. Fall back to the library's own Unicode tables for everything else.
            if not self._by_words or self._unusual.search(part):
                yield list(self._split_by_library(part))
            elif part.isascii() and part.isprintable():
                yield find_pieces(part.lower())
            else:
                pieces = find_pieces(part.lower())
                yield [
                    piece.encode().decode("latin-1").translate(alphabet)
                    for piece in pieces
                ]

    def _split_by_library(self, part: str) -> Iterator[str]:
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        for segment in self._special.split(part):
            if segment in self._special_ids:
                yield f" {segment}"
            elif segment:
                normalized = (
                    normalizer.normalize_str(segment) if normalizer else segment
                )
                yield from (
                    piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)
                )

    def _encode_pieces(self, pieces: list[str]) -> pa.Array:
        special_ids = {
            f" {text}": id_.to_bytes(4, "little")
            for text, id_ in self._special_ids.items()
        }
        merged = iter(
            self.merge_pieces([piece for piece in pieces if piece not in special_ids])
        )
        return pa.array(
            [special_ids.get(piece) or next(merged) for piece in pieces], pa.binary()
        )
