"""Byte-pair encoding (BPE) using a priority queue of merge ranks, and decoding by vocabulary lookup.

All three operators are row-wise transformations with no shuffle. Null text encodes to no token IDs,
and null ``ids`` decode to an empty string. Null ``doc_id`` values and duplicate rows are preserved,
other columns are dropped, and empty input produces empty output. Texts are not truncated; encoding
a word of ``n`` bytes takes ``O(n log n)`` time.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.tasks import Batches, Columns, map_batches
from ordermart.llm.texts import (
    sizes_to_offsets,
    select_id_and_text,
    concat_segments,
    split_text_batches,
)
from ordermart.llm.tokenizing import (
    ID_TYPE,
    BulkTokenizer,
    byte_alphabet,
    read_tokenizer_definition,
)

# Marks both word boundaries, and symbols that were merged into their left neighbour.
_SENTINEL = -1


class Vocabulary(NamedTuple):
    """Lookup tables for a BPE model, expressed in token IDs."""

    ranks: dict[tuple[int, int], int]
    merged: list[int]
    """Token ID produced by each merge, indexed by rank."""
    inner: dict[str, int]
    final: dict[str, int]
    """Token ID of each byte in non-final (``inner``) and word-final (``final``) position."""
    spellings: pa.Array


def merge_symbols(
    symbols: list[int], ranks: dict[tuple[int, int], int], merged_ids: list[int]
) -> list[int]:
    """Merge adjacent symbols until no merge rule applies, lowest rank first, then leftmost.

    Symbols are stored in a doubly linked list. The heap uses lazy deletion: entries invalidated by
    a merge stay in the heap and are skipped when popped, as their pair no longer matches their rank.
    """
    get_rank = ranks.get
    heap = [
        (ranks[pair], left)
        for left, pair in enumerate(pairwise(symbols))
        if pair in ranks
    ]
    heapify(heap)
    symbols = [*symbols, _SENTINEL]
    next_index = list(range(1, len(symbols) + 1))
    prev_index = list(range(-1, len(symbols) - 1))
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        symbols[left] = symbol = merged_ids[rank]
        symbols[right] = _SENTINEL
        before = prev_index[left]
        after = next_index[right]
        next_index[left], prev_index[after] = after, left
        if (rank := get_rank((symbols[before], symbol))) is not None:
            heappush(heap, (rank, before))
        if (rank := get_rank((symbol, symbols[after]))) is not None:
            heappush(heap, (rank, left))
    return [symbol for symbol in symbols if symbol != _SENTINEL]


class BytePairCodec(BulkTokenizer):
    """BPE encoder and decoder built on ``merge_symbols``, matching the ``tokenizers`` library."""

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        config = json.loads(definition)
        unsupported = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        if enabled := [option for option in unsupported if config["model"].get(option)]:
            raise ValueError(f"BPE models with {', '.join(enabled)} are not supported.")
        self._decodes_bytes = config["decoder"] is not None
        if self._decodes_bytes and config["decoder"]["type"] != "ByteLevel":
            raise ValueError("The tokenizer must have a byte-level decoder or none.")

    def merge_pieces(self, pieces: list[str]) -> list[bytes]:
        """Encode pre-tokenized pieces in the byte-level alphabet as packed token IDs."""
        ranks, merged_ids, inner_ids, final_ids, _ = self._vocabulary
        packed_ids = []
        for piece in pieces:
            ids = merge_symbols(
                [*map(inner_ids.get, piece[:-1]), final_ids[piece[-1]]],
                ranks,
                merged_ids,
            )
            packed_ids.append(struct.pack(f"<{len(ids)}I", *ids))
        return packed_ids

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each sequence of packed token IDs, keeping special tokens and skipping unknown IDs.

        If the tokenizer file defines no decoder, the raw token strings are joined with spaces.
        """
        token_table = self._vocabulary.spellings
        sequences = packed_ids.to_pylist()
        ids = np.frombuffer(b"".join(sequences), ID_TYPE)
        in_vocab = ids < len(token_table)
        offsets = sizes_to_offsets(
            [len(sequence) // ID_TYPE.itemsize for sequence in sequences]
        )
        offsets -= np.searchsorted(np.flatnonzero(~in_vocab), offsets)
        tokens = token_table.take(ids[in_vocab])
        if not self._decodes_bytes:
            return concat_segments(tokens, offsets, b" ").cast(pa.string())
        texts = concat_segments(tokens, offsets).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    @cached_property
    def _vocabulary(self) -> Vocabulary:
        model = json.loads(self._definition)["model"]
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        alphabet = byte_alphabet()
        merges = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            id_: token.encode() for token, id_ in (vocab | self._special_ids).items()
        }
        if self._decodes_bytes:
            for token in vocab.keys() - self._special_ids.keys():
                id_to_bytes[vocab[token]] = token.translate(char_to_byte).encode(
                    "latin-1"
                )
        return Vocabulary(
            ranks={
                (vocab[left], vocab[right]): rank
                for rank, (left, right) in enumerate(merges)
            },
            merged=[vocab[left + right] for left, right in merges],
            inner={char: vocab[char] for char in alphabet},
            final={char: vocab[char + suffix] for char in alphabet},
            spellings=pa.array(
                [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 1)]
            ),
        )


def encode_documents(
    documents: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode each document's full text, returning ``doc_id`` and packed token ``ids``."""
    codec = _broadcast_codec(documents, tokenizer_path)

    def encode(batches: Batches) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            yield batch["doc_id"], codec.value.encode(batch["text"])

    return map_batches(select_id_and_text(documents), encode, "doc_id long, ids binary")


def decode_documents(
    encoded: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Decode each row's packed token ``ids``, returning ``doc_id`` and ``text``."""
    codec = _broadcast_codec(encoded, tokenizer_path)

    def decode(batches: Batches) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            yield batch["doc_id"], codec.value.decode(batch["text"])

    ids = F.coalesce("ids", F.lit(b"")).alias("text")
    df = encoded.select(F.col("doc_id").cast("long"), ids)
    return map_batches(df, decode, "doc_id long, text string")


def encode_and_decode(
    documents: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return ``doc_id``, packed token ``ids`` and the ``decoded`` text as a model would see it."""
    codec = _broadcast_codec(documents, tokenizer_path)

    def round_trip(batches: Batches) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            ids = codec.value.encode(batch["text"])
            yield batch["doc_id"], ids, codec.value.decode(ids)

    schema = "doc_id long, ids binary, decoded string"
    return map_batches(select_id_and_text(documents), round_trip, schema)


def _broadcast_codec(
    df: DataFrame, tokenizer_path: str | None
) -> Broadcast[BytePairCodec]:
    codec = BytePairCodec(read_tokenizer_definition(tokenizer_path))
    return df.sparkSession.sparkContext.broadcast(codec)
