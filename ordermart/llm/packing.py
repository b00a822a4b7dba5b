"""Pack examples into training sequences under multiple capacity limits.

Uses vector bin packing with the dot-product heuristic (Panigrahy et al., 2011). Each piece consumes
tokens, one segment and loss tokens (tokens that contribute to the loss). Sequences are filled one
at a time. Among the pieces that fit, the packer picks the one whose demand has the largest weighted
dot product with the remaining capacity.

Each task packs its own partition, one window of pieces at a time, so tokens are never shuffled and
memory use is independent of the input size. Partitions are sorted first so that a retried task
produces the same sequences.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, islice
from typing import NamedTuple

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.tasks import Batches, Columns, rows_to_columns, map_batches
from ordermart.llm.texts import select_id_and_text, split_text_batches, sanitize_text
from ordermart.llm.tokenizing import ID_TYPE, BulkTokenizer, read_tokenizer_definition

_ID_BYTES = ID_TYPE.itemsize
_SEQUENCES_PER_TASK = 2**33
_PIECES_SCHEMA = (
    "doc_id long, start long, doc_tokens long, ids binary, loss_mask binary,"
    " length long, loss_tokens long, sequence_id long, offset long"
)


@dataclass(frozen=True)
class PackingLimits:
    """Per-sequence capacity limits and settings that control packing density."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048
    max_gap: int | None = None
    """Split a pending piece to fill any larger gap. If None, only oversized examples are split."""
    window: int = 2048
    """The number of candidate pieces considered at a time."""

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens, self.window) < 1:
            raise ValueError("Every limit must be at least 1.")


class Piece(NamedTuple):
    """A slice of an example's packed token ids. Without a mask, all tokens are loss tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes
    loss_mask: bytes | None

    @classmethod
    def whole(cls, doc_id: int | None, ids: bytes, loss_mask: bytes | None) -> Piece:
        """Create a piece that covers an entire example."""
        tokens, remainder = divmod(len(ids), _ID_BYTES)
        if remainder or (loss_mask is not None and len(loss_mask) != tokens):
            raise ValueError(
                f"Example {doc_id} needs four bytes per id and one per mask entry."
            )
        return cls(doc_id, 0, tokens, ids, loss_mask)

    @property
    def length(self) -> int:
        """The number of tokens."""
        return len(self.ids) // _ID_BYTES

    @property
    def loss_tokens(self) -> int:
        """The number of tokens that contribute to the loss."""
        return self.length - (self.loss_mask or b"").count(0)

    def part(self, offset: int, tokens: int, loss_tokens: int) -> Piece:
        """Return the longest slice that starts at token ``offset`` and fits both limits."""
        mask = self.loss_mask
        if mask is None:
            tokens = min(tokens, loss_tokens)
        else:
            cumulative_loss_tokens = np.cumsum(
                np.frombuffer(mask[offset : offset + tokens], np.uint8) > 0
            )
            tokens = int(np.searchsorted(cumulative_loss_tokens, loss_tokens, "right"))
            mask = mask[offset : offset + tokens]
        ids = self.ids[offset * _ID_BYTES : (offset + tokens) * _ID_BYTES]
        return Piece(self.doc_id, self.start + offset, self.doc_tokens, ids, mask)


def pack_examples(
    examples: DataFrame, limits: PackingLimits = PackingLimits()
) -> DataFrame:
    """Pack tokenized examples into sequences and return one row per piece.

    ``examples`` has ``doc_id``, packed ``ids`` and ``loss_mask``. The mask has one byte per token,
    where zero excludes the token from the loss; a null mask includes all tokens. The result has
    those three columns plus the piece's ``start`` within the example's ``doc_tokens``, its
    ``length`` and ``loss_tokens``, and its ``offset`` within ``sequence_id``. Sequence ids are
    unique but not consecutive.

    Every token belongs to exactly one piece; an example that exceeds a limit on its own is split.
    Null or empty ids produce no pieces, a null ``doc_id`` stays null, duplicate rows are packed
    separately, and other columns are dropped. Ties between pieces go to the smaller id.
    """

    def pack(batches: Batches) -> Iterator[Columns]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        return _pack_partition((Piece.whole(*row) for row in rows), limits)

    df = examples.select(F.col("doc_id").cast("long"), "ids", "loss_mask").dropna(
        subset="ids"
    )
    return map_batches(df.sortWithinPartitions(df.columns), pack, _PIECES_SCHEMA)


def pack_texts(
    documents: DataFrame,
    eos_id: int,
    limits: PackingLimits = PackingLimits(),
    prompt: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize and pack documents in one pass, with the same output as ``pack_examples``.

    Each example is the optional ``prompt`` column followed by ``text`` and ``eos_id``. Only the
    prompt is masked from the loss. Null texts and prompts are treated as empty, so every row
    produces at least ``eos_id``.
    """
    tokenizer = BulkTokenizer(read_tokenizer_definition(tokenizer_path))
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)
    eos_bytes = np.array(eos_id, ID_TYPE).tobytes()

    def tokenize(batches: Batches) -> Iterator[Piece]:
        for batch in split_text_batches(batches):
            completions = broadcast_tokenizer.value.encode(batch["text"]).to_pylist()
            prompts = (
                broadcast_tokenizer.value.encode(batch["prompt"]).to_pylist()
                if prompt
                else None
            )
            for i, doc_id in enumerate(batch["doc_id"].to_pylist()):
                ids, mask = completions[i] + eos_bytes, None
                if prompts:
                    mask = bytes(len(prompts[i]) // _ID_BYTES) + b"\1" * (
                        len(ids) // _ID_BYTES
                    )
                    ids = prompts[i] + ids
                yield Piece.whole(doc_id, ids, mask)

    df = select_id_and_text(
        documents, *([sanitize_text(prompt).alias("prompt")] if prompt else [])
    )
    df = df.sortWithinPartitions(df.columns)
    return map_batches(
        df, lambda batches: _pack_partition(tokenize(batches), limits), _PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, tokens: int = PackingLimits.tokens, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with its ``ids``, ``loss_mask`` and ``segment_lengths``.

    A sequence is padded to ``tokens`` unless its length is a power of two. Padding is masked from
    the loss.
    """

    def repeat_bytes(value: bytes, times):
        return F.unhex(F.repeat(F.lit(value.hex()), times.cast("int")))

    def concat_and_pad(field: str, pad_value: bytes):
        content = F.aggregate(
            f"parts.{field}", F.lit(b""), lambda acc, part: F.concat(acc, part)
        )
        pad_length = F.when(F.bit_count("filled") == 1, 0).otherwise(
            tokens - F.col("filled")
        )
        return F.concat(content, repeat_bytes(pad_value, pad_length)).alias(field)

    mask = F.coalesce("loss_mask", repeat_bytes(b"\1", F.col("length"))).alias(
        "loss_mask"
    )
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "ids", mask)))
    total_length = F.sum("length").alias("filled")
    grouped = pieces.groupBy("sequence_id").agg(parts.alias("parts"), total_length)
    return grouped.select(
        "sequence_id",
        concat_and_pad("ids", np.array(pad_id, ID_TYPE).tobytes()),
        concat_and_pad("loss_mask", b"\0"),
        F.col("parts.length").alias("segment_lengths"),
    )


def fill_sequences(pieces: list[Piece], limits: PackingLimits) -> list[list[Piece]]:
    """Pack pieces using the dot-product heuristic. Each piece must fit in an empty sequence."""
    pieces = list(pieces)
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    demands = np.array([_resource_demand(piece) for piece in pieces], float).T.copy()
    # Normalize each dimension by its capacity, and give scarcer resources more weight.
    weights = demands.mean(axis=1) / capacity**3
    pending = np.ones(len(pieces), bool)
    sequences = []
    while pending.any():
        remaining, sequence = capacity.copy(), []
        while remaining[0] and remaining[1]:
            fits = pending & (demands[0] <= remaining[0]) & (demands[2] <= remaining[2])
            best_idx = ((weights * remaining) @ demands * fits).argmax()
            if not fits[best_idx]:
                break
            sequence.append(pieces[best_idx])
            pending[best_idx] = False
            remaining -= demands[:, best_idx]
        if (
            limits.max_gap is not None
            and remaining[0] > limits.max_gap
            and remaining.all()
            and pending.any()
        ):
            longest_idx = (demands[0] * pending).argmax()
            longest = pieces[longest_idx]
            sequence.append(longest.part(0, int(remaining[0]), int(remaining[2])))
            pieces[longest_idx] = longest.part(
                sequence[-1].length, longest.length, longest.length
            )
            demands[:, longest_idx] = _resource_demand(pieces[longest_idx])
        sequences.append(sequence)
    return sequences


def _resource_demand(piece: Piece) -> tuple[int, int, int]:
    return piece.length, 1, piece.loss_tokens


def _split_examples(
    examples: Iterable[Piece], limits: PackingLimits
) -> Iterator[Piece]:
    for example in examples:
        offset = 0
        while offset < example.length:
            piece = example.part(offset, limits.tokens, limits.loss_tokens)
            offset += piece.length
            yield piece


def _pack_partition(
    examples: Iterable[Piece], limits: PackingLimits
) -> Iterator[Columns]:
    pieces = _split_examples(examples, limits)
    sequence_ids = count(TaskContext.get().partitionId() * _SEQUENCES_PER_TASK)
    window = list(islice(pieces, limits.window))
    while window:
        sequences = fill_sequences(window, limits)
        window = list(islice(pieces, limits.window))
        if window:
            # The last sequence is likely underfilled, so repack its pieces with the next window.
            window = sequences.pop() + window
        rows = []
        for sequence in sequences:
            sequence_id, offset = next(sequence_ids), 0
            for piece in sequence:
                rows.append(
                    (*piece, piece.length, piece.loss_tokens, sequence_id, offset)
                )
                offset += piece.length
        yield rows_to_columns(rows)
