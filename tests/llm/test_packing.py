"""Tests for sequence packing limits, token coverage and padding overhead."""

from collections import defaultdict
from itertools import accumulate
from random import Random

import pytest
from pyspark.errors import PythonException

from ordermart.llm import packing
from ordermart.llm.packing import PackingLimits, Piece
from tests.llm.corpus import (
    documents,
    load_reference_tokenizer,
    make_edge_case_rows,
    pack_token_ids,
    unpack_token_ids,
    with_conflicting_columns,
)
from tests.support.compare import to_multiset
from tests.support.shop import make_df


def examples(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "doc_id long, ids binary, loss_mask binary", rows)
    )


def validate_and_group_sequences(pieces, limits):
    """Group pieces by sequence ID and assert that each sequence is contiguous and within limits."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        *offsets, total_tokens = accumulate(
            (piece.length for piece in sequence), initial=0
        )
        assert offsets == [piece.offset for piece in sequence]
        assert total_tokens <= limits.tokens and len(sequence) <= limits.segments
        assert sum(piece.loss_tokens for piece in sequence) <= limits.loss_tokens
    return sequences


def test_packs_complementary_pieces_into_same_sequence():
    loss_token_counts = [4, 4, 1, 1]
    pieces = [
        Piece.whole(
            n, pack_token_ids([7] * 5), bytes(5 - loss_tokens) + b"\1" * loss_tokens
        )
        for n, loss_tokens in enumerate(loss_token_counts)
    ]
    sequences = packing.fill_sequences(
        pieces, PackingLimits(tokens=10, segments=2, loss_tokens=5)
    )
    assert [[piece.doc_id for piece in sequence] for sequence in sequences] == [
        [0, 2],
        [1, 3],
    ]


@pytest.mark.parametrize(
    "limits",
    [
        PackingLimits(64, 8, 64),
        PackingLimits(64, 2, 64),
        PackingLimits(64, 8, 20, window=100),
        PackingLimits(64, 8, 40, max_gap=0),
    ],
    ids=["tokens", "segments", "loss", "cutting"],
)
def test_instruction_packing_is_lossless_and_near_optimal(spark, limits):
    rng = Random(1)
    lengths = [rng.randint(1, 40) for _ in range(600)] + [64, 65, 500]
    rows = [
        (
            n,
            pack_token_ids(rng.choices(range(99), k=length)),
            bytes(rng.choices([0, 1], k=length)),
        )
        for n, length in enumerate(lengths)
    ]
    pieces = packing.pack_examples(
        examples(spark, rows).repartition(2), limits
    ).collect()
    rebuilt = defaultdict(lambda: (b"", b""))
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids, mask = rebuilt[piece.doc_id]
        assert (piece.start, piece.loss_tokens) == (len(mask), sum(piece.loss_mask))
        rebuilt[piece.doc_id] = ids + piece.ids, mask + piece.loss_mask
    assert rebuilt == {doc_id: (ids, mask) for doc_id, ids, mask in rows}
    loss_tokens = sum(sum(mask) for *_, mask in rows)
    lower_bound = max(
        sum(lengths) / limits.tokens,
        len(rows) / limits.segments,
        loss_tokens / limits.loss_tokens,
    )
    assert len(validate_and_group_sequences(pieces, limits)) <= 1.1 * lower_bound


def test_packing_is_independent_of_row_order_within_partition(spark):
    rows = [(n, pack_token_ids([n] * (n % 7 + 1)), None) for n in range(60)]
    forward_df, reversed_df = (
        examples(spark, order).coalesce(1) for order in (rows, rows[::-1])
    )
    assert to_multiset(
        packing.pack_examples(forward_df, PackingLimits(16))
    ) == to_multiset(packing.pack_examples(reversed_df, PackingLimits(16)))


def test_preserves_all_tokens_of_edge_case_texts(spark):
    tokenizer = load_reference_tokenizer()
    rows = make_edge_case_rows()
    limits = PackingLimits(max_gap=10)
    pieces = packing.pack_texts(documents(spark, rows), 1, limits).collect()
    validate_and_group_sequences(pieces, limits)
    actual = (
        (p.doc_id, *token)
        for p in pieces
        for token in enumerate(unpack_token_ids(p.ids), p.start)
    )
    expected = (
        (doc_id, *token)
        for doc_id, text in rows
        for token in enumerate(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        )
    )
    assert to_multiset(actual) == to_multiset(expected)


def test_loss_mask_excludes_prompt_and_padding(spark):
    df = make_df(
        spark,
        "doc_id long, ask string, text string",
        [(1, "a b", "c"), (2, None, None)],
    )
    pieces_df = packing.pack_texts(df.coalesce(1), 1, PackingLimits(8), prompt="ask")
    [sequence] = packing.assemble_sequences(pieces_df, tokens=8, pad_id=9).collect()
    assert unpack_token_ids(sequence.ids) == [
        *load_reference_tokenizer().encode("a b c").ids,
        1,
        1,
        9,
        9,
        9,
    ]
    assert (list(sequence.loss_mask), sequence.segment_lengths) == (
        [0, 0, 1, 1, 1, 0, 0, 0],
        [4, 1],
    )


def test_skips_empty_examples_and_does_not_pad_power_of_two_lengths(spark):
    rows = [(1, None, None), (2, b"", b""), (None, pack_token_ids([5] * 4), None)]
    [sequence] = packing.assemble_sequences(
        packing.pack_examples(examples(spark, rows))
    ).collect()
    assert unpack_token_ids(sequence.ids) == [5] * 4


def test_rejects_loss_mask_length_mismatch(spark):
    with pytest.raises(PythonException, match="Example 1"):
        packing.pack_examples(
            examples(spark, [(1, pack_token_ids([5, 6]), b"\1")])
        ).collect()
