"""Render conversations with a chat template and compute the spans used for loss masking.

Control sequences in roles and message text are escaped, which prevents turn injection and allows
the output to be parsed back into turns losslessly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ordermart.llm.tasks import (
    Batches,
    Columns,
    rows_to_columns,
    map_batches,
    prepare_workers,
)
from ordermart.llm.templates import Output, Template, compile_template
from ordermart.llm.texts import sanitize_text
from ordermart.operators.frames import skew_aware_join
from ordermart.operators.ranking import with_global_row_number
from ordermart.sources.scratch import materialize

TURN_TEMPLATE = """\
{% for message in messages -%}
<turn role="{{ message.role | escape_attribute }}">
{% if message.role == 'assistant' -%}
    {% generation %}{{ message.content | escape }}{% endgeneration %}
{%- else -%}
    {{ message.content | escape }}
{%- endif -%}
</turn>
{% endfor -%}
{% if add_generation_prompt %}<turn role="assistant">
{% endif %}"""

# Escape tag openers, headings used by other chat formats, and the escape character itself.
_CHAR_TO_ENTITY = {"&": "&amp;", "<": "&lt;", '"': "&quot;", "#": "&num;"}
_TEXT_ESCAPE_PATTERN = re.compile(r"[&<]|#(?=##)")
_ATTRIBUTE_ESCAPE_PATTERN = re.compile(r'[&<"#]')
_ENTITY_TO_CHAR = {entity: char for char, entity in _CHAR_TO_ENTITY.items()}
_ENTITY_PATTERN = re.compile("|".join(_ENTITY_TO_CHAR))
_TURN_PATTERN = re.compile(r'<turn role="([^"]*)">\n([^<]*)</turn>\n')

_RENDERED_SCHEMA = "text string, loss_spans array<struct<start long, end long>>"
_AUDIT_SCHEMA = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long"""
_AUDIT_BATCH_SIZE = 4_096


def escape(text: str, control: re.Pattern = _TEXT_ESCAPE_PATTERN) -> str:
    """Replace control sequences in ``text`` with character entities."""
    return control.sub(lambda match: _CHAR_TO_ENTITY[match[0]], text)


def unescape(text: str) -> str:
    """Restore the characters replaced by ``escape``."""
    return _ENTITY_PATTERN.sub(lambda match: _ENTITY_TO_CHAR[match[0]], text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse text rendered with ``TURN_TEMPLATE`` into ``(role, text)`` pairs."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def format_conversations(
    turns: DataFrame,
    template: str = TURN_TEMPLATE,
    constants: Mapping[str, Any] | None = None,
    turns_per_part: int = 256,
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``parts``, ``text`` and ``loss_spans``, the ``start`` and ``end``
    code point offsets of the template's generation blocks. Conversations with more than
    ``turns_per_part`` turns are split into zero-indexed parts that are rendered in parallel and
    concatenate to the full text. Templates can use ``constants`` and the ``escape`` and
    ``escape_attribute`` filters.

    Turns are sorted by ``turn`` (nulls last), then by role and text. Null roles and texts become
    empty strings, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form
    one conversation. Other columns are dropped, and empty input produces empty output.
    """
    filters = {
        "escape": escape,
        "escape_attribute": lambda text: escape(text, _ATTRIBUTE_ESCAPE_PATTERN),
    }
    constants = {"add_generation_prompt": False, **(constants or {})}
    compiled = compile_template(template, constants, filters)
    prepare_workers(turns.sparkSession)
    arrow_type = to_arrow_type(StructType.fromDDL(_RENDERED_SCHEMA))

    def render(
        messages: pa.Array, start_indices: pa.Array, turn_counts: pa.Array
    ) -> pa.Array:
        parts = zip(
            messages, start_indices.to_pylist(), turn_counts.to_pylist(), strict=True
        )
        return pa.array(
            [_render(compiled, part.as_py(), *args) for part, *args in parts],
            arrow_type,
        )

    start_index = F.col("part") * turns_per_part
    rendered = F.arrow_udf(render, _RENDERED_SCHEMA)(
        "messages", start_index, "length"
    ).alias("rendered")
    parts = _chunk_conversations(turns, turns_per_part).select(
        "conv_id", "part", "parts", rendered
    )
    return parts.select("conv_id", "part", "parts", "rendered.*")


def audit_conversations(formatted: DataFrame) -> DataFrame:
    """Compute counts and checksums from ``TURN_TEMPLATE`` output to reconcile it with its source.

    Returns one row per conversation: ``n_turns``; ``turns_sha256`` over every role and text, each
    followed by a newline; ``loss_chars`` and ``loss_sha256`` of the unescaped text in the loss
    spans; and ``formatted_chars``. Digests must be computed sequentially, so all parts of a
    multi-part conversation are streamed in order through one task. Single-part conversations need
    no shuffle.
    """

    def audit(batches: Batches) -> Iterator[Columns]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        audits = (
            (key, *_compute_audit_stats(parts))
            for key, parts in groupby(rows, itemgetter("conv_id"))
        )
        while audit_batch := list(islice(audits, _AUDIT_BATCH_SIZE)):
            yield rows_to_columns(audit_batch)

    multi_part = formatted.where("parts > 1").repartition("conv_id")
    multi_part = multi_part.sortWithinPartitions("conv_id", "part")
    single_part = formatted.where("parts = 1")
    return map_batches(single_part, audit, _AUDIT_SCHEMA).unionByName(
        map_batches(multi_part, audit, _AUDIT_SCHEMA)
    )


def _chunk_conversations(turns: DataFrame, chunk_size: int) -> DataFrame:
    """Group turns into rows of up to ``chunk_size`` sorted ``messages``.

    ``length`` is the total number of turns in the conversation.
    """
    df = turns.select(
        F.col("conv_id").cast("long"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    sort_cols = df.columns
    # Wrap the ID in a struct to get a null-safe join key.
    df = df.withColumn("key", F.struct("conv_id"))
    turn_counts = df.groupBy("key").agg(F.count("*").alias("length"))
    oversized = materialize(
        turn_counts.where(F.col("length") > chunk_size).hint("rebalance"), "long-chats"
    )
    messages = F.sort_array(F.collect_list(F.struct(*sort_cols[1:]))).alias("messages")

    single_part = (
        skew_aware_join(df, oversized, "key", "left_anti")
        .groupBy("conv_id")
        .agg(messages)
    )
    single_part = single_part.selectExpr(
        "*", "0L AS part", "1L AS parts", "bigint(size(messages)) AS length"
    )
    if oversized.count() == 0:
        return single_part
    numbered = with_global_row_number(
        skew_aware_join(df, oversized, "key"), sort_cols, "serial"
    )
    start_offsets = numbered.groupBy("key").agg(F.min("serial").alias("start"))
    part = F.expr(f"(serial - start) div {chunk_size}").alias("part")
    with_offsets = skew_aware_join(numbered, start_offsets, "key")
    multi_part = with_offsets.groupBy("conv_id", "length", part).agg(messages)
    return single_part.unionByName(
        multi_part.withColumn("parts", F.ceil(F.col("length") / chunk_size))
    )


def _render(
    template: Template, messages: list[dict], start_index: int, total_turns: int
) -> tuple[str, list[tuple[int, int]]]:
    """Render the conversation part starting at ``start_index`` and return its text and loss spans."""
    output: Output = []
    if start_index == 0:
        template.opening({}, output)
    for index, message in enumerate(messages, start_index):
        context = {
            "message.role": message["role"],
            "message.content": message["text"],
            "loop.index": index + 1,
            "loop.index0": index,
            "loop.first": index == 0,
            "loop.last": index == total_turns - 1,
            "loop.length": total_turns,
        }
        template.turn(context, output)
    if start_index + len(messages) == total_turns:
        template.closing({}, output)

    spans, offset = [], 0
    for text, is_generated in output:
        if is_generated and text:
            start = spans.pop()[0] if spans and spans[-1][1] == offset else offset
            spans.append((start, offset + len(text)))
        offset += len(text)
    return "".join(text for text, _ in output), spans


def _compute_audit_stats(parts: Iterable[dict]) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    num_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in parse_turns(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            num_turns += 1
        for span in part["loss_spans"]:
            text = unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
    return (
        num_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
