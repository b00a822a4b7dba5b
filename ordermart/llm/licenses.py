"""Detect short license notices in documents with fuzzy matching for typos and OCR errors.

A notice that allows ``k`` edits is split into ``k + 1`` seeds, so any match contains at least one
seed exactly. An Aho-Corasick automaton finds all seeds in one pass. Bounded fuzzy matching around
each hit then verifies the notice and computes its edit distance.

Texts and notices are normalized before comparison: they are ASCII-lowercased, split into words on
non-alphanumeric ASCII characters, and joined with single spaces.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame

from ordermart.llm.tasks import Batches, Columns, rows_to_columns, map_batches
from ordermart.llm.texts import select_id_and_text, split_text_batches


class LicenseNotice(NamedTuple):
    """A phrase that identifies a license, with the maximum character edit distance of a match."""

    label: str
    phrase: str
    max_edits: int = 0


class Match(NamedTuple):
    """A matched notice, with its word index and code point offsets in the original text."""

    word: int
    start: int
    end: int
    label: str
    phrase: str
    edits: int


# Standard license phrases. Short names must match exactly, as one edit could give another name.
NOTICES = (
    LicenseNotice("agpl", "gnu affero general public license", 3),
    LicenseNotice("all-rights-reserved", "all rights reserved", 2),
    LicenseNotice("apache-2", "apache license version 2", 2),
    LicenseNotice("apache-2", "spdx license identifier apache 2", 2),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 4),
    LicenseNotice("cc-by", "creative commons attribution 4 0", 2),
    LicenseNotice("cc-by-nc", "cc by nc"),
    LicenseNotice("cc-by-nc", "creative commons attribution noncommercial", 3),
    LicenseNotice("cc-by-nd", "cc by nd"),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("cc-by-sa", "creative commons attribution sharealike", 3),
    LicenseNotice("cc0", "cc0 1 0 universal", 1),
    LicenseNotice("gpl", "gnu general public license", 2),
    LicenseNotice("lgpl", "gnu lesser general public license", 3),
    LicenseNotice("mit", "permission is hereby granted free of charge", 4),
    LicenseNotice("mit", "spdx license identifier mit", 1),
    LicenseNotice("mit", "under the mit license", 2),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("mpl", "under the mpl license"),
    LicenseNotice("public-domain", "released into the public domain", 3),
)

_MATCHES_SCHEMA = "array<struct<word long, start long, end long, label string, phrase string, edits int>>"
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()


def scan_licenses(
    documents: DataFrame, notices: Sequence[LicenseNotice] = NOTICES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and all ``matches``, ordered by position, for each row.

    Matches align to word boundaries and have the fields of ``Match``. All exact matches are
    reported. When a fuzzy match overlaps another of the same notice, the one with fewer edits is
    kept, with ties going to the earlier one. To avoid confusing licenses or versions, a span
    similar to several notices matches only the closest, and edits may not remove a notice's digits.

    Null and empty texts have no words or matches. Duplicate rows and rows with null ids are
    scanned normally. Other columns are dropped, and empty input gives an empty result.
    """
    finder = NoticeFinder(notices)

    def scan_partition(batches: Batches) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            yield batch["doc_id"], *rows_to_columns(
                map(finder.scan, batch["text"].to_pylist())
            )

    schema = f"doc_id long, n_words long, matches {_MATCHES_SCHEMA}"
    return map_batches(select_id_and_text(documents), scan_partition, schema)


class NoticeFinder:
    """Matches license notices using a seed automaton and fuzzy regex verification."""

    def __init__(self, notices: Sequence[LicenseNotice]) -> None:
        self._notices = [
            notice._replace(phrase=_collapse_whitespace(_normalize_text(notice.phrase)))
            for notice in notices
        ]
        if not notices or any(
            not 0 <= edits < len(phrase) for _, phrase, edits in self._notices
        ):
            raise ValueError(
                "There must be notices, each with more characters than edits."
            )
        seeds, self._patterns = defaultdict(list), []
        for notice_id, (_, phrase, edits) in enumerate(self._notices):
            for start, end in pairwise(
                len(phrase) * i // (edits + 1) for i in range(edits + 2)
            ):
                seeds[phrase[start:end]].append((notice_id, end))
            patterns = [
                f"(?:{regex.escape(phrase)}){{e<={k}}}" for k in range(edits + 1)
            ]
            self._patterns.append([regex.compile(pattern) for pattern in patterns])
        self._seeds = ahocorasick.Automaton()
        for seed, postings in seeds.items():
            self._seeds.add_word(seed, postings)
        self._seeds.make_automaton()

    def scan(self, text: str) -> tuple[int, list[Match]]:
        """Return the word count and license matches of ``text``."""
        normalized = _normalize_text(text)
        collapsed = _collapse_whitespace(normalized)
        candidates = {
            (notice_id, last_index + 1 - seed_end)
            for last_index, postings in self._seeds.iter(collapsed)
            for notice_id, seed_end in postings
        }
        verified = {
            span
            for candidate in candidates
            for span in self._verify(collapsed, *candidate)
        }
        spans = _resolve_overlaps(_filter_min_edit_spans(verified))
        n_words = collapsed.count(" ") + bool(collapsed)
        return n_words, (
            sorted(self._locate(spans, normalized.decode())) if spans else []
        )

    def _verify(self, text: str, notice_id: int, offset: int) -> Iterator[_Span]:
        """Yield matches of a notice near ``offset``, where an exact match would start."""
        _, phrase, max_edits = self._notices[notice_id]
        starts = range(
            max(0, offset - max_edits), min(len(text), offset + max_edits + 1)
        )
        exact_end = offset + len(phrase)
        ends = range(
            max(1, exact_end - max_edits), min(len(text), exact_end + max_edits) + 1
        )
        for start in (pos for pos in starts if pos == 0 or text[pos - 1] == " "):
            for end in (
                pos for pos in ends if pos > start and text[pos : pos + 1] in " "
            ):
                candidate, patterns = text[start:end], self._patterns[notice_id]
                if patterns[-1].fullmatch(candidate) and _preserves_digits(
                    phrase, candidate
                ):
                    edits = next(
                        k for k, pat in enumerate(patterns) if pat.fullmatch(candidate)
                    )
                    yield _Span(notice_id, start, end, edits)

    def _locate(self, spans: list[_Span], normalized: str) -> Iterator[Match]:
        """Map spans in the collapsed text to word indices and original code point offsets."""
        in_word = np.frombuffer(normalized.encode("utf-32-le"), "<u4") != ord(" ")
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        collapsed_ends = np.cumsum(ends - starts + 1) - 1
        for notice_id, start, end, edits in spans:
            first, last = np.searchsorted(collapsed_ends, [start, end]).tolist()
            label, phrase, _ = self._notices[notice_id]
            yield Match(
                first, int(starts[first]), int(ends[last]), label, phrase, edits
            )


class _Span(NamedTuple):
    notice: int
    start: int
    end: int
    edits: int


def _normalize_text(text: str) -> bytes:
    """Lowercase ASCII letters and replace separators with spaces, preserving code point offsets."""
    return text.encode().translate(_NORMALIZATION_TABLE)


def _collapse_whitespace(normalized: bytes) -> str:
    return b" ".join(normalized.split()).decode()


def _preserves_digits(phrase: str, candidate: str) -> bool:
    remaining = iter(candidate)
    return all(char in remaining for char in phrase if char.isdigit())


def _filter_min_edit_spans(spans: set[_Span]) -> set[_Span]:
    edits_by_range = defaultdict(list)
    for span in spans:
        edits_by_range[span.start, span.end].append(span.edits)
    return {
        span
        for span in spans
        if span.edits == min(edits_by_range[span.start, span.end])
    }


def _resolve_overlaps(spans: set[_Span]) -> list[_Span]:
    resolved: list[_Span] = []
    for span in sorted(spans):
        previous = (
            resolved[-1] if resolved and resolved[-1].notice == span.notice else None
        )
        if (
            previous is None
            or previous.end <= span.start
            or previous.edits == span.edits == 0
        ):
            resolved.append(span)
        elif span.edits < previous.edits:
            resolved[-1] = span
    return resolved
