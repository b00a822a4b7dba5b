"""Tests for fuzzy matching of license notices. The corrupted notices are synthetic."""

from itertools import combinations
from random import Random

import pytest

from ordermart.llm.licenses import NOTICES, LicenseNotice, NoticeFinder, scan_licenses
from tests.llm.corpus import documents, make_edge_case_rows

NOTICE_FINDER = NoticeFinder(NOTICES)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for char_a in a:
        prev_row, row = row, [row[0] + 1]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "\U0001f600 é: UNDER  the\nMIT-License.",
            [(2, "UNDER  the\nMIT-License", "mit", 0)],
        ),
        ("Released undr the MIT Licence!", [(1, "undr the MIT Licence", "mit", 2)]),
        ("Allrights reserved", [(0, "Allrights reserved", "all-rights-reserved", 1)]),
        (
            "cc by nc CC-BY-NC",
            [(0, "cc by nc", "cc-by-nc", 0), (3, "CC-BY-NC", "cc-by-nc", 0)],
        ),
        (
            "Apache Licence, Version 2.0",
            [(0, "Apache Licence, Version 2", "apache-2", 1)],
        ),
        ("Used under the MPL license", [(1, "under the MPL license", "mpl", 0)]),
        ("Used under the MlT license", [(1, "under the MlT license", "mit", 1)]),
        (
            "Apache License, Version 1.1; under the ISC license; acc by nc; cc by ncé",
            [],
        ),
    ],
)
def test_match_offsets_refer_to_original_text(text, expected):
    _, matches = NOTICE_FINDER.scan(text)
    assert [
        (m.word, text[m.start : m.end], m.label, m.edits) for m in matches
    ] == expected


def test_seed_filtering_matches_brute_force_search():
    rng = Random(1)
    notice = LicenseNotice("mit", "under the mit license", 2)
    finder = NoticeFinder([notice])
    for _ in range(300):
        text = f"so {notice.phrase} it"
        for _ in range(rng.randint(0, 4)):
            pos = rng.randrange(len(text))
            text = (
                text[:pos]
                + rng.choice(["", "e", " ", "ß"])
                + text[pos + rng.randint(0, 1) :]
            )
        words = text.split()
        spans = combinations(range(len(words) + 1), 2)
        min_edits = min(
            edit_distance(" ".join(words[a:b]), notice.phrase) for a, b in spans
        )
        assert [match.edits for match in finder.scan(text)[1]] == (
            [min_edits] if min_edits <= 2 else []
        )


def test_finds_notice_at_end_of_text(spark):
    rows = [
        (doc_id, text and f"{text} cc by nc") for doc_id, text in make_edge_case_rows()
    ]
    texts = dict(rows)
    scanned = scan_licenses(documents(spark, rows)).collect()
    assert len(scanned) == len(rows)
    for doc_id, word_count, matches in scanned:
        expected = [(word_count - 3, len(texts[doc_id]))] if texts[doc_id] else []
        assert [(match.word, match.end) for match in matches] == expected


def test_rejects_notice_too_short_for_max_edit_distance():
    with pytest.raises(ValueError, match="more characters than edits"):
        NoticeFinder([LicenseNotice("x", "ab", 2)])
