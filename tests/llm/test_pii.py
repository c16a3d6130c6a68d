"""Tests for detecting and masking plain and obfuscated PII. All addresses and numbers are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    create_df,
    read_sample_rows,
)
from tunetally.llm.audits import personal_data_findings
from tunetally.llm.pii import PII_KINDS, find_pii, find_spans, mask_pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@._+- (é",
    "a@b.c",
    "1.2.",
    "0255",
    "256",
    "4111 1111",
    "11111111",
    "+1 (555) ",
    "[at]",
    " one ",
    "٣",
]


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn_digits = "".join(
        str(digit * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
    )
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_spans(text):
    matches = [
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda s: s[1],
    )


@settings(deadline=None, derandomize=True, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_unobfuscated_spans_match_reference(text):
    assert [
        span[:3] for span in find_spans(text) if not span.disguised
    ] == reference_spans(text)


@pytest.mark.parametrize(
    ("written", "kind", "value"),
    [
        ("jane [at] example [dot] org", "email", "jane@example.org"),
        ("jane DOT doe AT example DOT org", "email", "jane.doe@example.org"),
        ("jane(at)example.org", "email", "jane@example.org"),
        (
            "jane@ex\N{CYRILLIC SMALL LETTER A}mple.\N{GREEK SMALL LETTER OMICRON}rg",
            "email",
            "jane@example.org",
        ),
        (
            "ja\N{ZERO WIDTH SPACE}ne\N{FULLWIDTH COMMERCIAL AT}example.org",
            "email",
            "jane@example.org",
        ),
        ("one nine two dot zero dot two dot 7", "ip", "192.0.2.7"),
        ("192[.]0[.]2[.]７", "ip", "192.0.2.7"),
        ("Four one-one one 1111 ١١١١ 111 one", "card", "4111 1111 1111 111 1"),
        ("plus one 555 five five five oh one 23", "phone", "+1 555 55501 23"),
        ("five five five, five five five, zero one two three", "phone", "5555550123"),
    ],
)
def test_obfuscated_span_offsets_map_to_original_text(written, kind, value):
    text = f"😀 seven (at) two\N{SOFT HYPHEN}: {written}\N{ZERO WIDTH SPACE}; eight"
    actual = [
        (span.kind, text[span.start : span.end], span.value)
        for span in find_spans(text)
    ]
    assert actual == [(kind, written, value)]


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.org at one or two.",
        "Two plus two is four, on the dot.",
        "Order 5555550123 is one",
        "Это текст.",
    ],
)
def test_no_false_positives_in_ordinary_text(text):
    assert find_spans(text) == []


def test_sample_corpus_findings_match_reference(spark, sample_store):
    findings = collect_by_key(personal_data_findings(spark, sample_store))
    for doc in read_sample_rows(sample_store):
        spans = reference_spans(doc["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PII_KINDS]
        assert findings[doc["doc_id"]][1:] == (
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )


def test_detection_and_masking_handle_edge_cases(spark):
    non_pii_texts = [
        *EDGE_CASE_TEXTS,
        "a" * 300_000 + "@",
        "1" * 300_000 + ".1.1.1",
        "one " * 50_000,
    ]
    partly_obfuscated = (
        "To j\N{CYRILLIC SMALL LETTER A}ne@example.org or +1 555 555 0123."
    )
    rows = [
        (None, text, 1)
        for text in (*non_pii_texts, partly_obfuscated, partly_obfuscated)
    ]
    docs = create_df(spark, "doc_id bigint, text string, pii int", rows)
    result = [(row.text, len(row.pii)) for row in mask_pii(find_pii(docs)).collect()]
    assert result == [
        *((text, 0) for text in non_pii_texts),
        *[("To [EMAIL] or [PHONE].", 3)] * 2,
    ]
    assert find_pii(documents(spark, [])).isEmpty()
