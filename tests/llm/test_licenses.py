"""Test seed-based license matching against a brute-force search over all word spans."""

import random
import re

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    create_df,
    read_sample_rows,
)
from tunetally.llm.audits import license_findings
from tunetally.llm.licenses import NOTICES, NoticeMatcher, scan_licenses

SEARCH = NoticeMatcher(NOTICES, chars_per_edit=10, max_edits=3)
BASE_NOTICE_LABELS = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def normalize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def distance(left, right):
    row = range(len(right) + 1)
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


# The misspellings are intentional, synthetic test data.
@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "😀 Released UNDER\nthe  (MIT) License.",
            [("mit", 0, 2, "UNDER\nthe  (MIT) License")],
        ),
        ("é undr the MIT licence, see", [("mit", 2, 1, "undr the MIT licence")]),
        ("ApacheLicense, Verson 2.0", [("apache-2", 2, 0, "ApacheLicense, Verson 2")]),
        (
            "CC-BY-NC cc_by_nc",
            [("cc-by-nc", 0, 0, "CC-BY-NC"), ("cc-by-nc", 0, 3, "cc_by_nc")],
        ),
        ("under the MPL license", [("mpl", 0, 0, "under the MPL license")]),
        ("Apache License, Version 1.1", []),
        ("acc by nc, cc by ncé", []),
        ("undr te MIT licence", []),
    ],
)
def test_scan_returns_notices_with_edit_distances_and_spans(text, expected):
    actual = [
        (label, edits, word_index, text[start:end])
        for label, _, edits, _, word_index, start, end in SEARCH.scan(text)[1]
    ]
    assert actual == expected


def test_seeded_search_finds_all_matches_within_max_edits():
    phrase = "gnu lesser general public license"
    rng = random.Random(0)
    matcher = NoticeMatcher({phrase: "lgpl"}, chars_per_edit=10, max_edits=3)
    for _ in range(200):
        mutated = list(phrase)
        for _ in range(rng.randrange(6)):
            position = rng.randrange(len(mutated))
            mutated[position : position + rng.randrange(2)] = rng.choice(
                ["", "x", "e", " "]
            )
        words = f"see a {''.join(mutated)} b too".split()
        spans = (
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        )
        min_distance = min(
            (
                distance(span, phrase)
                for span in spans
                if abs(len(span) - len(phrase)) <= 3
            ),
            default=4,
        )
        assert [notice[2] for notice in matcher.scan(" ".join(words))[1]] == [
            min_distance
        ] * (min_distance <= 3)


def test_sample_corpus_counts_match_reference(spark, sample_store):
    findings = collect_by_key(license_findings(spark, sample_store))
    for doc in read_sample_rows(sample_store):
        words, row = normalize_words(doc["text"]), findings[doc["doc_id"]]
        matches = {
            start: label
            for phrase, label in BASE_NOTICE_LABELS.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        labels = ",".join(sorted(set(matches.values())))
        assert row[1:6] == (
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
            labels,
        )
        assert set(matches.values()) <= set(row.labels.split(",")) and (
            row.score > 0
        ) == bool(row.labels)
    assert any("gpl" in row.labels for row in findings.values())


def test_handles_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "filler " * 100_000 + "cc by nc",
        *["cc by nc " * 1000] * 2,
    ]
    docs = create_df(
        spark,
        "doc_id bigint, text string, notices string",
        [(None, text, "old") for text in texts],
    )
    counts = [(row.n_words, len(row.notices)) for row in scan_licenses(docs).collect()]
    assert counts == [
        (len(normalize_words(text)), (text or "").count("cc by nc")) for text in texts
    ]
    assert scan_licenses(documents(spark, [])).isEmpty()
