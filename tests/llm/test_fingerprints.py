"""Test fingerprint similarity estimates against the exact Jaccard similarity of LZ78 phrase dictionaries."""

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    create_df,
    read_sample_rows,
)
from tunetally.llm.audits import fingerprint_comparison
from tunetally.llm.fingerprints import (
    SIGNATURE_SIZE,
    extract_lz78_phrases,
    with_fingerprints,
)

COMPARISON_SCHEMA = "doc_id bigint, text string, edited_text string, next_text string"


def phrase_jaccard(left, right):
    return len(extract_lz78_phrases(left) & extract_lz78_phrases(right)) / len(
        extract_lz78_phrases(left) | extract_lz78_phrases(right)
    )


def test_extracts_lz78_phrases():
    assert extract_lz78_phrases("aababcabcdab") == {"a", "ab", "abc", "abcd"}


def test_similarity_is_exact_for_small_dictionaries(spark):
    rows = [(0, "aababc", "aababd", "aababc"), (1, None, "", "a")]
    comparisons = collect_by_key(
        fingerprint_comparison(create_df(spark, COMPARISON_SCHEMA, rows))
    )
    assert (comparisons[0].near_edited, comparisons[0].near_next) == (0.5, 1.0)
    assert (
        comparisons[1].n_chars,
        comparisons[1].near_edited,
        comparisons[1].near_next,
    ) == (0, 1.0, 0.0)


def test_similarity_approximates_jaccard_and_ranks_edits_above_unrelated_texts(
    spark, sample_store
):
    texts = [doc["text"] for doc in read_sample_rows(sample_store)]
    rows = [
        (
            doc_id,
            text,
            text[: len(text) * 3 // 4] + other_text[: len(text) // 4],
            other_text,
        )
        for doc_id, (text, other_text) in enumerate(zip(texts[:300], texts[300:]))
    ]
    comparisons = collect_by_key(
        fingerprint_comparison(create_df(spark, COMPARISON_SCHEMA, rows))
    )
    errors = np.array(
        [
            comparisons[doc_id].near_edited - phrase_jaccard(text, edited)
            for doc_id, text, edited, _ in rows
        ]
    )
    assert errors.mean() == pytest.approx(0, abs=0.02) and np.abs(errors).max() < 0.18
    assert (
        np.mean([row.near_edited > row.near_next for row in comparisons.values()])
        > 0.98
    )


def test_handles_edge_cases(spark):
    long_text = " ".join(map(str, range(50_000)))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text + long_text.replace(" ", "é"),
    ]
    docs = create_df(
        spark,
        "doc_id bigint, text string, fingerprint int",
        [(None, text, 0) for text in texts],
    )
    signatures = [row.fingerprint for row in with_fingerprints(docs).collect()]
    assert [len(hashes) for hashes in signatures] == [
        min(len(extract_lz78_phrases(text or "")), SIGNATURE_SIZE) for text in texts
    ]
    assert (
        signatures[: len(EDGE_CASE_TEXTS)] == signatures[len(EDGE_CASE_TEXTS) : -2]
        and signatures[-2] != signatures[-1]
    )
    assert with_fingerprints(documents(spark, [])).isEmpty()
