"""Test relative Lempel-Ziv parsing against a brute-force index of all sliding windows."""

import hashlib
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tests import helpers
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    create_df,
    random_words,
    read_sample_rows,
    split_words,
)
from tunetally.llm import batches, buckets
from tunetally.llm.audits import repeated_passages
from tunetally.llm.passages import find_long_factors, remove_repeated_passages


def sliding_windows(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def reference_retained_words(rows, width):
    """For each (doc ID, text), yield the words not covered by any window that also occurs in a lower-ID document."""
    min_doc_ids = {}
    for doc_id, text in rows:
        for window in (
            sliding_windows(split_words(text), width) if doc_id is not None else ()
        ):
            min_doc_ids[window] = min(min_doc_ids.get(window, doc_id), doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        windows = sliding_windows(words, width) if doc_id is not None else ()
        removed_positions = {
            start + n
            for start, window in enumerate(windows)
            if min_doc_ids[window] < doc_id
            for n in range(width)
        }
        yield [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]


@settings(deadline=None, derandomize=True, max_examples=500)
@given(st.text("abc", max_size=40), st.text("ab", max_size=40), st.integers(1, 5))
def test_factors_are_greedy_and_cover_exactly_the_shared_windows(
    target, reference, width
):
    factors = list(find_long_factors(target, reference, width))
    for start, end, reference_start in factors:
        assert end - start >= width and reference.startswith(
            target[start:end], reference_start
        )
        assert end == len(target) or target[start : end + 1] not in reference
    shared_starts = [
        start
        for start, window in enumerate(sliding_windows(target, width))
        if "".join(window) in reference
    ]
    covered_positions = {
        position for start, end, _ in factors for position in range(start, end)
    }
    assert covered_positions == {
        start + n for start in shared_starts for n in range(width)
    }


def test_finds_match_spanning_factor_boundary():
    assert list(find_long_factors("abcdef", "abcde-cdef", 4)) == [(0, 5, 0), (2, 6, 6)]


def test_handles_edge_cases_with_small_blocks_and_batches(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(batches, "_SLICE_BYTES", 500)
    monkeypatch.setattr(buckets, "_PORTION_BYTES", 1)
    rng = random.Random(0)
    passage = random_words(rng, 30)
    random_texts = [
        " ".join(random_words(rng, rng.randrange(60), 5) + passage[: rng.randrange(60)])
        for _ in range(150)
    ]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *random_texts]
    rows = list(zip(rng.sample(range(-(2**62), 2**62, 2**50), len(texts)), texts))
    rows += [*rows[20:30], (rows[30][0], random_texts[50]), (None, random_texts[0])]
    rows += [(2**63 - 1, f"\tfirst\n{' '.join(passage)} \nlast\n")]
    docs = create_df(
        spark,
        "doc_id bigint, text string, n_words string, _salt int",
        [(*row, "old", 7) for row in rows],
    )
    with helpers.settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        result = remove_repeated_passages(docs, min_words=5, block_words=7).collect()

    expected = [
        (
            doc_id,
            retained_words,
            len(split_words(text)),
            len(split_words(text)) - len(retained_words),
            7,
        )
        for (doc_id, text), retained_words in zip(
            rows, reference_retained_words(rows, 5)
        )
    ]
    actual = [
        (row.doc_id, split_words(row.text), row.n_words, row.n_removed, row["_salt"])
        for row in result
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert sum(row.text is None for row in result) == 2
    last_doc = next(row for row in result if row.doc_id == 2**63 - 1)
    assert last_doc.text == "\tfirst\nlast\n"
    for start, end, reference_id, reference_start in last_doc.duplicate_spans:
        reference_spans = [
            split_words(text)[reference_start:][: end - start]
            for doc_id, text in rows
            if doc_id == reference_id
        ]
        assert passage[start - 1 : end - 1] in reference_spans


def test_sample_corpus_retained_words_match_reference(spark, sample_store):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_sample_rows(sample_store)]
    actual = collect_by_key(repeated_passages(spark, sample_store))
    for (doc_id, text), retained_words in zip(rows, reference_retained_words(rows, 13)):
        n_words = len(split_words(text))
        assert actual.pop(doc_id)[1:] == (
            n_words,
            n_words - len(retained_words),
            hashlib.sha256(" ".join(retained_words).encode()).hexdigest(),
        )
    assert not actual


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
