"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    random_words,
    read_sample_rows,
)
from tunetally.llm import batches
from tunetally.llm.audits import near_duplicate_groups
from tunetally.llm.near_duplicates import (
    deduplicate_near_duplicates,
    group_near_duplicates,
)
from tunetally.llm.prefix_join import choose_prefix


def brute_force_groups(texts, shingle_words, threshold_pct):
    """Return sorted (doc ID, shingle count, component ID, degree) tuples for a mapping of doc IDs to texts."""
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_words]) for start in starts
        }
    groups, degrees = {doc_id: {doc_id} for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for (left_id, left_set), (right_id, right_set) in combinations(shingles.items(), 2):
        if left_set and 100 * min(len(left_set), len(right_set)) >= threshold_pct * max(
            len(left_set), len(right_set)
        ):
            overlap = len(left_set & right_set)
            if 100 * overlap >= threshold_pct * (
                len(left_set) + len(right_set) - overlap
            ):
                degrees[left_id] += 1
                degrees[right_id] += 1
                if groups[left_id] is not groups[right_id]:
                    merged = groups[left_id] | groups[right_id]
                    groups |= dict.fromkeys(merged, merged)
    return sorted(
        (doc_id, len(shingles[doc_id]), min(groups[doc_id]), degrees[doc_id])
        for doc_id in shingles
    )


def edited(rng, words, n_edits, vocab_size=5000):
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = random_words(
            rng, rng.randrange(2), vocab_size
        )
    return words


def make_adversarial_corpus():
    """Build a corpus with a dense cluster, an edit chain, templated pairs, a tiny vocabulary and threshold edge cases."""
    rng = random.Random(0)
    cluster_base = random_words(rng, 120)
    template = random_words(rng, 60)
    chain = [random_words(rng, 80)]
    for _ in range(25):
        chain.append(edited(rng, chain[-1], 1))
    word_lists = [
        *chain,
        *(edited(rng, cluster_base, rng.randrange(5)) for _ in range(150)),
    ]
    for _ in range(40):
        templated_words = template + random_words(rng, rng.randrange(60))
        word_lists += [templated_words, edited(rng, templated_words, rng.randrange(4))]
    word_lists += [random_words(rng, rng.randrange(40), 2) for _ in range(80)]
    word_lists += [[f"n{index}" for index in range(length)] for length in range(1, 25)]
    long_text = random_words(rng, 30_000)
    word_lists += [
        long_text,
        edited(rng, long_text, 100),
        long_text[:15_000] + random_words(rng, 15_000),
    ]
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
    ]
    return dict(zip(rng.sample(range(-(2**62), 2**62, 2**50), len(texts)), texts))


@pytest.mark.parametrize(("width", "percent", "tile_sets"), [(3, 90, 16), (5, 50, 512)])
def test_groups_and_degrees_match_brute_force(
    spark, as_if_large, monkeypatch, width, percent, tile_sets
):
    monkeypatch.setattr(batches, "_SLICE_BYTES", 5000)
    texts = make_adversarial_corpus()
    docs = create_df(spark, "doc_id bigint, text string", list(texts.items()))
    groups = group_near_duplicates(docs, width, percent / 100, tile_sets)
    assert sorted(groups.collect()) == brute_force_groups(texts, width, percent)


def test_prefix_extends_while_tokens_are_rare():
    tokens = np.arange(100)
    threshold = Fraction(9, 10)
    for n_rare_tokens, expected_overlap in [(11, 1), (14, 4)]:
        prefix, min_overlap, _ = choose_prefix(
            tokens, np.where(tokens < n_rare_tokens, 2, 10_000), 100, threshold
        )
        assert (list(prefix), min_overlap) == (
            list(range(n_rare_tokens)),
            expected_overlap,
        )


def test_sample_corpus_groups_match_brute_force(spark, sample_store):
    texts = {doc["doc_id"]: doc["text"] for doc in read_sample_rows(sample_store)}
    assert sorted(
        near_duplicate_groups(spark, sample_store).collect()
    ) == brute_force_groups(texts, 3, 90)


def test_deduplication_keeps_one_row_per_group(spark):
    text = " ".join(random_words(random.Random(1), 100))
    expected = [
        (1, text, "a"),
        (4, None, "d"),
        (5, "", "e"),
        (None, text, "f"),
        (None, text, "f"),
        (6, "alone", "g"),
    ]
    duplicates = [
        (1, text, "a"),
        (2, text.upper(), "b"),
        (3, f"{text} and more", "c"),
        (6, "alone", "g"),
    ]
    result = deduplicate_near_duplicates(
        create_df(
            spark, "doc_id bigint, text string, rank string", expected + duplicates
        )
    )
    assert sorted(map(tuple, result.collect()), key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()
