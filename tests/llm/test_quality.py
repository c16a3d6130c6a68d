"""Test quality statistics against a reference implementation and predictions against held-out labels."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    create_df,
    read_sample_rows,
    split_words,
)
from tunetally.llm.audits import quality_verdicts
from tunetally.llm.isolation_forest import IsolationForest
from tunetally.llm.quality import (
    count_statistics,
    drop_low_quality,
    classify_quality,
    sample_training_rows,
)
from tunetally.llm.tables import read_table

LABELS_SCHEMA = "doc_id bigint, quality int"


def reference_statistics(text):
    words = split_words(text)
    lines = (text or "").split("\n")
    ngram_starts = {}
    for start in range(len(words) - 7):
        ngram_starts.setdefault(tuple(words[start : start + 8]), []).append(start)
    repeated_positions = {
        start + n
        for starts in ngram_starts.values()
        if len(starts) > 1
        for start in starts
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(
            bool(split_words(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        len(repeated_positions),
    )


def make_distinct_words(count, prefix="w"):
    return " ".join(f"{prefix}{i}" for i in range(count))


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            ["a ", "a a a a a ", "b\n", "\n", "#é ", "\r\n", "😀", "\x1c", "<|>\t"]
        ),
        max_size=40,
    )
)
def test_statistics_match_reference(fragments):
    assert count_statistics("".join(fragments))[:5] == reference_statistics(
        "".join(fragments)
    )


def test_isolation_forest_scores_outliers_higher():
    points = np.random.default_rng(1).normal(size=(500, 3))
    forest = IsolationForest.fit(points, trees=100, points_per_tree=64, seed=0)
    assert forest.score(np.full((1, 3), 6.0))[0] > forest.score(points).max()
    assert np.median(forest.score(points)) < 0.5


def test_isolation_forest_gives_identical_points_neutral_score():
    forest = IsolationForest.fit(np.ones((5, 2)), trees=3, points_per_tree=64, seed=0)
    assert np.allclose(forest.score(np.ones((1, 2))), 0.5)


@pytest.mark.parametrize(
    ("rows", "size"), [(0, 5), (30, 50), (50_000, 1), (50_000, 400)]
)
def test_training_sample_matches_global_sort_by_hash(spark, rows, size):
    labelled_df = spark.range(rows, numPartitions=7).toDF("doc_id")
    expected = labelled_df.orderBy(F.xxhash64(F.lit(3), "doc_id")).limit(size)
    assert (
        sample_training_rows(labelled_df, size, seed=3).collect() == expected.collect()
    )


def test_sample_corpus_statistics_match_reference(spark, sample_store):
    results_by_id = collect_by_key(quality_verdicts(spark, sample_store))
    for doc in read_sample_rows(sample_store):
        row = results_by_id.pop(doc["doc_id"])
        assert row[1:6] == reference_statistics(doc["text"])
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    assert not results_by_id


def test_quality_filter_generalizes_to_held_out_documents(spark, sample_store):
    docs = read_table(spark, sample_store, "documents").withColumns(
        {"kept": F.lit("mine"), "n_words": F.lit(-1)}
    )
    retained = drop_low_quality(
        docs, read_table(spark, sample_store, "labels").where("doc_id % 2 = 0")
    )
    assert retained.columns == docs.columns
    retained = collect_by_key(retained)
    assert {(row.kept, row.n_words) for row in retained.values()} == {("mine", -1)}

    statistics = {
        doc["doc_id"]: reference_statistics(doc["text"])
        for doc in read_sample_rows(sample_store)
    }
    predictions_by_label = {0: [], 1: []}
    for label in read_sample_rows(sample_store, "labels"):
        n_words, *_, n_repeat_words = statistics[label["doc_id"]]
        if (
            label["doc_id"] % 2
            and n_words >= 20
            and 100 * n_repeat_words <= 30 * n_words
        ):
            predictions_by_label[label["quality"]].append(label["doc_id"] in retained)
    assert np.mean(predictions_by_label[1]) >= 0.98
    assert np.mean(predictions_by_label[0]) <= 0.15


def test_edge_cases_fall_back_to_base_rules_without_usable_labels(spark):
    repeated_phrase = f"{make_distinct_words(9, 'r')} " * 2
    texts = [
        *EDGE_CASE_TEXTS,
        make_distinct_words(19),
        make_distinct_words(20),
        repeated_phrase + make_distinct_words(42),
        repeated_phrase + make_distinct_words(41),
    ]
    rows = [*enumerate(texts), (None, make_distinct_words(30)), (0, None)]
    labels = create_df(
        spark, LABELS_SCHEMA, [(None, 0), (10, 1), (10, 1), (11, 1), (12, None)]
    )
    actual = classify_quality(
        create_df(spark, "doc_id bigint, text string", rows), labels
    ).collect()
    expected = [(doc_id, *reference_statistics(text)) for doc_id, text in rows]
    assert sorted((row[:6] for row in actual), key=str) == sorted(expected, key=str)
    assert {row.doc_id for row in actual if row.kept} == {10, 11, None}


def test_empty_tables(spark):
    assert classify_quality(
        documents(spark, []), create_df(spark, LABELS_SCHEMA, [])
    ).isEmpty()
