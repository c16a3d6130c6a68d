"""End-to-end tests for the corpus pipeline, running each stage on the previous stage's output."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, create_df, read_sample_rows, split_words
from tunetally.llm import bpe
from tunetally.llm.tables import read_table, stored

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
FOOTER = "Thanks for reading, and see you soon."
ORIGINAL, NEAR_COPY, JUNK = 10_000, 10_001, 10_002


@pytest.fixture(scope="module")
def outputs(spark, sample_store):
    """Return the input rows and each stage's output for the sample corpus plus synthetic and edge-case documents."""
    sample = read_sample_rows(sample_store)
    rng = random.Random(0)
    vocabulary = [
        word
        for doc in sample[:50]
        for word in split_words(doc["text"])
        if word.isalpha() and word.islower()
    ]

    def make_text():
        return "\n".join(
            " ".join(rng.choices(vocabulary, k=10)).capitalize() + "."
            for _ in range(30)
        )

    text = make_text()
    extra_docs = [
        (ORIGINAL, text, "a"),
        (ORIGINAL, text, "a"),
        (NEAR_COPY, f"{text} More.", "b"),
        (None, make_text(), "a"),
    ]
    extra_docs += [
        (JUNK, make_text().replace(" ", "### "), "a"),
        *((20_000 + n, edge_case, "a") for n, edge_case in enumerate(EDGE_CASE_TEXTS)),
    ]
    extra_docs += [(30_000 + n, f"{make_text()}\n{FOOTER}", None) for n in range(5)]
    rows = [
        *(tuple(doc.values()) for doc in sample),
        *((doc_id, text, None, source, None) for doc_id, text, source in extra_docs),
    ]
    stage_dfs = [
        create_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(
            dict.fromkeys(["row", "kept", "n_lines"], F.lit("mine"))
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], sample_store)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    return [
        df.collect()
        for df in (*stage_dfs[:-1], bpe.decode(stage_dfs[-1], bpe.load_ranks()))
    ]


def test_quality_filter_drops_low_quality_documents(outputs):
    retained_ids = {row.doc_id for row in outputs[1]}
    assert {ORIGINAL, NEAR_COPY, None, 30_000} <= retained_ids and not {
        JUNK,
        20_000,
        20_001,
    } & retained_ids
    assert set(outputs[1]) <= set(outputs[0]) and len(outputs[1]) > 0.75 * len(
        outputs[0]
    )


def test_removes_boilerplate_and_updates_n_chars(outputs):
    assert len(outputs[2]) == len(outputs[1])
    assert all(
        FOOTER not in row.text and row.n_chars == len(row.text) for row in outputs[2]
    )


def test_deduplication_keeps_one_document_per_cluster(outputs):
    id_counts = Counter(row.doc_id for row in outputs[3])
    assert (id_counts[ORIGINAL], id_counts[NEAR_COPY], id_counts[None]) == (1, 0, 1)
    assert set(outputs[3]) <= set(outputs[2]) and len(outputs[3]) > 0.8 * len(
        outputs[2]
    )


def test_mixing_increases_word_count_by_50_percent(outputs):
    before, after = (
        sum(len(split_words(row.text)) for row in rows) for rows in outputs[3:5]
    )
    assert after == pytest.approx(
        1.5 * before, abs=len({row.source for row in outputs[3]})
    )
    assert max(Counter(row.doc_id for row in outputs[4]).values()) == 2


def test_tokenization_round_trips(outputs):
    assert Counter(
        (row.doc_id, row.decoded.decode(), row.row) for row in outputs[5]
    ) == Counter((row.doc_id, row.text, "mine") for row in outputs[4])


def test_empty_corpus(spark, sample_store, tmp_path):
    for table in ("documents", "labels"):
        read_table(spark, sample_store, table).limit(0).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
