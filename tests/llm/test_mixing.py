"""Test source mixing against targets computed by a pure-Python reference implementation."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.helpers import LARGE_DATA_CONF, settings
from tests.llm.corpora import collect_by_key, create_df, read_sample_rows, split_words
from tunetally.llm.audits import mix_usage
from tunetally.llm.mixing import mix_sources, permute_index, assign_cyclic_weights

DOCS_SCHEMA = "doc_id bigint, source string, text string, size string"
WEIGHTS = {
    "hot": 3.0,
    "small": 5.0,
    "": 1.0,
    None: 1.0,
    "zero": 0.0,
    "empty": 1.0,
    "absent": 9.0,
}


def reference_targets(sizes, weights, budget=1.5):
    remaining, targets = budget * sum(sizes.values()), dict.fromkeys(sizes, 0)
    active_sources = {source for source in sizes if weights.get(source)}
    while active_sources:
        shares = {
            source: remaining * weights[source] / sum(map(weights.get, active_sources))
            for source in active_sources
        }
        capped = {
            source: 2 * sizes[source]
            for source in active_sources
            if shares[source] > 2 * sizes[source]
        }
        targets |= capped or shares
        remaining, active_sources = (
            remaining - sum(capped.values()),
            active_sources - (capped or shares).keys(),
        )
    return targets


def get_source_sizes(pairs):
    sizes = Counter()
    for source, text in pairs:
        sizes[source] += len(split_words(text))
    return sizes


@pytest.fixture(scope="module")
def rows():
    """Build rows whose words encode their row index and position, so output can be traced back to the input."""
    rng = random.Random(0)
    sources = ["hot"] * 1500 + ["small"] * 3 + ["", None] * 600 + ["zero", "unweighted"]
    lengths = [5000, *(rng.randrange(12) for _ in sources[1:])]
    texts = [
        "\n".join(f"{index}.{position}" for position in range(length))
        for index, length in enumerate(lengths)
    ]
    base_rows = [
        (index % 2000 or None, source, text, "mine")
        for index, (source, text) in enumerate(zip(sources, texts))
    ]
    return [
        *base_rows,
        (1, "empty", None, "mine"),
        (2, "empty", " ", "mine"),
        *[(3, "small", "said twice", "mine")] * 2,
    ]


def mixed(spark, docs):
    weights = create_df(spark, "source string, weight double", list(WEIGHTS.items()))
    return mix_sources(docs, weights, budget=1.2, block_words=16, shard_blocks=100)


@pytest.fixture(scope="module")
def mix(spark, rows):
    return mixed(spark, create_df(spark, DOCS_SCHEMA, rows))


@pytest.fixture(scope="module")
def blocks(spark, rows, mix):
    return sorted(mix.blocks(create_df(spark, DOCS_SCHEMA, rows)).collect())


def test_permutation_is_bijective_and_seed_dependent(spark):
    rows = [
        (size, seed, index)
        for size in (1, 2, 7, 256, 1000)
        for seed in (0, 1)
        for index in range(size)
    ]
    df = create_df(spark, "size bigint, seed int, index bigint", rows)
    permutations = defaultdict(list)
    for size, seed, permuted_index in df.select(
        "size", "seed", permute_index(*map(F.col, ["index", "size", "seed"]))
    ).collect():
        permutations[size, seed].append(permuted_index)
    assert all(
        sorted(permutation) == list(range(size))
        for (size, _), permutation in permutations.items()
    )
    assert permutations[1000, 0] != permutations[1000, 1]
    assert (
        200
        < sum(permuted_index < 500 for permuted_index in permutations[1000, 0][:500])
        < 300
    )


def test_sampled_word_counts_match_source_targets(rows, mix):
    sizes = get_source_sizes(row[1:3] for row in rows)
    targets = reference_targets(sizes, WEIGHTS, 1.2)
    sampled_counts = Counter()
    usage = mix.usage().collect()
    assert Counter((row.doc_id, row.source, row.size) for row in usage) == Counter(
        (doc_id, source, len(split_words(text))) for doc_id, source, text, _ in rows
    )
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken <= 2 * row.size
        sampled_counts[row.source] += row.taken
    assert all(
        abs(sampled_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )


def test_shards_are_full_and_shuffled_and_exhaust_a_source_before_repeating(blocks):
    assert [(block.shard, block.slot) for block in blocks] == [
        divmod(index, 100) for index in range(len(blocks))
    ]
    assert all(len(split_words(block.text)) == block.n_words <= 16 for block in blocks)
    assert (
        max(Counter(block.source for block in blocks if block.n_words < 16).values())
        <= 2
    )

    hot_blocks = [block for block in blocks if block.source == "hot"]
    *shard_counts, _ = Counter(block.shard for block in hot_blocks).values()
    assert len(set(shard_counts)) > 1 and all(
        abs(count - 100 * len(hot_blocks) / len(blocks)) < 20 for count in shard_counts
    )
    words = [word for block in hot_blocks for word in split_words(block.text)]
    epoch_size = len(set(words))
    assert len(set(words[:epoch_size])) == epoch_size < len(words)


def test_documents_and_blocks_have_same_words_regardless_of_partitioning(
    spark, rows, blocks
):
    with settings(spark, {**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": "3"}):
        docs = create_df(spark, DOCS_SCHEMA, rows[::-1]).repartition(5)
        result = mixed(spark, docs).documents(docs)
        assert result.columns == docs.columns
        result = result.collect()
    assert {row["size"] for row in result} == {"mine"}
    doc_word_counts, block_word_counts = (
        Counter(split_words(" ".join(row.text for row in output)))
        for output in (result, blocks)
    )
    assert doc_word_counts == block_word_counts and block_word_counts["twice"] == 4


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = create_df(
        spark,
        "source string",
        [(source,) for source in (None, "😀", "a", "a", "ｚ", "B", "")],
    )
    assert dict(assign_cyclic_weights(docs).collect()) == {
        "": 3,
        "B": 1,
        "a": 2,
        "ｚ": 3,
        "😀": 1,
        None: 2,
    }


def test_sample_corpus_meets_source_targets(spark, sample_store):
    sizes = get_source_sizes(
        (doc["source"], doc["text"]) for doc in read_sample_rows(sample_store)
    )
    targets = reference_targets(
        sizes,
        {source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted(sizes))},
    )
    usage = collect_by_key(mix_usage(spark, sample_store)).values()
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in usage if row.source == source) - target) <= 0.5
        )


def test_empty_table(spark):
    docs = create_df(spark, DOCS_SCHEMA, [])
    assert mix_sources(docs, assign_cyclic_weights(docs)).usage().isEmpty()
