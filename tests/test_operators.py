"""Compare skew-resistant operators with native Spark or brute force on inputs that exercise rare code paths."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, collect_rows, run_sql
from tunetally.expected import read_sql
from tunetally.operators.components import connected_components
from tunetally.operators.cooccurrence import frequent_pairs
from tunetally.operators.edit_distance import edit_distance_join
from tunetally.operators.hierarchy import roll_up
from tunetally.operators.joins import lookup_join, tiled_join
from tunetally.operators.ordered import Ordered
from tunetally.operators.ranking import balanced_sort, top_k_joined
from tunetally.operators.set_similarity import similar_sets
from tunetally.operators.skew import HotKeys
from tunetally.quality.accounts import match_similar_customers
from tunetally.reports.playlists import playlist_track_centrality

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def facts(spark):
    """Return 30,000 skewed rows: a third have key 7 and a fifth have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 10 >= 3, F.col("id") % 997)
    return spark.range(30_000, numPartitions=8).select("id", key.alias("key"))


def max_partition_share(df) -> float:
    sizes = [
        size
        for _, size in collect_rows(
            df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
        )
    ]
    return max(sizes) / sum(sizes)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[j - 1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def find_pairs_within_distance(rows, max_distance: int) -> list[tuple]:
    blocks = defaultdict(list)
    for row_id, blocking_key, text in sorted(rows):
        blocks[blocking_key].append((row_id, text))
    pairs = (pair for members in blocks.values() for pair in combinations(members, 2))
    distances = (
        (a, b, edit_distance(x, y))
        for (a, x), (b, y) in pairs
        if abs(len(x) - len(y)) <= max_distance
    )
    return [pair for pair in distances if pair[2] <= max_distance]


def test_detects_hot_keys_including_null(facts):
    assert set(HotKeys(facts, "key").values) == {7, None}
    assert not HotKeys(facts, "id").values
    assert not HotKeys(facts.limit(0), "key").values


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_native_join(spark, facts, how):
    dimension = spark.range(1000).select(
        (F.col("id") % 500).alias("key"), F.col("id").alias("value")
    )
    assert_same_rows(
        collect_rows(lookup_join(facts, dimension, "key", how)),
        collect_rows(facts.join(dimension, "key", how)),
    )


def test_lookup_join_distributes_duplicate_rows_across_partitions(spark):
    duplicates = spark.range(30_000, numPartitions=8).select(
        (F.col("id") / 30_000).cast("long").alias("key")
    )
    dimension = spark.range(10).toDF("key")
    assert max_partition_share(duplicates.join(dimension, "key")) == 1
    assert max_partition_share(lookup_join(duplicates, dimension, "key")) < 0.5


def test_lookup_join_rejects_join_types_incompatible_with_salting(facts):
    with pytest.raises(ValueError, match="full"):
        lookup_join(facts, facts, "key", "full")


def test_tiled_join_matches_native_join_and_distributes_hot_key(facts):
    left = facts.where("id < 900")
    right = facts.where("id < 600").toDF("other", "key")
    joined = tiled_join(left, right, "key", tile=20)
    assert_same_rows(collect_rows(joined), collect_rows(left.join(right, "key")))
    assert max_partition_share(joined) < 0.25


@pytest.mark.parametrize("shortlist", [5, 100, 1000])
def test_top_k_joined_is_exact_regardless_of_candidate_limit(spark, facts, shortlist):
    even_ids = spark.range(0, 30_000, 2)
    names = spark.range(500, 600).select(
        F.col("id").alias("key"), F.hex("id").alias("name")
    )
    top_k = top_k_joined(
        facts, {"id": even_ids, "key": names}, "id", 10, ties=[], shortlist=shortlist
    )
    assert collect_rows(top_k) == collect_rows(
        facts.join(even_ids, "id").join(names, "key").orderBy(F.desc("id")).limit(10)
    )


def test_balanced_sort_distributes_duplicate_keys_across_partitions(facts):
    sorted_df = balanced_sort(facts.select("key"), ["key"])
    assert collect_rows(sorted_df) == collect_rows(facts.select("key").orderBy("key"))
    assert max(sorted_df.rdd.glom().map(len).collect()) < 7000


@pytest.mark.parametrize("within", [None, "key"])
def test_ordered_operations_match_window_functions(facts, within):
    df = facts.selectExpr(
        "*", "nullif(hash(id) % 5, 0) AS moment", "nullif(id % 7, 3) AS amount"
    )
    predicate = (F.col("id") % 1000 < 5) & ~F.col("moment").eqNullSafe(1)
    ordered = Ordered.by(df, ["moment", "id"], within)
    result = (
        ordered.running(total=F.col("amount"))
        .previous("before", "amount")
        .where(predicate)
        .following("after", "id")
    )

    window = Window.partitionBy(within or F.lit(0)).orderBy("moment", "id")
    total = F.sum(F.coalesce("amount", F.lit(0))).over(window)
    expected = df.withColumns(
        {"total": total, "before": F.lag(F.struct("amount")).over(window)}
    ).where(predicate)
    assert_same_rows(
        collect_rows(result.rows()),
        collect_rows(expected.withColumn("after", F.lead(F.struct("id")).over(window))),
    )
    assert (
        ordered.blocks.groupBy("_group", "_block")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 6000
    )


@pytest.mark.parametrize(
    ("min_baskets", "large_basket"), [(1, 3), (3, 0), (3, 6), (5, 6), (5, 100)]
)
def test_frequent_pairs_match_brute_force(spark, min_baskets, large_basket):
    rng = random.Random(min_baskets)
    baskets = [
        sorted(rng.sample(range(60), size))
        for size in [60, 45, 45, *rng.choices(range(1, 16), k=80)]
    ]
    support = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    lifts = [
        (a, b, n, n * len(baskets) / support[a] / support[b])
        for (a, b), n in pair_counts.items()
    ]
    expected = [pair for pair in lifts if pair[2] >= min_baskets]
    entries = spark.createDataFrame(
        [(n, item) for n, basket in enumerate(baskets) for item in basket], ["b", "i"]
    )
    assert_same_rows(
        collect_rows(frequent_pairs(entries, "b", "i", min_baskets, large_basket)),
        expected,
    )


def test_full_catalogue_basket_is_counted_without_enumerating_pairs(spark):
    large = spark.range(300_000).select(
        F.lit(-1).cast("long").alias("b"), F.col("id").alias("i")
    )
    singletons = spark.range(1_200_000).select(
        (F.col("id") + 10).alias("b"), F.col("id") % 300_000
    )
    small = spark.createDataFrame(
        [(basket, item) for basket in range(4) for item in (5, 6)], "b long, i long"
    )
    assert collect_rows(
        frequent_pairs(large.union(singletons).union(small), "b", "i", 5).drop("lift")
    ) == [(5, 6, 5)]


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(7, 10), Fraction(1)])
@pytest.mark.parametrize("exact", [False, True])
def test_similar_sets_match_brute_force(spark, threshold, exact):
    rng = random.Random(5)
    sets = [set(range(4000)), set(range(600, 4000)), set(range(10)), set(range(7))]
    sets += [{0, *rng.sample(range(80), rng.randint(1, 20))} for _ in range(40)]
    sets += [
        rng.choice(sets[2:]) ^ set(rng.sample(range(80), rng.randint(0, 4)))
        for _ in range(160)
    ]
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if min(len(x), len(y)) >= 3 and Fraction(len(x & y), len(x | y)) >= threshold
    ]
    entries = spark.createDataFrame(
        [(n, item) for n, items in enumerate(sets) for item in items], "s long, i long"
    )
    assert_same_rows(
        collect_rows(
            similar_sets(entries, "s", "i", threshold, min_size=3, exact=exact)
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("limit", "cuts", "crowd_size"),
    [
        (0, [3], 0),
        (1, [3], 0),
        (2, [3], 0),
        (2, [3], 100),
        (3, [3], 0),
        (2, [12], 0),
        (2, [3, 6, 12], 3),
    ],
)
def test_edit_distance_join_matches_brute_force(spark, limit, cuts, crowd_size):
    rng = random.Random(limit)
    alphabet = "ab é́😀"

    def add_typos(text: str) -> str:
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    originals = [
        "".join(rng.choices(alphabet, k=length))
        for length in [0, 1, 2, 3, 5, 6, 7, 11, 12, 13, 20, 41]
    ]
    rows = [
        (n, rng.choice("xxxy"), add_typos(rng.choice(originals))) for n in range(360)
    ]
    df = spark.createDataFrame(rows, "n long, code string, name string")
    result = edit_distance_join(df, "n", "code", "name", limit, cuts, crowd_size)
    assert_same_rows(collect_rows(result), find_pairs_within_distance(rows, limit))


@pytest.mark.parametrize("store", ["sample_store", "odd_store", "empty_store"])
def test_similar_customers_match_brute_force(spark, request, store):
    store_path = request.getfixturevalue(store)
    names_sql = """
        SELECT DISTINCT customer_id, postal_code, lower(trim(first_name, ' ') || ' ' || trim(last_name, ' '))
        FROM store_customers WHERE postal_code <> '' AND trim(first_name, ' ') <> '' AND trim(last_name, ' ') <> ''
    """
    assert_same_rows(
        collect_rows(match_similar_customers(spark, store_path)),
        find_pairs_within_distance(run_sql(names_sql, store_path), 2),
    )


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = list(range(1000, 2500))
    random.Random(1).shuffle(chain)
    edges = [
        *zip(chain, chain[1:]),
        *[(9000, leaf) for leaf in range(5000, 8000)],
        (1, 2),
        (2, -3),
        (-3, 1),
        (4, 4),
    ]
    expected = [(node, 1000) for node in chain] + [
        (node, 5000) for node in [9000, *range(5000, 8000)]
    ]
    result = connected_components(
        spark.createDataFrame(edges + edges[:5], "a long, b long")
    )
    assert_same_rows(collect_rows(result), [*expected, (1, -3), (2, -3), (-3, -3)])


@pytest.mark.parametrize("shape", ["chain", "ring", "tangle"])
def test_roll_up_matches_brute_force_ancestor_traversal(spark, shape):
    rng, size = random.Random(2), 150
    parents = {
        "chain": [None, *range(size - 1)],
        "ring": [*range(1, size), 70],
        "tangle": [
            rng.choice([None, 999, *[rng.randrange(size)] * 60])
            for _ in range(size - 3)
        ]
        + [148, 147, 149],
    }[shape]
    depths, totals = {}, Counter()
    for node in range(size):
        visited, current = [], node
        while current is not None and current < size and current not in visited:
            visited.append(current)
            current = parents[current]
        depths[node] = len(visited) - 1 if current is None else None
        totals.update(dict.fromkeys(visited, node))
    nodes = spark.createDataFrame(
        [(n, parent, n) for n, parent in enumerate(parents)],
        "n long, up long, amount long",
    )
    assert_same_rows(
        collect_rows(roll_up(nodes, "n", "up", ["amount"])),
        [(n, depths[n], totals[n]) for n in range(size)],
    )


def test_centrality_matches_pagerank_power_iteration_within_tolerance(spark, any_store):
    entries = np.array(
        run_sql(read_sql("reports", "playlist_entries"), any_store), dtype=np.int64
    ).reshape(-1, 2)
    _, playlists, sizes = np.unique(
        entries[:, 0], return_inverse=True, return_counts=True
    )
    track_ids, tracks, degrees = np.unique(
        entries[:, 1], return_inverse=True, return_counts=True
    )
    scores = np.ones(len(track_ids))
    for _ in range(200):
        scores = 0.15 + 0.85 * np.bincount(
            tracks,
            (np.bincount(playlists, (scores / degrees)[tracks]) / sizes)[playlists],
        )
    result = playlist_track_centrality(spark, any_store).orderBy("track_id").toPandas()
    assert list(result.track_id) == list(track_ids) and list(
        result.playlist_count
    ) == list(degrees)
    assert list(result.score) == pytest.approx(scores, rel=0.001)
    assert (
        result.score.sum() == pytest.approx(len(track_ids))
        and (result.score >= 0.15).all()
    )
