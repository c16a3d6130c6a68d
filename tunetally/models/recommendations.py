"""Top-k track recommendations for each buyer.

Tracks belong to categories (the ``shelf`` column): one for the whole store, one per genre and one per artist. In each
category, a track's score is the buyer's purchase count there times the track's weighted share of that category's
purchases. Its final score is the maximum over its categories. The ranking within a category is the same for every
buyer, so the exact top k comes from the top of their categories, without a cross join against the whole catalogue.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetally.functions.dates import truncate_to_day
from tunetally.functions.money import safe_divide
from tunetally.operators.joins import lookup_join, union_by_name
from tunetally.operators.ordered import Ordered
from tunetally.operators.ranking import top_k_per_group
from tunetally.operators.skew import HotKeys
from tunetally.operators.tasks import small_tasks
from tunetally.reports.measures import dated_purchases
from tunetally.scratch import materialize
from tunetally.sources.store import Source, Store

CUTOFF = "2026-07-01"

# Weight of a past purchase in each category type. Chosen by grid search over genre weights 0.5, 1 and 2 and artist
# weights 0.1, 0.3 and 1 to maximize hits in the six months before the cutoff, training on earlier purchases.
CATEGORY_WEIGHTS = {"store": 1.0, "genre_id": 0.5, "artist_id": 0.3}
BEST_SELLERS_ONLY = {"store": 1.0}

# Buyers are joined to pages of this many ranked tracks rather than to individual tracks. Most need only the first page.
_PAGE_SIZE = 32


def recommend_tracks(
    spark: SparkSession,
    source: Source,
    cutoff: str = CUTOFF,
    k: int = 10,
    weights: Mapping[str, float] = CATEGORY_WEIGHTS,
) -> DataFrame:
    """Return each buyer's top ``k`` tracks among those that only other buyers purchased before the ``cutoff`` date."""
    store = Store(spark, source)
    with small_tasks(spark, store["invoice_lines"]):
        return materialize(
            _rank_recommendations(
                _get_purchases(store, truncate_to_day("invoice_date") < cutoff),
                store,
                k,
                weights,
            )
        )


def recommendation_hit_rates(
    spark: SparkSession,
    source: Source,
    cutoff: str = CUTOFF,
    k: int = 10,
    weights: Mapping[str, float] = CATEGORY_WEIGHTS,
    until: str | None = None,
) -> DataFrame:
    """Compute hit rates on purchases from ``cutoff`` onward for personalized and best-seller recommendations.

    To tune ``weights`` without leaking the test period, pass an earlier cutoff and end validation at ``until``.
    """
    store = Store(spark, source)
    is_before_end = (
        F.lit(True) if until is None else truncate_to_day("invoice_date") < until
    )

    def evaluate(method: str, weights: Mapping[str, float]) -> DataFrame:
        recommendations = _rank_recommendations(history, store, k, weights).join(
            holdout, ["customer_id", "track_id"], "left"
        )
        return recommendations.agg(
            F.lit(method).alias("method"),
            F.count("*").alias("offer_count"),
            F.count("is_hit").alias("hit_count"),
            safe_divide(F.count("is_hit"), F.count("*")).alias("hit_rate"),
        )

    with small_tasks(spark, store["invoice_lines"]):
        history = _get_purchases(store, truncate_to_day("invoice_date") < cutoff)
        holdout = _get_purchases(
            store, (truncate_to_day("invoice_date") >= cutoff) & is_before_end
        ).withColumn("is_hit", F.lit(True))
        return union_by_name(
            map(
                materialize,
                [
                    evaluate("personal", weights),
                    evaluate("best_sellers", BEST_SELLERS_ONLY),
                ],
            )
        )


def _get_purchases(store: Store, period_filter: Column) -> DataFrame:
    """Return the distinct (buyer, track) pairs for sales matching ``period_filter``, excluding unknown tracks."""
    lines = store["invoice_lines"]
    invoices = (
        dated_purchases(store).where(period_filter).select("invoice_id", "customer_id")
    )
    sales = lookup_join(
        lines.where(F.col("quantity") > 0),
        store["tracks"].select("track_id"),
        "track_id",
        "left_semi",
    )
    return materialize(
        lookup_join(sales, invoices, "invoice_id", skew_of=lines)
        .select("customer_id", "track_id")
        .distinct()
    )


def _rank_recommendations(
    history: DataFrame, store: Store, k: int, weights: Mapping[str, float]
) -> DataFrame:
    tracks = lookup_join(
        store["tracks"], store["albums"], "album_id", "left"
    ).withColumn("store", F.lit(0))
    categories = [
        _weighted_category(category_col, weight)
        for category_col, weight in weights.items()
    ]
    buyer_counts = (
        history.groupBy("track_id")
        .agg(F.count("*").alias("buyers"))
        .join(tracks, "track_id")
    )
    track_categories = materialize(
        buyer_counts.select(
            "track_id", "buyers", F.inline(F.array_compact(F.array(categories)))
        )
    )
    pages = materialize(_paginate_rankings(track_categories))
    affinities = lookup_join(
        history, track_categories.select("track_id", "shelf"), "track_id"
    ).groupBy("customer_id", "shelf")
    affinities = materialize(affinities.agg(F.count("*").alias("owned")))

    unowned = _best_unowned_candidates(_candidates(affinities, pages, k), history)
    recommendations = top_k_per_group(
        unowned, ["customer_id"], "score", k, ties=["track_id"], rank="offer_rank"
    )
    return recommendations.select("customer_id", "offer_rank", "track_id", "score")


def _weighted_category(category_col: str, weight: float) -> Column:
    """Build a struct of a track's category key and weight, or null if ``category_col`` is null."""
    category = F.struct(
        F.xxhash64(F.lit(category_col), category_col).alias("shelf"),
        F.lit(weight).alias("weight"),
    )
    return F.when(F.col(category_col).isNotNull(), category)


def _paginate_rankings(track_categories: DataFrame) -> DataFrame:
    """Rank each category's tracks by descending buyer count and split the ranking into pages of ``entries``.

    Each entry holds a rank (``place``), a ``track_id`` and the track's weighted popularity (``appeal``).
    """
    df = track_categories.withColumn("descending", F.negative("buyers"))
    ranked = (
        Ordered.by(df, ["descending", "track_id"], within="shelf")
        .running(place=F.lit(1))
        .rows()
    )
    totals = track_categories.groupBy("shelf").agg(F.sum("buyers").alias("all_buyers"))
    popularity = F.col("weight") * F.col("buyers") / F.col("all_buyers")
    entry = F.struct("place", "track_id", popularity.alias("appeal"))
    pages = lookup_join(ranked, totals, "shelf", skew_of=track_categories).groupBy(
        _page_key(F.col("place")).alias("page")
    )
    return pages.agg(F.sort_array(F.collect_list(entry)).alias("entries"))


def _candidates(affinities: DataFrame, pages: DataFrame, k: int) -> DataFrame:
    """Generate scored candidates guaranteed to include each buyer's top ``k`` unowned tracks.

    The top ``owned + k`` tracks of a category include at least ``k`` that the buyer does not own, so the rest can be
    skipped. The score at that rank is also a lower bound used to prune candidates in all of the buyer's categories.
    """
    max_rank = F.col("owned") + k
    last_entry = F.get("entries", ((max_rank - 1) % _PAGE_SIZE).cast("int"))
    last_pages = lookup_join(
        affinities.withColumn("page", _page_key(max_rank)), pages, "page"
    )
    lower_bounds = last_pages.groupBy("customer_id").agg(
        F.max(F.col("owned") * last_entry["appeal"]).alias("floor")
    )

    def explode_pages(df: DataFrame) -> DataFrame:
        page_starts = df.withColumn(
            "start", F.explode(F.sequence(F.lit(1), max_rank, F.lit(_PAGE_SIZE)))
        )
        return page_starts.withColumn("page", _page_key(F.col("start")))

    required_pages = explode_pages(
        lookup_join(affinities, lower_bounds, "customer_id", "left")
    )
    entries = lookup_join(
        required_pages, pages, "page", skew_of=explode_pages(affinities)
    ).select("*", F.inline("entries"))
    scored = entries.withColumn("score", F.col("owned") * F.col("appeal"))
    return scored.where(
        (F.col("place") <= max_rank)
        & (F.col("score") >= F.coalesce("floor", F.lit(0.0)))
    )


def _best_unowned_candidates(candidates: DataFrame, history: DataFrame) -> DataFrame:
    """Deduplicate candidates, keeping the highest score, and drop tracks the buyer already owns.

    A typical buyer's rows go to one partition, where the top k can be taken locally. Hot keys are salted by track.
    """
    salt = F.when(
        HotKeys(history, "customer_id").include("customer_id"), F.col("track_id")
    )
    salted = union_by_name(
        [candidates.select("customer_id", "track_id", "score"), history]
    ).withColumn("lane", salt)
    grouped = salted.repartition("customer_id", "lane").groupBy(
        "customer_id", "lane", "track_id"
    )
    scored = grouped.agg(
        F.max("score").alias("score"),
        F.bool_or(F.col("score").isNull()).alias("is_owned"),
    )
    return scored.where(~F.col("is_owned"))


def _page_key(rank: Column) -> Column:
    return F.xxhash64("shelf", F.floor((rank - 1) / _PAGE_SIZE))
