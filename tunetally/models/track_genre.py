"""Track genre prediction from the labels of related tracks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetally.functions.text import normalize_text
from tunetally.operators.joins import lookup_join
from tunetally.scratch import materialize
from tunetally.sources.store import Source, Store

# Keys that group related tracks, from most to least predictive.
_VOTING_KEYS = ("album_id", "artist_id", "lead_composer")


def predict_track_genre(spark: SparkSession, source: Source) -> DataFrame:
    """Return each track's known and predicted genre, to impute missing labels and flag suspect ones.

    Uses a plurality vote of the other labelled tracks on the album, falling back to the artist, the first composer
    and finally the whole catalogue. A track's own vote is always excluded, so predictions are leave-one-out.
    ``confidence`` is winning votes / (total votes + 1); the smoothing keeps a single vote from implying certainty.
    """
    store = Store(spark, source)
    labels = store["genres"].select(
        "genre_id", F.col("genre_id").alias("known_genre_id")
    )
    tracks = lookup_join(store["tracks"], store["albums"], "album_id", "left")
    tracks = lookup_join(tracks, labels, "genre_id", "left", skew_of=store["tracks"])
    lead_composer = F.nullif(
        normalize_text(F.regexp_extract("composer", "[^,/&]*", 0)), F.lit("")
    )
    tracks = tracks.withColumn("lead_composer", lead_composer)
    tracks = materialize(tracks.select("track_id", "known_genre_id", *_VOTING_KEYS))

    track_votes = tracks
    for key in _VOTING_KEYS:
        group_votes = _count_genre_votes(tracks, key).toDF(key, f"{key}_poll")
        track_votes = lookup_join(track_votes, group_votes, key, "left", skew_of=tracks)
    track_votes = track_votes.withColumn(
        "catalogue_poll", _count_genre_votes(tracks).scalar()
    )
    own_votes = F.col("known_genre_id").isNotNull().cast("int")
    vote_cols = [F.col(f"{level}_poll") for level in (*_VOTING_KEYS, "catalogue")]
    track_votes = track_votes.withColumn(
        "poll",
        F.coalesce(*[F.when(col["votes"] > own_votes, col) for col in vote_cols]),
    )
    track_votes = track_votes.withColumn(
        "winner", F.array_min(F.transform("poll.leading", _exclude_own_vote))
    )
    return track_votes.select(
        "track_id",
        "known_genre_id",
        F.col("winner.genre_id").alias("predicted_genre_id"),
        (-F.col("winner.minus_votes") / (F.col("poll.votes") - own_votes + 1)).alias(
            "confidence"
        ),
    )


def _count_genre_votes(tracks: DataFrame, *group_keys: str) -> DataFrame:
    """Return each group's vote count and top two genres. Excluding one vote cannot make a third genre win."""
    votes = (
        tracks.where(F.col("known_genre_id").isNotNull())
        .groupBy(*group_keys, "known_genre_id")
        .count()
    )
    genre_votes = F.struct(
        F.negative("count").alias("minus_votes"),
        F.col("known_genre_id").alias("genre_id"),
    )
    top_genres = F.slice(F.sort_array(F.collect_list(genre_votes)), 1, 2)
    return votes.groupBy(*group_keys).agg(
        F.struct(F.sum("count").alias("votes"), top_genres.alias("leading")).alias(
            "poll"
        )
    )


def _exclude_own_vote(standing: Column) -> Column:
    own_vote = standing["genre_id"].eqNullSafe(F.col("known_genre_id")).cast("int")
    return standing.withField("minus_votes", standing["minus_votes"] + own_vote)
