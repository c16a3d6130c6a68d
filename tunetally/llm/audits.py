"""Audits that run each operator on a full corpus table and report one flat row per document.

Large outputs are reported as SHA-256 digests, so runs and corpora are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetally.llm import bpe, chat, pii
from tunetally.llm.boilerplate import (
    drop_boilerplate,
    extract_host,
    extract_visible_text,
)
from tunetally.llm.expressions import or_empty, words
from tunetally.llm.fingerprints import estimate_jaccard, with_fingerprints
from tunetally.llm.licenses import scan_licenses
from tunetally.llm.mixing import mix_sources, assign_cyclic_weights
from tunetally.llm.near_duplicates import group_near_duplicates
from tunetally.llm.passages import remove_repeated_passages
from tunetally.llm.quality import classify_quality
from tunetally.llm.tables import read_table, read_texts

# Notices whose exact matches are also counted separately in the license audit.
BASE_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality metrics, whether it fails a fixed rule, and whether it is kept."""
    classified = classify_quality(
        read_texts(spark, source), read_table(spark, source, "labels")
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return classified.select(
        "doc_id", *metric_columns, "base_failed", "kept", "anomaly_score"
    )


def license_findings(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's license labels and best match score, counting exact base notice matches separately."""
    scanned = scan_licenses(read_texts(spark, source).select("doc_id", "text"))
    base_matches = F.filter(
        "notices",
        lambda notice: (notice["edits"] == 0) & notice["phrase"].isin(*BASE_NOTICES),
    )
    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        _count("base").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        _listed("base.label").alias("base_labels"),
        _listed("notices.label").alias("labels"),
        F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"),
        _format_spans("notices", "label").alias("spans"),
    )


def token_digests(
    spark: SparkSession, source: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded bytes."""
    ranks = bpe.load_ranks(rank_file)
    decoded = bpe.decode(
        bpe.encode(read_texts(spark, source).select("doc_id", "text"), ranks), ranks
    )
    return decoded.select(
        "doc_id",
        _count("token_ids").alias("n_tokens"),
        F.sha2(_join_numbers("token_ids"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_findings(spark: SparkSession, source: str) -> DataFrame:
    """Return all PII spans per document, plus counts by kind and a digest of the unobfuscated matches."""
    scanned = pii.find_pii(read_texts(spark, source).select("doc_id", "text"))

    def count_matches(kind: str) -> Column:
        return _count(F.filter("plain", lambda span: span["kind"] == kind)).alias(
            f"n_{kind}"
        )

    return scanned.withColumn(
        "plain", F.filter("pii", lambda span: ~span["disguised"])
    ).select(
        "doc_id",
        *map(count_matches, pii.PII_KINDS),
        F.sha2(_format_spans("plain", "kind"), 256).alias("base_sha256"),
        _format_spans("pii", "kind").alias("spans"),
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Count the words removed from each document as duplicates of earlier documents, and hash the remaining words."""
    deduplicated = remove_repeated_passages(
        read_texts(spark, source).select("doc_id", "text")
    )
    text_digest = F.sha2(F.array_join(words("text"), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", text_digest.alias("kept_sha256")
    )


def pages_without_boilerplate(spark: SparkSession, source: str) -> DataFrame:
    """Extract each web page's visible text and remove its host's boilerplate lines."""
    pages = read_texts(spark, source, "pages")
    return drop_boilerplate(
        pages.select(
            "page_id",
            extract_host("url").alias("host"),
            extract_visible_text("html").alias("text"),
        )
    )


def mix_usage(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's word usage in a data mix whose source weights cycle through 3, 1 and 2."""
    docs = read_texts(spark, source)
    return mix_sources(docs, assign_cyclic_weights(docs)).usage()


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate group and match count, at 0.9 similarity over three-word shingles."""
    return group_near_duplicates(
        read_texts(spark, source), shingle_words=3, threshold=0.9
    )


def fingerprint_comparison(docs: DataFrame) -> DataFrame:
    """Estimate the similarity of ``text`` to ``edited_text`` and an unrelated ``next_text``, for threshold tuning."""
    columns = {"own": "text", "edited": "edited_text", "next": "next_text"}
    return with_fingerprints(docs.select("doc_id", *columns.values()), columns).select(
        "doc_id",
        F.length(or_empty("text")).cast("bigint").alias("n_chars"),
        F.sha2(or_empty("edited_text"), 256).alias("edited_sha256"),
        _join_numbers("own").alias("fingerprint"),
        _join_numbers("edited").alias("edited_fingerprint"),
        estimate_jaccard("own", "edited").alias("near_edited"),
        estimate_jaccard("own", "next").alias("near_next"),
    )


def chat_digests(messages: DataFrame) -> DataFrame:
    """Format plain-text messages, then hash each conversation's turns and loss text as parsed from the output alone."""
    chats = chat.format_chats(chat.with_text_parts(messages))
    loss_text = F.array_join(
        chat.extract_loss_texts(F.col("formatted"), F.col("loss_spans")), ""
    )
    parsed = chats.withColumns(
        {"turns": chat.parse_turns("formatted"), "trained": loss_text}
    )
    turn_texts = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        _count("turns").alias("n_turns"),
        F.sha2(F.array_join(turn_texts, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def _join_numbers(array_column: str) -> Column:
    return F.array_join(F.col(array_column).cast("array<string>"), ",")


def _count(items: Column | str) -> Column:
    return F.size(items).cast("bigint")


def _listed(labels: str) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def _format_spans(spans: str, field: str) -> Column:
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span[field], span["start"], span["end"]),
        ),
        ",",
    )
