"""Text quality filtering based on per-document statistics.

Two fixed rules reject texts that are too short or too repetitive. An isolation forest assigns an anomaly score to
the rest, and labelled documents calibrate the score threshold at which a text is classified as low quality.
"""

import logging
import math
import string
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetally.llm.batches import make_row_udf
from tunetally.llm.expressions import or_empty
from tunetally.llm.isolation_forest import IsolationForest
from tunetally.llm.tables import nest_columns, unnest_columns, stored

log = logging.getLogger(__name__)

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"

_SCORE_STEPS = 1000
# This margin keeps the probability of sampling too few rows below one in 10**20, for any sample size.
_OVERSAMPLE_ROWS = 100
# Isolation forest features. Only ratios are used, so length alone does not make a text anomalous.
_FEATURE_RATIOS = (
    ("word_chars", "n_words"),
    ("n_symbols", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_top_word", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_letters", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_punctuation", "word_chars"),
)

# Statistics for a batch of texts, keyed by statistic name.
Counts = Mapping[str, np.ndarray]


class TextStatistics(NamedTuple):
    """Counts for a single text. Words are split on ASCII whitespace and lines on line feeds."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int  # Non-blank lines that duplicate an earlier line.
    n_repeat_words: int  # Words covered by an n-gram that occurs more than once.
    n_lines: int
    n_letters: int
    n_capitals: int
    n_punctuation: int
    n_top_word: int  # Occurrences of the most frequent word.


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest and its rejection threshold. Without a forest, only the fixed rules apply."""

    forest: IsolationForest | None = None
    threshold: float = math.inf

    def scores(self, counts: Counts) -> np.ndarray:
        """Return the anomaly scores for a batch of texts."""
        features = _build_features(counts)
        return (
            np.zeros(len(features))
            if self.forest is None
            else self.forest.score(features)
        )

    def keeps(self, counts: Counts) -> np.ndarray:
        """Return a boolean mask of the texts in a batch that pass the quality filter."""
        return ~_violates_fixed_rules(counts) & (self.scores(counts) < self.threshold)

    def judge(self, statistics: DataFrame) -> DataFrame:
        """Add ``base_failed`` (a fixed rule rejects the text), ``anomaly_score`` and ``kept`` to text statistics."""
        score = _make_statistics_udf(self.scores, "double")(
            F.struct(*TextStatistics._fields)
        )
        scored = statistics.withColumns(
            {"base_failed": _violates_fixed_rules(statistics), "anomaly_score": score}
        )
        return scored.withColumn(
            "kept", ~F.col("base_failed") & (F.col("anomaly_score") < self.threshold)
        )


def classify_quality(
    docs: DataFrame, labels: DataFrame, **forest_options: int
) -> DataFrame:
    """Fit a model and return each row's ``doc_id``, the :class:`TextStatistics` of its full ``text`` and its prediction.

    Null or empty text has no words and is rejected. Duplicate rows get the same prediction, and rows with a null id
    are classified normally. Texts are read once and never shuffled. See :func:`fit_quality_model` for the labels.
    """
    statistics = stored(with_statistics(docs.select("doc_id", "text")).drop("text"))
    return fit_quality_model(statistics, labels, **forest_options).judge(statistics)


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, **forest_options: int
) -> DataFrame:
    """Return the rows :func:`classify_quality` keeps, unchanged. Fits on labelled texts, then filters in one scan."""
    labelled = docs.select("doc_id", "text").join(labels, "doc_id", "left_semi")
    model = fit_quality_model(with_statistics(labelled), labels, **forest_options)
    return docs.where(
        _make_statistics_udf(model.keeps, "boolean")(_compute_statistics("text"))
    )


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the :class:`TextStatistics` of ``text`` as columns."""
    return unnest_columns(
        nest_columns(docs, counts=_compute_statistics("text")),
        **{name: F.col("counts")[name] for name in TextStatistics._fields},
    )


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    training_rows: int = 8192,
    trees: int = 200,
    rows_per_tree: int = 32,
    seed: int = 0,
) -> QualityModel:
    """Fit a forest on at most ``training_rows`` labelled documents and calibrate its threshold on all of them.

    ``labels`` has ``doc_id`` and ``quality``: 1 for high quality and 0 for low. Labels containing a null are ignored,
    and a document with several labels takes the minimum. Documents that fail the fixed rules are excluded. Trees are
    kept small because low-quality documents form clusters, which cause masking in large trees. Calibration needs both
    classes; if either is missing, the model rejects nothing by score.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg((F.min("quality") == 0).alias("is_junk")).dropna()
    )
    eligible = statistics.select("doc_id", *TextStatistics._fields).where(
        ~_violates_fixed_rules(statistics)
    )
    deduplicated = eligible.groupBy("doc_id").agg(
        F.max(F.struct(*TextStatistics._fields)).alias("counts")
    )
    labelled = stored(
        deduplicated.join(doc_labels, "doc_id").select("doc_id", "is_junk", "counts.*")
    )
    sample = np.array(
        sample_training_rows(labelled, training_rows, seed)
        .select(*TextStatistics._fields)
        .collect()
    )
    if len(sample) < 2:
        log.warning(
            "Too few labelled documents for a forest; only the fixed quality rules apply"
        )
        return QualityModel()
    forest = IsolationForest.fit(
        _build_features(dict(zip(TextStatistics._fields, sample.T))),
        trees,
        rows_per_tree,
        seed,
    )
    return QualityModel(
        forest, _calibrate_threshold(QualityModel(forest).judge(labelled))
    )


def sample_training_rows(labelled: DataFrame, size: int, seed: int) -> DataFrame:
    """Return the ``size`` rows with the smallest ``doc_id`` hashes, in hash order. Ids must be unique.

    With a plain sort and limit, every task would return its own top ``size`` rows. Hashes are uniform, so a prefilter
    on the hash first cuts the total across all tasks to about twice ``size``, regardless of table size.
    """
    id_hash = F.xxhash64(F.lit(seed), "doc_id")
    fraction = (2 * size + _OVERSAMPLE_ROWS) / max(labelled.count(), 1)
    return (
        labelled.where(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash, "doc_id")
        .limit(size)
    )


def count_statistics(text: str) -> TextStatistics:
    """Compute the statistics for a single text."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    non_ascii = data.translate(None, bytes(range(128))).decode()

    def count_chars(characters: str) -> int:
        return len(data) - len(data.translate(None, characters.encode()))

    return TextStatistics(
        n_words=len(words),
        word_chars=len(text) - count_chars(string.whitespace),
        n_symbols=count_chars(SYMBOLS),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(words),
        n_lines=len(lines),
        n_letters=count_chars(string.ascii_letters) + sum(map(str.isalpha, non_ascii)),
        n_capitals=count_chars(string.ascii_uppercase)
        + sum(map(str.isupper, non_ascii)),
        n_punctuation=count_chars(string.punctuation),
        n_top_word=max(Counter(words).values(), default=0),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(REPEAT_WINDOW))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return REPEAT_WINDOW + int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum())


def _compute_statistics(text: str) -> Column:
    schema = ", ".join(f"{name} bigint" for name in TextStatistics._fields)
    # Mark the UDF nondeterministic so the optimizer does not evaluate it again in a downstream filter.
    return make_row_udf(count_statistics, schema).asNondeterministic()(or_empty(text))


def _violates_fixed_rules(counts: DataFrame | Counts) -> Column | np.ndarray:
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words
    )


def _build_features(counts: Counts) -> np.ndarray:
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator in _FEATURE_RATIOS
        ]
    )


def _make_statistics_udf(
    batch_func: Callable[[Counts], np.ndarray], result_type: str
) -> Callable[[Column], Column]:
    """Wrap ``batch_func`` in a vectorized Arrow UDF that takes a struct of statistics."""

    def apply(batch: pa.Array) -> pa.Array:
        return pa.array(
            batch_func(
                {name: batch.field(name).to_numpy() for name in TextStatistics._fields}
            )
        )

    return F.arrow_udf(apply, result_type)


def _calibrate_threshold(scored: DataFrame) -> float:
    """Return the threshold that misclassifies the fewest labelled documents, taking the middle one on ties."""
    histogram = scored.groupBy(
        F.floor(F.col("anomaly_score") * _SCORE_STEPS), F.col("is_junk").cast("int")
    ).count()
    good_counts, junk_counts = counts = np.zeros((2, _SCORE_STEPS + 2), np.int64)
    for score_bin, is_junk, count in histogram.collect():
        counts[is_junk, score_bin + 1] = count
    if not good_counts.any() or not junk_counts.any():
        log.warning(
            "The labels lack good or junk documents; only the fixed quality rules apply"
        )
        return math.inf
    errors = junk_counts.cumsum() + good_counts.sum() - good_counts.cumsum()
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] / _SCORE_STEPS)
