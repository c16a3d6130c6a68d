"""Build a tokenized training mix from raw documents.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus tables. All stages
except the last return the same columns as ``documents``.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_FOLDER OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetally.llm import bpe
from tunetally.llm.boilerplate import drop_boilerplate
from tunetally.llm.mixing import mix_sources, assign_cyclic_weights
from tunetally.llm.near_duplicates import deduplicate_near_duplicates
from tunetally.llm.quality import drop_low_quality
from tunetally.llm.tables import read_table, read_texts, stored
from tunetally.scratch import release
from tunetally.session import start_session


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, using a threshold calibrated on the ``labels`` table."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in many documents from the same source."""
    return _update_char_count(drop_boilerplate(docs, host="source", count_lines=False))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return deduplicate_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources by weight. A document is emitted, in full or in part, once per epoch that samples it."""
    return _update_char_count(
        mix_sources(docs, assign_cyclic_weights(docs)).documents(docs)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and add the token count as ``n_tokens``."""
    return bpe.encode(docs, bpe.load_ranks()).withColumn(
        "n_tokens", F.size("token_ids").cast("bigint")
    )


STAGES = [
    ("quality_rules", keep_prose),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet in the shared directory.

    The quality filter drops null and empty texts, near-duplicate removal collapses duplicate rows, and source mixing
    drops documents with no words left. Null IDs, null sources and extra columns pass through. An empty corpus produces
    an empty result.
    """
    docs = read_texts(spark, sf_dir)
    previous_outputs = []
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
        release(*previous_outputs)
        previous_outputs = [docs]
    return STAGES[-1][1](spark, docs, sf_dir)


def _update_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokens")
    arguments = parser.parse_args()
    run(start_session(), arguments.corpus).write.parquet(arguments.output)
