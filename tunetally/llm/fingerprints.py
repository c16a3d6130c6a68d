"""Lempel-Ziv phrase fingerprints, based on LZJD by Raff and Nicholas (KDD 2017).

A compressor's dictionary holds the phrases that make up a text. Texts that would compress well together share many
phrases, so the Jaccard similarity of their dictionaries is a proxy for compression distance. A fingerprint is a
bottom-k sketch (the k smallest hashes) of a dictionary, which is enough to estimate that similarity.
"""

from collections.abc import Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetally.llm.batches import find_run_starts
from tunetally.llm.expressions import let, or_empty

SIGNATURE_SIZE = 128

_TEXT_CACHE_SIZE = 16


def with_fingerprints(
    docs: DataFrame,
    columns: Mapping[str, str] | None = None,
    size: int = SIGNATURE_SIZE,
) -> DataFrame:
    """Add a ``fingerprint`` column with up to ``size`` of the smallest phrase hashes of ``text``, in ascending order.

    ``columns`` overrides the default, mapping output column names to input text columns. Identical texts have identical
    fingerprints, and recent results are cached to avoid reparsing. Null or empty text has an empty fingerprint. Text
    is never truncated. Each row, including duplicates, is processed independently, without a shuffle.
    """
    columns = columns or {"fingerprint": "text"}

    @F.arrow_udf("array<array<int>>")
    def compute_signatures(batch: pa.Array) -> pa.Array:
        cached_signature = lru_cache(_TEXT_CACHE_SIZE)(signature)
        signatures = [
            [cached_signature(text, size) for text in texts.as_py()] for texts in batch
        ]
        return pa.array(signatures, pa.list_(pa.list_(pa.int32())))

    fingerprints = compute_signatures(F.array(*map(or_empty, columns.values())))
    return docs.withColumns(
        {name: fingerprints[index] for index, name in enumerate(columns)}
    )


def estimate_jaccard(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrase sets from fingerprints of the given ``size``.

    The smallest hashes of the union are a uniform sample of it. Two empty texts have a similarity of 1.
    """

    def compute_similarity(sample: Column) -> Column:
        intersection = F.array_intersect(F.array_intersect(left, right), sample)
        return F.when(F.size(sample) == 0, 1.0).otherwise(
            F.array_size(intersection) / F.size(sample)
        )

    return let(
        F.slice(F.sort_array(F.array_union(left, right)), 1, size), compute_similarity
    )


def extract_lz78_phrases(text: str) -> set[str]:
    """Build the LZ78 dictionary of a text by repeatedly consuming the shortest prefix not yet in the dictionary."""
    dictionary, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in dictionary:
            dictionary.add(phrase)
            phrase = ""
    return dictionary


def signature(text: str, size: int) -> np.ndarray:
    """Compute the fingerprint of a single text."""
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, map(str.encode, extract_lz78_phrases(text))),
        np.uint32,
    )
    sorted_hashes = np.sort(hashes.view(np.int32))
    return sorted_hashes[find_run_starts(sorted_hashes)[:size]]
