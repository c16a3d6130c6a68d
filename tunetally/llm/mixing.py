"""Weighted source mixing in blocks with a fixed word count, using only built-in Spark SQL functions.

The documents of each source are concatenated and packed into numbered blocks. Each output shard samples how many of
its slots each source fills. A source's slots are indexed across shards, mapped to block numbers by a pseudorandom
permutation that changes every epoch (pass over the source), and joined to the blocks on block number.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetally.llm.expressions import SPACE_PATTERN, WORD_PATTERN, let, words
from tunetally.llm.tables import ROW, nest_columns, unnest_columns, stored
from tunetally.operators.joins import lookup_join
from tunetally.operators.ordered import Ordered
from tunetally.operators.skew import HotKeys
from tunetally.session import shuffle_partitions

_SHUFFLE_ROUNDS = 32
_DRAWS_PER_ROW = 1024


@dataclass(frozen=True)
class Mix:
    """A data mixture plan. It stores only offsets; :meth:`documents` and :meth:`blocks` fetch the text.

    ``layout`` has each document's offset within its source. ``pieces`` has one row per span of a document's words in
    an output block: ``shard``, ``slot``, ``epoch`` (the pass over the source), ``first_word`` and ``n_words``.
    """

    layout: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``size``, ``source``, ``source_size``, ``target`` and words ``taken``."""
        sampled_counts = self.pieces.groupBy("number").agg(
            F.sum("n_words").alias("taken")
        )
        joined = self.layout.join(sampled_counts, "number", "left").fillna(0, "taken")
        return joined.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` once per epoch that samples it, keeping only the sampled words in ``text``."""
        spans = F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias(
            "runs"
        )
        epochs = self.pieces.groupBy("identity", "number", "epoch", "size").agg(
            spans, F.sum("n_words").alias("taken")
        )
        joined = lookup_join(
            epochs, _deduplicate_rows(docs), "identity", skew_of=self.layout
        )
        text = F.col(ROW)["text"]
        slices = let(
            _split_words_with_whitespace(text),
            lambda all_words: F.transform(
                "runs", lambda span: _slice_text(all_words, span)
            ),
        )
        return unnest_columns(
            joined,
            text=F.when(F.col("taken") == F.col("size"), text).otherwise(
                F.array_join(slices, "")
            ),
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Build the blocks: ``shard``, ``slot``, ``source``, ``n_words`` and ``text`` (newline-separated documents)."""
        span = F.struct("shard", "slot", "first_word", "n_words")
        spans_by_doc = self.pieces.groupBy("identity", "number").agg(
            F.collect_list(span).alias("runs")
        )
        spans = (
            lookup_join(
                spans_by_doc, _deduplicate_rows(docs), "identity", skew_of=self.layout
            )
            .select(
                "number",
                "runs",
                f"{ROW}.source",
                _split_words_with_whitespace(F.col(ROW)["text"]).alias("words"),
            )
            .select("number", "source", "words", F.explode("runs").alias("run"))
            .select(
                "run.*",
                "source",
                F.struct(
                    "number", _slice_text("words", F.col("run")).alias("text")
                ).alias("part"),
            )
        )
        text = F.array_join(F.sort_array(F.collect_list("part"))["text"], "\n")
        return spans.groupBy("shard", "slot", "source").agg(
            F.sum("n_words").alias("n_words"), text.alias("text")
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_passes: int = 2,
    block_words: int = 2048,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``budget`` times the word count of ``docs``, allocated to sources by ``weights`` (source, weight).

    Each source is capped at ``max_passes`` epochs, and any shortfall is redistributed by weight. Per-shard counts are
    multinomial, conditioned on each source's total, so every source contributes exactly its target, rounded to a whole
    word. Only the last block of a source's epoch can be partial. The plan is deterministic given the rows and the seed.

    Null is treated as a regular source, and sources without a positive weight contribute nothing. Null or empty text
    has size 0 and is never sampled; long text spans multiple blocks. Duplicate rows and rows with a null ID all count.
    """
    if budget < 0 or min(max_passes, block_words, shard_blocks) < 1:
        raise ValueError(
            "The budget cannot be negative, and passes, blocks and shards must be positive"
        )
    size = F.size(words("text")).cast("bigint").alias("size")
    doc_sizes = stored(
        docs.select(
            "doc_id", "source", _source_key(), _row_hash().alias("identity"), size
        )
    )
    sources = _with_targets(doc_sizes, weights, budget, max_passes)
    sources = sources.withColumn("quota", F.round("target").cast("bigint"))
    full_epochs = _div("quota", _at_least_one("source_size"))
    remainder = F.col("quota") % _at_least_one("source_size")
    draws = full_epochs * _count_blocks(
        F.col("source_size"), block_words
    ) + _count_blocks(remainder, block_words)
    sources = Ordered.by(sources.withColumn("draws", draws), ["key"])
    sources = stored(
        sources.running(words_end=F.col("source_size"), draws_end=F.col("draws")).rows()
    )

    hot_keys = HotKeys(doc_sizes, "key")
    packed = (
        Ordered.by(doc_sizes, ["key", "identity"])
        .running(end=F.col("size"), number=F.lit(1))
        .rows()
    )
    start = (F.col("end") - F.col("size")) - (F.col("words_end") - F.col("source_size"))
    layout = lookup_join(packed, sources, "key", skew_of=hot_keys).withColumn(
        "start", start
    )
    layout = stored(
        layout.select(*doc_sizes.columns, "number", "start", "source_size", "target")
    )

    slots = lookup_join(
        _assign_slots(sources, shard_blocks, seed), sources, "key", skew_of=hot_keys
    )
    pieces = _pack_blocks(layout, block_words).join(
        _choose_blocks(slots, block_words, seed), ["key", "block"]
    )
    n_words = F.least(F.col("piece_end"), F.col("taken_end")) - F.col("piece_start")
    first_word = F.col("piece_start") - F.col("start")
    pieces = pieces.withColumns({"first_word": first_word, "n_words": n_words}).where(
        "n_words > 0"
    )
    return Mix(
        layout, pieces.drop("key", "start", "piece_start", "piece_end", "taken_end")
    )


def assign_cyclic_weights(
    docs: DataFrame, pattern: tuple[float, ...] = (3, 1, 2)
) -> DataFrame:
    """Assign weights by cycling through ``pattern`` over the sources in code point order, nulls last."""
    sources = docs.select("source").distinct().withColumn("is_null", F.isnull("source"))
    ranked = Ordered.by(sources, ["is_null", "source"]).running(rank=F.lit(1)).rows()
    weight = F.get(
        F.lit([float(weight) for weight in pattern]),
        ((F.col("rank") - 1) % len(pattern)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


def permute_index(index: Column, size: Column, seed: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of 0 to ``size`` - 1, without a lookup table.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (CRYPTO 2012): each round pairs up the indices, and a
    pseudorandom bit per pair decides whether to swap them.
    """

    def shuffle(params: Column) -> Column:
        def swap_or_not(value: Column, round_num: Column) -> Column:
            partner = F.pmod(
                F.pmod(F.xxhash64(params.seed, round_num), params.size) - value,
                params.size,
            )
            return F.when(
                F.xxhash64(params.seed, round_num, F.greatest(value, partner)) < 0,
                partner,
            ).otherwise(value)

        return F.aggregate(
            F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)),
            index.cast("bigint"),
            swap_or_not,
        )

    return let(F.struct(seed.alias("seed"), size.alias("size")), shuffle)


def _with_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_passes: int
) -> DataFrame:
    """Compute targets by water-filling: raise words per unit weight until uncapped sources fill the leftover budget."""
    weights = weights.groupBy(_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = (
        doc_sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "key", "left")
    )
    sources = stored(sources.withColumn("weight", F.greatest("weight", F.lit(0.0))))
    size = F.col("source_size")
    weight = F.col("weight")
    level = 0.0
    while True:
        is_exhausted = weight * level >= size * max_passes
        remaining_budget = F.sum(size) * budget - F.sum(
            F.when(is_exhausted, size * max_passes).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_exhausted, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn(
                "target", F.least(weight * level, size * float(max_passes))
            )
        level = next_level


def _assign_slots(sources: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Assign each ``shard`` and ``slot`` a source and a ``draw`` index, numbered by source and then by slot order.

    Samples without replacement: each source gets one entry per output block, and the entries are permuted into slots.
    """
    total_draws = sources.agg(F.sum("draws")).first()[0] or 1
    first = F.col("draws_end") - F.col("draws")
    last = F.col("draws_end") - 1
    # Explode in two stages so that no single task generates all the entries of a skewed source.
    chunks = sources.where("draws > 0").withColumn(
        "run", F.explode(F.sequence(first, last, F.lit(_DRAWS_PER_ROW)))
    )
    chunks = chunks.repartition(shuffle_partitions(sources.sparkSession), "run")
    entries = chunks.select(
        "key",
        F.explode(F.sequence("run", F.least(F.col("run") + _DRAWS_PER_ROW - 1, last))),
    )
    permuted = entries.select(
        "key",
        permute_index(F.col("col"), F.lit(total_draws), F.lit(seed)).alias("position"),
    )
    slots = F.sort_array(F.collect_list(F.col("position") % shard_blocks)).alias(
        "slots"
    )
    counts = permuted.groupBy("key", _div("position", shard_blocks).alias("shard")).agg(
        slots
    )
    counts = Ordered.by(counts, ["key", "shard"]).running(filled=F.size("slots")).rows()
    draw_offset = (F.col("filled") - F.size("slots")).alias("filled_before")
    indexed_slots = counts.select(
        "key", "shard", draw_offset, F.posexplode("slots").alias("nth", "slot")
    )
    return indexed_slots.select(
        "key", "shard", "slot", (F.col("filled_before") + F.col("nth")).alias("draw")
    )


def _choose_blocks(slots: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Select each slot's ``block`` and compute ``taken_end``, the source word offset where the quota truncates it."""
    size = F.col("source_size")
    draw = F.col("draw") - (F.col("draws_end") - F.col("draws"))
    blocks_per_epoch = _at_least_one(_count_blocks(size, block_words))
    full_blocks = _div(size, block_words)
    epoch = _div(draw, blocks_per_epoch)
    index = draw % blocks_per_epoch
    permuted_index = permute_index(
        index, _at_least_one(full_blocks), F.xxhash64(F.lit(seed), "key", epoch)
    )
    # A source's trailing partial block stays last in every epoch.
    block = F.when(index < full_blocks, permuted_index).otherwise(index)
    remaining_quota = F.col("quota") - epoch * size - index * block_words
    # Make the join key non-nullable so that Spark does not add a null filter that would recompute the permutation.
    assigned = slots.withColumns(
        {
            "epoch": epoch,
            "block": F.coalesce(block, F.lit(0)),
            "allowed": remaining_quota,
        }
    )
    taken_end = F.col("block") * block_words + F.col("allowed")
    return assigned.select(
        "key", "block", "shard", "slot", "epoch", taken_end.alias("taken_end")
    )


def _pack_blocks(layout: DataFrame, block_words: int) -> DataFrame:
    """Explode each document into one row per block it overlaps, with the overlap's word offsets within the source."""
    start = F.col("start")
    end = F.col("start") + F.col("size")
    blocks = F.explode(
        F.sequence(_div(start, block_words), _div(end - 1, block_words))
    ).alias("block")
    pieces = layout.where("size > 0").select(
        "key", "identity", "number", "doc_id", "source", "start", "size", blocks
    )
    offset = F.col("block") * block_words
    return pieces.withColumns(
        {
            "piece_start": F.greatest(start, offset),
            "piece_end": F.least(end, offset + block_words),
        }
    )


def _source_key() -> Column:
    """Build a non-null join key from ``source``."""
    return F.coalesce(
        F.concat(F.lit(":"), F.col("source").cast("string")), F.lit("")
    ).alias("key")


def _row_hash() -> Column:
    """Compute a 128-bit hash that identifies a row and gives a source's documents a pseudorandom sort order."""
    content = (F.xxhash64("doc_id"), F.xxhash64("source"), "text")
    return F.concat_ws(
        ":", *[F.hex(F.xxhash64(F.lit(seed), *content)) for seed in range(2)]
    )


def _deduplicate_rows(docs: DataFrame) -> DataFrame:
    return nest_columns(docs, identity=_row_hash()).dropDuplicates(["identity"])


def _split_words_with_whitespace(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"{WORD_PATTERN}{SPACE_PATTERN}*"), 0)


def _slice_text(spaced_words: Column | str, span: Column) -> Column:
    return F.array_join(
        F.slice(
            spaced_words,
            span["first_word"].cast("int") + 1,
            span["n_words"].cast("int"),
        ),
        "",
    )


def _div(dividend: Column | str, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _count_blocks(n_words: Column, block_words: int) -> Column:
    return _div(n_words + block_words - 1, block_words)


def _at_least_one(value: Column | str) -> Column:
    return F.greatest(value, F.lit(1))
