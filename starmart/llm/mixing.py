"""Mix sources to target weights by capped water-filling, using only built-in DataFrame functions.

Each source gets a share of the word budget proportional to its weight, capped at ``max_epochs`` repetitions; any excess
is redistributed to the other sources. A source is repeated for as many full epochs as its target allows, and the
remainder is filled by sampling its documents in a seeded random order. The sampled word count is therefore within half
a document of the target, and the mixture is deterministic for a given seed, regardless of input partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    octet_length,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from starmart.llm.tasks import materialise, materialise_and_count
from starmart.llm.words import word_count
from starmart.operators.joins import lookup
from starmart.operators.keys import number_in_order

# Broadcast per-source tables up to this size; above it, adaptive query execution handles skewed sources.
MAX_BROADCAST_BYTES = 16 << 20
_BYTES_PER_SOURCE = 128


@dataclass(frozen=True)
class MixConfig:
    """Source weights, word budget and sampling seed for a mixture.

    ``weights`` is either a DataFrame of ``source`` and ``weight``, or a sequence assigned round-robin to the sources
    in code point order, nulls last. Sources with a missing, null or non-positive weight are excluded, and duplicate
    entries for a source are summed. The budget is ``total_epochs`` times the total word count of all sources.
    """

    weights: DataFrame | Sequence[float] = (1,)
    total_epochs: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0


def compute_mixture(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the number of copies of each document in the mixture.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and ``copies`` for each input row.
    Sizes are word counts of the full text, or 0 for null text. A null source is treated as its own source. Duplicate
    rows and rows with a null id are all counted, and rows with the same source, id and size are sampled together. A
    source with no words gets no copies. If the budget exceeds the sum of the caps, every source is at its cap. Other
    columns are ignored, and empty input produces an empty result.
    """
    doc_sizes = materialise(_add_size_and_sample_key(docs, config))
    with_copies = _add_copy_counts(doc_sizes, _build_sampling_plan(doc_sizes, config))
    sampled_words = (col("copies") * col("size")).alias("taken")
    return with_copies.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def build_mixed_corpus(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each row, with all its columns, by its :func:`compute_mixture` copy count. No text is shuffled."""
    plan = _build_sampling_plan(
        materialise(_add_size_and_sample_key(docs, config)), config
    )
    with_copies = _add_copy_counts(
        _add_size_and_sample_key(docs, config, struct("*").alias("row")), plan
    )
    return with_copies.select(
        "row", explode(array_repeat(lit(0), col("copies").cast("int")))
    ).select("row.*")


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` word count to a DataFrame of ``source_size`` and non-negative ``weight``.

    The water level is the number of words per unit of weight. Each iteration caps the sources that reach their limit
    at the current level and redistributes the remaining budget among the others. The level never decreases, and the
    loop stops when no additional source is capped.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    level, prev_num_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (weight * level >= cap)
        num_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(weight * level, cap))
        level = (budget - (capped_words or 0.0)) / uncapped_weight
        prev_num_capped = num_capped


def _add_size_and_sample_key(
    docs: DataFrame, config: MixConfig, *extra_cols: Column
) -> DataFrame:
    """Compute each document's word count and sample key (``lot``), a seeded hash that orders it within its source."""
    doc_sizes = docs.select(
        "doc_id",
        col("source").cast("string").alias("source"),
        word_count("text").alias("size"),
        *extra_cols,
    )
    return doc_sizes.withColumn("lot", xxhash64(lit(config.seed), "doc_id", "size"))


def _build_sampling_plan(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's size, target, full ``epochs`` and sample key cutoff (``last_lot``) for one extra copy."""
    source_totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_docs")
    )
    sources, num_sources = materialise_and_count(
        _add_source_weights(source_totals, config.weights)
    )
    total_words, name_bytes = sources.agg(
        F.sum("source_size"), F.sum(octet_length("source"))
    ).first()
    can_broadcast = (
        name_bytes or 0
    ) + num_sources * _BYTES_PER_SOURCE <= MAX_BROADCAST_BYTES

    allocations = water_fill(
        sources, config.total_epochs * (total_words or 0), config.max_epochs
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = allocations.withColumns(
        {"epochs": epochs, "rest": col("target") - epochs * col("source_size")}
    )
    cutoffs = _find_sampling_cutoffs(
        doc_sizes, broadcast(targets) if can_broadcast else targets, can_broadcast
    )
    plan = materialise(
        lookup(
            targets.select("source", "source_size", "target", "epochs"),
            cutoffs,
            ["source"],
        )
    )
    return broadcast(plan) if can_broadcast else plan


def _add_source_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy(
            col("source").cast("string").alias("source")
        ).agg(F.sum("weight").alias("weight"))
        weighted = lookup(sources, source_weights, ["source"])
    else:
        ranked = number_in_order(
            sources, "rank", [col("source").asc_nulls_last()], after=-1
        )
        weight_array = lit([float(weight) for weight in weights])
        weighted = ranked.withColumn(
            "weight", weight_array[(col("rank") % len(weights)).cast("int")]
        ).drop("rank")
    return weighted.withColumn(
        "weight", greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    )


def _find_sampling_cutoffs(
    doc_sizes: DataFrame, targets: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Find the sample key at which each source's cumulative word count is closest to its remainder (``rest``).

    To avoid sorting an entire source, its n documents are split into about sqrt(n) buckets by sample key range. A
    running total over the buckets finds the one that reaches ``rest``, and a second running total is computed over
    only that bucket's documents.
    """
    size, remainder = col("size"), col("rest")
    bucket = floor(col("lot") / 2.0**64 * ceil(sqrt("n_docs"))).alias("lot_range")
    bucketed = (
        lookup(doc_sizes, targets, ["source"])
        .filter(remainder > 0)
        .select("source", "lot", "size", "rest", bucket)
    )

    def sum_preceding_sizes(order_col: str) -> Column:
        return F.sum(size).over(Window.partitionBy("source").orderBy(order_col)) - size

    cutoff_buckets = (
        bucketed.groupBy("source", "rest", "lot_range")
        .agg(F.sum(size).alias("size"))
        .withColumn("missing", remainder - sum_preceding_sizes("lot_range"))
        .filter((col("missing") > 0) & (col("missing") <= size))
        .select("source", "lot_range", "missing")
    )
    return (
        lookup(
            bucketed,
            broadcast(cutoff_buckets) if can_broadcast else cutoff_buckets,
            ["source", "lot_range"],
            "inner",
        )
        .groupBy("source", "missing", "lot")
        .agg(F.sum(size).alias("size"))
        .withColumn("drawn", sum_preceding_sizes("lot") + size / 2 < col("missing"))
        .groupBy("source")
        .agg(
            coalesce(F.max(when(col("drawn"), col("lot"))), F.min("lot") - 1).alias(
                "last_lot"
            )
        )
    )


def _add_copy_counts(doc_sizes: DataFrame, plan: DataFrame) -> DataFrame:
    has_extra_copy = coalesce(col("lot") <= col("last_lot"), lit(False))
    return lookup(doc_sizes, plan, ["source"]).withColumn(
        "copies", col("epochs") + has_extra_copy.cast("long")
    )
