"""Temperature sampling: sample each source in proportion to a power of its token share.

The exponent is found by bisection. Each source is then read in epochs until its token budget is exhausted, with
its blocks of consecutive documents permuted differently in each epoch. Permutations are defined by hash order,
so a source's sampling plan fits in one row: the number of full epochs and the cutoff document in the last epoch.
Applying the plan does not shuffle any text.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.documents import text_or_empty
from skyledger.operators.joins import join_evenly
from skyledger.sources.scratch import materialize

_BISECTION_STEPS = 50
# Narrow the cutoff to one of 2**10 hash buckets (sections) first, so no task processes all blocks of a source.
_SECTION_BITS = 10


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for sampling a data mixture.

    ``entropy`` is the target entropy of the source weights, in bits. If unset, ``flattening`` interpolates the
    target between the entropy of the natural token shares (0) and that of uniform weights (1). ``max_epochs`` caps
    the passes over any source and takes precedence over both. ``budget`` is the mixture size in tokens and defaults
    to the corpus size. A block contains a source's documents within a range of ``block_ids`` consecutive ids.
    """

    entropy: float | None = None
    flattening: float = 0.75
    max_epochs: float = 4.0
    budget: int | None = None
    block_ids: int = 256
    seed: int = 0


def word_count() -> Column:
    """Return the default token count: the number of words plus one end-of-document token."""
    return F.regexp_count(text_or_empty(), F.lit(r"\S+")) + 1


def sample_mixture(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Sample documents, returning ``row, weight, exponent, epoch, block, position`` for each time one is sampled.

    ``docs`` must have ``doc_id``, ``source`` and any columns used by ``tokens`` (default: :func:`word_count`).
    ``row`` is the input row as a struct. Sorting by ``position`` (0 to 1), source and id gives the training order,
    which interleaves the sources evenly. Each source's token total is within half a document of its budget.

    A null source is treated as ``""``, a null id as -1 and null text as empty. Every document counts as at least
    one token, and texts are never truncated. Rows with the same source and id are all counted and are sampled
    together. Other columns are passed through, and empty input produces empty output.

    Raises ``ValueError`` if the budget exceeds ``max_epochs`` passes over the corpus.
    """
    source = F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source")
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id")
    token_count = F.greatest(word_count() if tokens is None else tokens, F.lit(1)).cast(
        "long"
    )
    token_counts_df = materialize(
        docs.select(source, doc_id, token_count.alias("tokens"))
    )
    budgets_df = materialize(compute_source_budgets(token_counts_df, config))
    plan_df = materialize(
        budgets_df.join(
            _find_budget_cutoffs(token_counts_df, budgets_df, config), "source"
        )
    )

    joined_df = join_evenly(
        docs.select(source, doc_id, F.struct("*").alias("row")),
        plan_df,
        ["source"],
        "inner",
    )
    exploded_df = joined_df.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), "full_epochs"))
    )
    shuffle_key = _block_shuffle_key(config, F.col("epoch"))
    cutoff = F.struct("full_epochs", "stop_turn", "stop_id", "stop_included")
    progress = (F.col("epoch") + _epoch_fraction(shuffle_key)) / (
        F.col("full_epochs") + _epoch_fraction(F.col("stop_turn"))
    )
    return exploded_df.filter(
        F.struct("epoch", shuffle_key, "doc_id", F.lit(False)) < cutoff
    ).select(
        "row",
        "weight",
        "exponent",
        "epoch",
        _block(config).alias("block"),
        progress.alias("position"),
    )


def sort_in_training_order(samples_df: DataFrame) -> DataFrame:
    """Sort :func:`sample_mixture` output into training order and restore the input columns, one row per sample."""
    return samples_df.orderBy("position", "row.source", "row.doc_id").select("row.*")


def compute_source_budgets(
    token_counts_df: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Compute each source's ``weight``, ``full_epochs`` and remaining tokens (``left``) from ``(source, tokens)`` rows."""
    sources_df = materialize(
        token_counts_df.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    )
    # Equal-sized sources get equal weights, so collect a histogram: T tokens allow fewer than sqrt(2 T) distinct sizes.
    histogram = np.array(
        sorted(sources_df.groupBy("tokens").count().collect()) or [(1, 1)], dtype=float
    )
    sizes, counts = histogram.T
    total_budget = (
        sizes @ counts
        if config.budget is None or sources_df.isEmpty()
        else config.budget
    )
    exponent = solve_exponent(sizes, counts, total_budget, config)
    weight = F.pow("tokens", exponent) / float(sizes**exponent @ counts)
    return sources_df.withColumns(
        {"weight": weight, "budget": F.round(weight * float(total_budget)).cast("long")}
    ).select(
        "source",
        "weight",
        F.lit(exponent).alias("exponent"),
        F.expr("int(budget div tokens)").alias("full_epochs"),
        (F.col("budget") % F.col("tokens")).alias("left"),
    )


def solve_exponent(
    sizes: np.ndarray, counts: np.ndarray, budget: float, config: MixtureConfig
) -> float:
    """Find the exponent in [0, 1] that satisfies ``config``, given ``counts[i]`` sources of ``sizes[i]`` tokens each."""

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ counts)

    def compute_entropy(exponent: float) -> float:
        return (
            -(compute_weights(exponent) * np.log2(compute_weights(exponent))) @ counts
        )

    def compute_max_epochs(exponent: float) -> float:
        return (budget * compute_weights(exponent) / sizes).max()

    if budget > config.max_epochs * (sizes @ counts):
        raise ValueError(
            f"a budget of {budget:.0f} tokens needs more than {config.max_epochs} epochs"
        )
    default_entropy = compute_entropy(1) + config.flattening * (
        math.log2(counts.sum()) - compute_entropy(1)
    )
    target_entropy = default_entropy if config.entropy is None else config.entropy
    return max(
        _bisect(compute_entropy, target_entropy),
        _bisect(compute_max_epochs, config.max_epochs),
    )


def _bisect(decreasing_func: Callable[[float], float], limit: float) -> float:
    """Return the smallest exponent in [0, 1] at which ``decreasing_func`` is at most ``limit``, or 1 if none exists."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (
            (low, middle) if decreasing_func(middle) <= limit else (middle, high)
        )
    return high


def _find_budget_cutoffs(
    token_counts_df: DataFrame, budgets_df: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Find where each source's budget is exhausted, narrowing by hash bucket, then block, then document."""
    candidates_df = join_evenly(
        token_counts_df, budgets_df, ["source"], "inner"
    ).withColumn("turn", _block_shuffle_key(config, F.col("full_epochs")))
    candidates_df = candidates_df.withColumn(
        "section", F.shiftright("turn", 64 - _SECTION_BITS)
    )
    for keys in (["section"], ["turn"], ["turn", "doc_id"]):
        groups_df = candidates_df.groupBy("source", "left", *keys).agg(
            F.sum("tokens").alias("tokens")
        )
        preceding_tokens = F.sum("tokens").over(
            Window.partitionBy("source").orderBy(*keys)
        ) - F.col("tokens")
        remaining_df = groups_df.withColumn("left", F.col("left") - preceding_tokens)
        cutoffs_df = materialize(
            remaining_df.filter(F.col("left").between(0, F.col("tokens") - 1))
        )
        candidates_df = join_evenly(
            candidates_df.drop("left"),
            cutoffs_df.drop("tokens"),
            ["source", *keys],
            "inner",
        )
    return cutoffs_df.select(
        "source",
        F.col("turn").alias("stop_turn"),
        F.col("doc_id").alias("stop_id"),
        (2 * F.col("left") >= F.col("tokens")).alias("stop_included"),
    )


def _block(config: MixtureConfig) -> Column:
    return F.call_function("div", F.col("doc_id"), F.lit(config.block_ids))


def _block_shuffle_key(config: MixtureConfig, epoch: Column) -> Column:
    """Return the hash that orders a source's blocks in the given epoch."""
    return F.xxhash64(F.lit(config.seed), "source", epoch, _block(config))


def _epoch_fraction(shuffle_key: Column) -> Column:
    """Map a shuffle key to its relative position within the epoch, in (0, 1]."""
    return (F.shiftright(shuffle_key, 12) + 2**51 + 1) / 2**52
