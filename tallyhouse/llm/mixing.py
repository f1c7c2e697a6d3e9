"""Temperature mixing: flatten the token distribution across sources, and sample a training stream from it."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.documents import (
    WORD_PATTERN,
    build_corpus_lookup,
    wrap_rows_in_struct,
)
from tallyhouse.operators.lookup import join_null_safe
from tallyhouse.scratch import materialize

_BISECTION_STEPS = 60
_MAX_DRAW = 2**63 - 1


def mix_sources(
    docs: DataFrame,
    *,
    target_entropy: float = 0.95,
    max_epochs: float = 4.0,
    budget: int | None = None,
    tokens: Column | None = None,
    blocks: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Sample ``budget`` tokens from ``docs`` (``doc_id``, ``text``, ``source``), one row per document occurrence.

    A source's weight is its token share raised to the exponent from :func:`solve_exponent`, then normalised. By default
    ``tokens`` counts words, and the budget is the size of the corpus.

    Each source is hashed into ``blocks`` blocks, and every epoch reads them in a new order until the source's token
    quota is reached. The last block is truncated at a document boundary, so a source falls short by less than one
    document and never exceeds its quota. Only block sizes and the token counts of that last block are ever sorted.

    The result has the columns of ``docs`` plus the following, which replace any of the same name: ``n_tokens``,
    ``weight`` (of the source), ``epoch`` (zero-based) and ``position`` (from 0 to 1). Ordering by position interleaves
    the sources evenly.

    A null source is treated as a separate source, and null ids are allowed. Documents without tokens are dropped, so a
    corpus with no tokens gives an empty result. Rows with the same id, text and source are sampled or skipped together.
    """
    token_count = (
        F.regexp_count("text", F.lit(WORD_PATTERN)) if tokens is None else tokens
    )
    bucketed_docs = wrap_rows_in_struct(
        docs,
        source=F.col("source"),
        n_tokens=F.greatest(token_count.cast("long"), F.lit(0)),
        draw=F.xxhash64(F.lit(seed), "doc_id", "text"),
    ).withColumn("block", F.pmod("draw", F.lit(blocks)))
    block_sizes = materialize(
        bucketed_docs.groupBy("source", "block")
        .agg(F.sum("n_tokens").alias("block_tokens"), F.count("*").alias("block_rows"))
        .filter(F.col("block_tokens") > 0)
        .withColumn(
            "source_tokens", F.sum("block_tokens").over(Window.partitionBy("source"))
        )
    )

    # Safe to collect: T tokens allow fewer than sqrt(2 T) distinct sizes, regardless of the number of sources.
    source_sizes = block_sizes.select("source", "source_tokens").distinct()
    sources_by_size = dict(source_sizes.groupBy("source_tokens").count().collect())
    if budget is None:
        budget = sum(size * n_sources for size, n_sources in sources_by_size.items())
    exponent = solve_exponent(sources_by_size, budget, target_entropy, max_epochs)
    weight = F.pow("source_tokens", exponent) / _sum_of_powers(
        sources_by_size, exponent
    )

    schedule = materialize(
        _build_block_schedule(block_sizes.withColumn("weight", weight), budget, seed)
    )
    schedule_lookup = build_corpus_lookup(
        _with_draw_cutoff(schedule, bucketed_docs),
        ["source", "block"],
        weight="block_rows",
    )
    # The generator blocks predicate pushdown, so the filter does not recompute the token count.
    nonempty_docs = bucketed_docs.withColumn(
        "n_tokens", F.explode(F.array("n_tokens"))
    ).filter(F.col("n_tokens") > 0)
    sampled = schedule_lookup.attach(nonempty_docs, "inner").filter(
        F.col("draw") <= F.col("last_draw")
    )
    added_columns = ["n_tokens", "weight", "epoch", "position"]
    return sampled.withColumn("row", F.col("row").dropFields(*added_columns)).select(
        "row.*", *added_columns
    )


def solve_exponent(
    sources_by_size: Mapping[int, int],
    budget: int,
    target_entropy: float,
    max_epochs: float,
) -> float:
    """Find the sampling exponent between 0 (uniform) and 1 (proportional), given the number of sources of each size.

    Return the largest exponent whose weights reach ``target_entropy``, as a fraction of the entropy of uniform weights.
    If that would repeat a source for more than ``max_epochs`` epochs, return the smallest exponent that does not. Pass
    ``target_entropy=1`` or an infinite ``max_epochs`` to apply only the other constraint. Raise ``ValueError`` if no
    exponent can meet the budget.
    """
    if not sources_by_size:
        return 1.0
    if budget > max_epochs * _sum_of_powers(sources_by_size, 1):
        raise ValueError(
            f"A budget of {budget} tokens needs more than {max_epochs} epochs."
        )
    min_size = min(sources_by_size)
    min_entropy = target_entropy * math.log(sum(sources_by_size.values()))

    def meets_entropy_target(exponent: float) -> bool:
        total = _sum_of_powers(sources_by_size, exponent)
        weights = (
            (size**exponent / total, n_sources)
            for size, n_sources in sources_by_size.items()
        )
        return (
            -math.fsum(
                n_sources * weight * math.log(weight) for weight, n_sources in weights
            )
            >= min_entropy
        )

    def within_epoch_limit(exponent: float) -> bool:
        return (
            budget * min_size**exponent / _sum_of_powers(sources_by_size, exponent)
            <= max_epochs * min_size
        )

    return max(
        _bisect(meets_entropy_target, safe=0.0, best=1.0),
        _bisect(within_epoch_limit, safe=1.0, best=0.0),
    )


def _sum_of_powers(sources_by_size: Mapping[int, int], exponent: float) -> float:
    return math.fsum(
        n_sources * size**exponent for size, n_sources in sources_by_size.items()
    )


def _bisect(predicate: Callable[[float], bool], safe: float, best: float) -> float:
    """Return the value closest to ``best`` that satisfies a monotonic ``predicate``, which must hold at ``safe``."""
    if predicate(best):
        return best
    for _ in range(_BISECTION_STEPS):
        midpoint = (safe + best) / 2
        safe, best = (midpoint, best) if predicate(midpoint) else (safe, midpoint)
    return safe


def _build_block_schedule(block_sizes: DataFrame, budget: int, seed: int) -> DataFrame:
    """Return one row per scheduled block and epoch; ``room`` is the source's remaining quota before that block."""
    quota = F.round(F.col("weight") * budget).cast("long")
    last_epoch = F.floor((quota - 1) / F.col("source_tokens")).cast("int")
    epoch_window = Window.partitionBy("source", "epoch").orderBy(
        F.xxhash64(F.lit(seed), "source", "epoch", "block"), "block"
    )
    token_offset = (
        F.col("epoch") * F.col("source_tokens")
        + F.sum("block_tokens").over(epoch_window)
        - F.col("block_tokens")
    )
    return (
        block_sizes.filter(quota > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumns({"room": quota - token_offset, "position": token_offset / quota})
        .filter(F.col("room") > 0)
    )


def _with_draw_cutoff(schedule: DataFrame, bucketed_docs: DataFrame) -> DataFrame:
    """Add ``last_draw``, the largest ``draw`` to sample from each block. Only a source's last block can be partial."""
    is_partial = F.col("room") < F.col("block_tokens")
    partial_blocks = build_corpus_lookup(
        schedule.filter(is_partial).select("source", "block", "room"),
        ["source", "block"],
    )
    cutoffs = (
        partial_blocks.attach(bucketed_docs.drop("row"), "inner")
        .groupBy("source", "room", "draw")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .withColumn(
            "spent",
            F.sum("n_tokens").over(Window.partitionBy("source").orderBy("draw")),
        )
        .filter(F.col("spent") <= F.col("room"))
        .groupBy("source")
        .agg(F.max("draw").alias("cut"))
    )
    last_draw = F.when(is_partial, F.col("cut")).otherwise(_MAX_DRAW).alias("last_draw")
    return join_null_safe(schedule, cutoffs, ["source"], "left").select(
        "source", "block", "block_rows", "weight", "epoch", "position", last_draw
    )
