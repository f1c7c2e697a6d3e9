"""Detect benchmark contamination in documents using SimHash fingerprints of item-sized sliding windows.

1. Convert each benchmark item to a bag of word shingles, weighted by inverse document frequency (IDF) within the
   benchmark, and compute its 64-bit SimHash (Charikar, STOC 2002).
2. Slide a window over each document, one word at a time, for every distinct item size. Fingerprint only the windows
   with enough benchmark shingles to reach the similarity threshold; this pruning causes no false negatives.
3. Split the fingerprints into blocks. Two fingerprints within Hamming distance ``radius`` differ in at most
   ``radius // blocks`` bits of some block, and items are indexed under all such variants. Equi-joins therefore find
   every item within the radius (multi-index hashing; Norouzi, Punjani and Fleet, CVPR 2012).
4. Verify each candidate pair using the weighted Jaccard similarity of the two bags.

Only built-in DataFrame operations are used.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.literals import array_literal
from tallyhouse.llm.documents import build_corpus_lookup, text_key, wrap_rows_in_struct
from tallyhouse.operators.lookup import Lookup
from tallyhouse.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_with_cleanup,
)

_SIMHASH_BITS = 64
_NON_WORD_PATTERN = r"[^A-Z\p{L}\p{M}\p{N}]+"
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching document windows to benchmark items.

    Exact matches are always found. A window right at ``min_similarity`` has a Hamming distance of about 15 bits from
    the item, giving about 95% recall at the default radius. Recall is higher for more similar windows.
    """

    shingle_words: int = 3
    min_similarity: float = 0.6
    radius: int = 20
    blocks: int = 7

    def __post_init__(self):
        if not (0 < self.min_similarity <= 1 and 2 <= self.blocks <= _SIMHASH_BITS):
            raise ValueError(
                f"The similarity must be above 0 and at most 1, and there must be 2 to {_SIMHASH_BITS} blocks."
            )


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the best-matching window for each document and each benchmark item it contains.

    ``docs`` needs ``doc_id`` and ``text``; ``benchmark`` needs ``item_id`` and ``text``. Other columns are ignored.

    The output columns are ``doc_id``, ``item_id``, ``first_word`` (zero-based; ties go to the earliest window),
    ``similarity`` and ``distance``, the Hamming distance between the fingerprints. Words are case-insensitive runs of
    letters and digits. A document shorter than the item is treated as a single window.

    Texts that are null or shorter than a shingle never match. Ids are only passed through, so they may be null or
    duplicated: duplicate documents each get their own rows, while duplicate items count once. If either input is
    empty, the result is empty.
    """
    passage_lookup = build_corpus_lookup(
        _match_passages(docs, benchmark, config), ["text_key"]
    )
    return passage_lookup.attach(
        docs.select("doc_id", text_key("text").alias("text_key")), "inner"
    ).drop("text_key")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Summarise :func:`find_benchmark_passages` for each row of ``docs``.

    The output columns are ``doc_id``, ``contaminated``, ``n_items`` and the maximum ``similarity``.
    """
    match_stats = (
        _match_passages(docs, benchmark, config)
        .groupBy("text_key")
        .agg(F.count("*").alias("n_items"), F.max("similarity").alias("similarity"))
    )
    joined = build_corpus_lookup(match_stats, ["text_key"]).attach(
        docs.select("doc_id", text_key("text").alias("text_key"))
    )
    flagged = joined.select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        "n_items",
        "similarity",
    )
    return flagged.fillna(0, ["n_items", "similarity"])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which :func:`find_benchmark_passages` finds no match."""
    contaminated = build_corpus_lookup(
        _match_passages(docs, benchmark, config).select("text_key").distinct(),
        ["text_key"],
    )
    return contaminated.attach(
        wrap_rows_in_struct(docs, text_key=text_key("text")), "anti"
    ).select("row.*")


def join_within_hamming_radius(
    probes: DataFrame, items: DataFrame, radius: int, n_blocks: int
) -> DataFrame:
    """Join rows of equal ``size`` whose ``fingerprint`` and ``item_fingerprint`` differ in at most ``radius`` bits.

    The result has the columns of both sides, plus the Hamming ``distance``.
    """
    bounds = list(
        pairwise(_SIMHASH_BITS * block // n_blocks for block in range(n_blocks + 1))
    )

    def explode_blocks(fingerprint_col: str) -> Column:
        values = [
            F.shiftrightunsigned(fingerprint_col, low).bitwiseAND(2 ** (high - low) - 1)
            for low, high in bounds
        ]
        return F.posexplode(F.array(*values)).alias("block", "value")

    def build_flip_masks(width: int) -> Column:
        bit_subsets = (
            bits
            for count in range(radius // n_blocks + 1)
            for bits in combinations(range(width), count)
        )
        return array_literal(
            [sum(1 << bit for bit in bits) for bits in bit_subsets], "bigint"
        )

    block_masks = F.array(*(build_flip_masks(high - low) for low, high in bounds))[
        F.col("block")
    ]
    variants = F.transform(block_masks, lambda mask: mask.bitwiseXOR(F.col("value")))
    index = items.select("*", explode_blocks("item_fingerprint")).withColumn(
        "value", F.explode(variants)
    )
    return (
        build_corpus_lookup(index, ["size", "block", "value"])
        .attach(probes.select("*", explode_blocks("fingerprint")), "inner")
        .withColumn(
            "distance",
            F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))),
        )
        .filter(F.col("distance") <= radius)
        .drop("block", "value")
        .distinct()
    )


def _match_passages(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Compute the result of :func:`find_benchmark_passages` for each distinct text.

    Items and windows are both *bags* of shingles, keyed by a hash of their words so that duplicates are processed once.
    """
    shingle_words = config.shingle_words
    texts = docs.select(text_key("text").alias("text_key"), "text")
    items = _with_bag_key(
        benchmark.select("item_id", _split_words("text").alias("words"))
    ).filter(F.size("words") >= shingle_words)

    def compute_matches() -> DataFrame:
        item_bags, metrics = materialize_with_metrics(
            items.select(
                "bag", (F.size("words") - shingle_words + 1).alias("size"), "words"
            ).distinct(),
            items=F.count("*"),
        )
        idf_lookup = _compute_idf_weights(item_bags, metrics["items"], shingle_words)
        max_idf = metrics["items"].bit_length()
        item_terms = materialize(
            _compute_term_weights(item_bags, idf_lookup, max_idf, shingle_words)
        )
        item_fingerprints = materialize(_compute_simhashes(item_terms))

        # A match must share at least `min_similarity` of the item's weight, and each shingle adds at most `max_idf`.
        min_hits = F.ceil(
            F.min("mass") * config.min_similarity / max_idf - _ROUNDING_TOLERANCE
        ).cast("int")
        min_hits_by_size = item_fingerprints.groupBy("size").agg(
            min_hits.alias("needed")
        )
        windows = materialize(
            _find_candidate_windows(
                texts, item_bags.join(min_hits_by_size, "size"), shingle_words
            )
        )
        window_terms = materialize(
            _compute_term_weights(
                windows.dropDuplicates(["bag", "size"]),
                idf_lookup,
                max_idf,
                shingle_words,
            )
        )

        item_renames = {
            "bag": "item",
            "fingerprint": "item_fingerprint",
            "mass": "item_mass",
            "weight": "item_weight",
        }
        candidates = join_within_hamming_radius(
            _compute_simhashes(window_terms),
            item_fingerprints.withColumnsRenamed(item_renames),
            config.radius,
            config.blocks,
        )
        matches = _verify_candidates(
            candidates,
            window_terms,
            item_terms.drop("size").withColumnsRenamed(item_renames),
            config.min_similarity,
        )
        best_match = F.max_by(
            F.struct("first_word", "similarity", "distance"),
            F.struct("similarity", -F.col("first_word")),
        )
        return (
            windows.join(matches, ["bag", "size"])
            .groupBy("text_key", "item")
            .agg(best_match.alias("best"))
            .join(
                items.select(F.col("bag").alias("item"), "item_id").distinct(), "item"
            )
            .select("text_key", "item_id", "best.*")
        )

    return materialize_with_cleanup(docs.sparkSession, compute_matches)


def _split_words(text_col: str) -> Column:
    # Uppercasing folds more variants than lowercasing: it also unifies "ß" with "ss", and the two lowercase sigmas.
    return F.array_remove(F.split(F.upper(text_col), _NON_WORD_PATTERN), "")


def _with_bag_key(df: DataFrame) -> DataFrame:
    return df.withColumn("bag", text_key(F.array_join("words", " ")))


def _explode_shingles(df: DataFrame, shingle_words: int) -> DataFrame:
    """Explode ``words`` into one row per ``shingle``, with its start ``position`` and ``shingle_hash``."""
    word_cols = [
        F.get("words", F.col("position") + offset) for offset in range(shingle_words)
    ]
    positions = F.when(
        F.size("words") >= shingle_words,
        F.sequence(F.lit(0), F.size("words") - shingle_words),
    )
    return df.withColumn("position", F.explode(positions)).withColumns(
        {
            "shingle": F.concat_ws(" ", *word_cols),
            "shingle_hash": F.xxhash64(*word_cols),
        }
    )


def _compute_idf_weights(
    item_bags: DataFrame, n_items: int, shingle_words: int
) -> Lookup:
    """Compute an integer IDF for each shingle: the bit length of ``n_items`` floor-divided by its document frequency."""
    doc_frequencies = (
        _explode_shingles(item_bags, shingle_words)
        .groupBy("shingle")
        .agg(F.count_distinct("bag").alias("holders"))
    )
    idf = F.length(F.bin(F.floor(F.lit(n_items) / F.col("holders"))))
    return build_corpus_lookup(
        doc_frequencies.select("shingle", idf.alias("rarity")), ["shingle"]
    )


def _compute_term_weights(
    bags: DataFrame, idf_lookup: Lookup, max_idf: int, shingle_words: int
) -> DataFrame:
    """Compute the TF-IDF ``weight`` of each ``shingle`` per bag. Shingles not in the benchmark use ``max_idf``."""
    weighted = idf_lookup.attach(
        _explode_shingles(bags, shingle_words).select("bag", "size", "shingle")
    )
    return weighted.groupBy("bag", "size", "shingle").agg(
        F.sum(F.coalesce("rarity", F.lit(max_idf))).alias("weight")
    )


def _compute_simhashes(terms: DataFrame) -> DataFrame:
    """Compute each bag's total weight (``mass``) and its SimHash, a weighted majority vote on each hash bit."""
    bit_sums_sql = ", ".join(
        f"sum(weight * (shiftright(hash, {bit}) & 1L))" for bit in range(_SIMHASH_BITS)
    )
    fingerprint = F.expr(
        "reduce(votes, 0L, (bits, ayes) -> shiftleft(bits, 1) | int(2 * ayes > mass))"
    )
    return (
        terms.withColumn("hash", F.xxhash64("shingle"))
        .groupBy("bag", "size")
        .agg(
            F.sum("weight").alias("mass"),
            F.expr(f"array({bit_sums_sql})").alias("votes"),
        )
        .withColumn("fingerprint", fingerprint)
        .drop("votes")
    )


def _find_candidate_windows(
    texts: DataFrame, item_bags: DataFrame, shingle_words: int
) -> DataFrame:
    """Return every window that contains at least ``needed`` shingles from benchmark items of the same size."""
    shingle_lookup = build_corpus_lookup(
        _explode_shingles(item_bags, shingle_words)
        .select("shingle_hash", "size", "needed")
        .distinct(),
        ["shingle_hash"],
    )
    shingles = _explode_shingles(
        texts.select("text_key", _split_words("text").alias("words")), shingle_words
    ).select(
        "text_key",
        (F.size("words") - shingle_words + 1).alias("shingles"),
        "position",
        "shingle_hash",
    )
    size, min_hits, hit_index, first, last = map(
        F.col, ["size", "needed", "hit", "first", "last"]
    )
    # Windows starting in [`first`, `last`] have this hit as their first and contain at least `min_hits` hits.
    start_ranges = (
        shingle_lookup.attach(shingles, "inner")
        .groupBy("text_key", "shingles", "size", "needed")
        .agg(F.sort_array(F.collect_set("position")).alias("hits"))
        .filter(F.size("hits") >= min_hits)
        .withColumn("hit", F.explode(F.sequence(F.lit(0), F.size("hits") - min_hits)))
        .select(
            "text_key",
            "size",
            F.greatest(
                F.get("hits", hit_index + min_hits - 1) - size + 1,
                F.get("hits", hit_index - 1) + 1,
                F.lit(0),
            ).alias("first"),
            F.least(
                F.get("hits", hit_index), F.greatest(F.col("shingles") - size, F.lit(0))
            ).alias("last"),
        )
        .filter(first <= last)
    )
    start_ranges = materialize(start_ranges)
    candidate_texts = (
        build_corpus_lookup(start_ranges.select("text_key").distinct(), ["text_key"])
        .attach(texts, "semi")
        .select("text_key", _split_words("text").alias("words"))
        .dropDuplicates(["text_key"])
    )
    windows = (
        candidate_texts.join(start_ranges, "text_key")
        .withColumn("first_word", F.explode(F.sequence(first, last)))
        .withColumn(
            "words", F.slice("words", F.col("first_word") + 1, size + shingle_words - 1)
        )
    )
    return _with_bag_key(windows.select("text_key", "size", "first_word", "words"))


def _verify_candidates(
    candidates: DataFrame,
    window_terms: DataFrame,
    item_terms: DataFrame,
    min_similarity: float,
) -> DataFrame:
    """Keep the candidate pairs whose exact weighted Jaccard similarity is at least ``min_similarity``."""
    intersection = F.sum(F.least("weight", "item_weight"))
    return (
        candidates.join(window_terms, ["bag", "size"])
        .join(item_terms, ["item", "shingle"])
        .groupBy("bag", "size", "item", "mass", "item_mass", "distance")
        .agg(
            (intersection / (F.col("mass") + F.col("item_mass") - intersection)).alias(
                "similarity"
            )
        )
        .filter(F.col("similarity") >= min_similarity)
        .drop("mass", "item_mass")
    )
