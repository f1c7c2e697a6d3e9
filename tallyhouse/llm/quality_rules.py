"""Quality rules with limits fitted per language and source instead of fixed thresholds.

Typical word length and symbol frequency vary by language and source, so each document is compared with its peer group.
The limits are interquartile range (IQR) fences rather than percentile cutoffs, so a group without outliers loses no rows.
"""

from __future__ import annotations

import operator
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import quantile_sketch
from tallyhouse.llm.arrays import as_bytes
from tallyhouse.llm.documents import build_corpus_lookup, wrap_rows_in_struct
from tallyhouse.operators.lookup import join_null_safe
from tallyhouse.scratch import materialize

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_COUNT_FIELDS = (*BASE_COUNTS, "n_lines", "n_capitals", "n_marks", "n_echoes")
_PEER_GROUP_KEYS = ["lang", "source"]
_REPEAT_WINDOW = 8
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = string.ascii_uppercase.encode()
_DIGITS_AND_PUNCTUATION = (string.digits + string.punctuation).encode()
# ASCII whitespace and UTF-8 continuation bytes.
_WHITESPACE_AND_CONTINUATION_BYTES = string.whitespace.encode() + bytes(
    range(0x80, 0xC0)
)


@dataclass(frozen=True)
class Rule:
    """An outlier check on the ratio ``count / per``, with an upper limit and, if ``two_sided``, a lower limit.

    ``min_spread`` is a floor on the peer group's IQR, which would otherwise be zero for rare features.
    """

    name: str
    count: str
    per: str
    min_spread: float
    two_sided: bool = False


RULES = (
    Rule("word_length", "word_chars", "n_words", 0.6, two_sided=True),
    Rule("symbols", "n_symbols", "n_words", 0.03),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.15),
    Rule("repeated_words", "n_repeat_words", "n_words", 0.08),
    Rule("echoes", "n_echoes", "n_words", 0.08),
    Rule("capitals", "n_capitals", "word_chars", 0.08),
    Rule("digits_and_punctuation", "n_marks", "word_chars", 0.08),
)


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, **fit_options
) -> DataFrame:
    """Return text counts and quality flags for each row of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``).

    The output columns are ``doc_id``, the fields of :func:`text_counts`, ``base_failed`` (too short or too repetitive
    for any corpus), ``failed_rules`` and ``kept``. ``fit_options`` are passed to :func:`fit_limits`.

    Null text has no words and fails. A null language or source forms its own group. IDs are passed through, and rows
    are not deduplicated. Limits are inclusive. Empty input gives empty output; other columns are ignored.
    """
    counts_df = docs.select(
        "doc_id", *_PEER_GROUP_KEYS, text_counts("text").alias("counts")
    ).select("doc_id", *_PEER_GROUP_KEYS, "counts.*")
    counts_df = materialize(counts_df)
    flagged_df = _with_quality_flags(
        counts_df,
        fit_limits(sketch_ratios(counts_df, rules), rules, **fit_options),
        rules,
    )
    return flagged_df.select(
        "doc_id", *_COUNT_FIELDS, "base_failed", "failed_rules", "kept"
    )


def filter_by_quality(
    docs: DataFrame, limits: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return the unmodified rows of ``docs`` that pass the base rules and their peer group's ``limits``, if any."""
    wrapped_df = wrap_rows_in_struct(
        docs, lang=F.col("lang"), source=F.col("source"), counts=text_counts("text")
    )
    return (
        _with_quality_flags(
            wrapped_df.select("row", *_PEER_GROUP_KEYS, "counts.*"), limits, rules
        )
        .filter("kept")
        .select("row.*")
    )


def text_counts(text: Column | str) -> Column:
    """Return a struct of counts over the full text, splitting words on ASCII whitespace.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``),
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line), ``n_repeat_words`` (words covered by an 8-gram
    that occurs more than once), ``n_lines`` (non-blank lines), ``n_capitals`` (A-Z), ``n_marks`` (ASCII digits and
    punctuation) and ``n_echoes`` (words equal to the previous word).
    """

    @F.arrow_udf(", ".join(f"{name} long" for name in _COUNT_FIELDS))
    def count_features(texts: pa.Array) -> pa.Array:
        counts_type = pa.struct(dict.fromkeys(_COUNT_FIELDS, pa.int64()))
        return pa.array(
            [_compute_text_counts(text.as_py()) for text in as_bytes(texts)],
            counts_type,
        )

    return count_features(text)


def sketch_ratios(counts_df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Build a quantile sketch per ``lang``, ``source`` and ``rule`` from the rows that pass the base rules.

    Sketches from multiple batches can be stored, unioned and passed to :func:`fit_limits` together.
    """
    ratios = F.create_map(
        *(expr for rule in rules for expr in (F.lit(rule.name), _ratio(rule)))
    )
    ratios_df = counts_df.filter(~_fails_base_rules()).select(
        *_PEER_GROUP_KEYS, F.explode(ratios).alias("rule", "ratio")
    )
    return quantile_sketch.sketch(ratios_df, [*_PEER_GROUP_KEYS, "rule"], "ratio")


def fit_limits(
    sketches: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    spreads: float = 3.0,
    min_peers: int = 100,
) -> DataFrame:
    """Fit ``<rule>_min`` and ``<rule>_max`` per ``lang`` and ``source``, at ``spreads`` IQRs beyond the quartiles.

    Groups with fewer than ``min_peers`` documents fall back to the merged sketches of their language, then the corpus.
    """
    sketches = materialize(sketches)

    def estimate_quartiles(keys: list[str], level: str) -> DataFrame:
        quartiles = quantile_sketch.estimate_quantiles(
            quantile_sketch.merge(sketches, keys), keys, {"low": 0.25, "high": 0.75}
        )
        return quartiles.select(*keys, F.struct("n", "low", "high").alias(level))

    quartiles_by_level = estimate_quartiles([*_PEER_GROUP_KEYS, "rule"], "peers")
    for keys, level in ((["lang", "rule"], "language"), (["rule"], "corpus")):
        quartiles_by_level = join_null_safe(
            quartiles_by_level, estimate_quartiles(keys, level), keys
        )
    baseline = F.coalesce(
        *(
            F.when(F.col(f"{level}.n") >= min_peers, F.col(level))
            for level in ("peers", "language")
        ),
        "corpus",
    )

    def build_limit_columns(rule: Rule) -> list[Column]:
        margin = spreads * F.greatest(
            baseline["high"] - baseline["low"], F.lit(rule.min_spread)
        )
        bounds = {
            "min": baseline["low"] - margin if rule.two_sided else F.lit(0.0),
            "max": baseline["high"] + margin,
        }
        return [
            F.max(F.when(F.col("rule") == rule.name, limit)).alias(
                f"{rule.name}_{suffix}"
            )
            for suffix, limit in bounds.items()
        ]

    return quartiles_by_level.groupBy(*_PEER_GROUP_KEYS).agg(
        F.max("peers.n").alias("documents"),
        *(limit for rule in rules for limit in build_limit_columns(rule)),
    )


def _ratio(rule: Rule) -> Column:
    return F.try_divide(rule.count, rule.per)


def _fails_base_rules() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )


def _with_quality_flags(
    counts_df: DataFrame, limits: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    violations = [
        F.when(
            ~_ratio(rule).between(F.col(f"{rule.name}_min"), F.col(f"{rule.name}_max")),
            rule.name,
        )
        for rule in rules
    ]
    return (
        build_corpus_lookup(limits, _PEER_GROUP_KEYS, weight="documents")
        .attach(counts_df)
        .withColumns(
            {
                "base_failed": _fails_base_rules(),
                "failed_rules": F.array_compact(F.array(*violations)),
            }
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def _compute_text_counts(text: bytes) -> dict[str, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]

    def count_occurrences(characters: bytes) -> int:
        return len(text) - len(text.translate(None, characters))

    return {
        "n_words": len(words),
        "word_chars": len(text) - count_occurrences(_WHITESPACE_AND_CONTINUATION_BYTES),
        "n_symbols": count_occurrences(_SYMBOLS),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_words_in_repeated_windows(words),
        "n_lines": len(lines),
        "n_capitals": count_occurrences(_CAPITALS),
        "n_marks": count_occurrences(_DIGITS_AND_PUNCTUATION),
        "n_echoes": sum(map(operator.eq, words, words[1:])),
    }


def _count_words_in_repeated_windows(words: list[bytes]) -> int:
    windows = list(zip(*(words[shift:] for shift in range(_REPEAT_WINDOW))))
    window_counts = Counter(windows)
    n_covered = end = 0
    if len(window_counts) < len(windows):
        for start, window in enumerate(windows):
            if window_counts[window] > 1:
                n_covered = n_covered + start + _REPEAT_WINDOW - max(start, end)
                end = start + _REPEAT_WINDOW
    return n_covered
