"""Language identification by error-correcting output codes (Dietterich and Bakiri, JAIR 1995).

Each language has a codeword. For each bit, a logistic classifier on hashed byte n-grams separates the languages with
a 1 in that position from the rest. Codewords are far apart, so the nearest one is correct even when some classifiers
are wrong. Decoding is loss-weighted (Escalera, Pujol and Radeva, TPAMI 2010): each bit's loss is weighted by its
classifier's accuracy on that language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.literals import array_literal
from tallyhouse.llm.arrays import (
    byte_lengths,
    sliding_uint64_view,
    flatten_bytes,
    chunk_by_size,
    find_run_starts,
)
from tallyhouse.llm.documents import wrap_rows_in_struct

UNDETERMINED = "und"

_MAX_LANGUAGES = 256
_MAX_EXHAUSTIVE_CODE = 5
_NGRAM_ORDERS = (2, 3, 4)
_FEATURE_BITS = 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_BYTES = 1 << 20
_CHUNK_POSITIONS = 1 << 14
# Byte translation table: keeps ASCII letters and all non-ASCII bytes, and maps everything else to a space.
_LETTERS_ONLY = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)], np.uint8
)
_TWO_SPACES = 0x2020

_EXCERPT_LENGTHS = (8, 16, 24, 32, 64, 128, 256, 512)
_EPOCHS = 3
_EXCERPTS_PER_STEP = 512
_LEARNING_RATE = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identification model.

    ``codewords`` (values 1 and -1) and ``reliability`` have shape (languages, bits); ``weights`` has shape
    (features, bits).
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of classifier margins to per-language scores that sum to 1."""
        bit_weights = self.reliability / self.reliability.sum(axis=1, keepdims=True)
        loss = sum(
            np.logaddexp(0, -bit * margins) @ (bit_weights * (self.codewords == bit)).T
            for bit in (1, -1)
        )
        # Two codewords differ in about half their bits, so doubling the mean loss scales it to one separating classifier.
        scores = np.exp(2 * (loss.min(axis=1, keepdims=True) - loss))
        return scores / scores.sum(axis=1, keepdims=True)


def codewords(n_languages: int) -> np.ndarray:
    """Build the code matrix: an exhaustive code for a few languages, otherwise rows of a Hadamard matrix."""
    if n_languages <= _MAX_EXHAUSTIVE_CODE:
        split_masks = np.arange(1, max(2, 2**n_languages // 2))
        return 1 - 2 * (split_masks >> np.arange(n_languages)[:, None] & 1)
    hadamard = np.ones((1, 1), int)
    while len(hadamard) < max(16, n_languages):
        hadamard = np.block([[hadamard, hadamard], [hadamard, -hadamard]])
    code_matrix = hadamard[
        np.random.default_rng(0).permutation(len(hadamard))[:n_languages]
    ]
    return code_matrix[:, np.ptp(code_matrix, axis=0) > 0]


def train_language_model(labelled: DataFrame, *, max_rows: int = 4000) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``max_rows`` distinct texts, sampled evenly across languages.

    Each text contributes excerpts of 8 to 512 characters at random offsets, so the model handles both short and long
    texts and the sample is at most 5 kB per row. Rows with a null language or no letters are ignored, and duplicate
    rows count once. If no rows remain, the model has no languages.
    """
    valid_docs = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select("lang", "text", F.xxhash64("text").alias("draw"))
    language_counts = dict(
        valid_docs.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .limit(_MAX_LANGUAGES + 1)
        .collect()
    )
    if len(language_counts) > _MAX_LANGUAGES:
        raise ValueError(f"There are more than {_MAX_LANGUAGES} languages.")
    sample = _sample_excerpts(valid_docs, language_counts, max_rows).toArrow()
    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    excerpts = sample["excerpt"].combine_chunks()
    code_matrix = codewords(len(languages))

    weights = _fit_classifiers(excerpts, code_matrix[labels])
    correct_counts = np.ones(code_matrix.shape)
    np.add.at(
        correct_counts,
        labels,
        _compute_margins(excerpts, weights) * code_matrix[labels] > 0,
    )
    return LanguageModel(
        tuple(languages),
        code_matrix,
        correct_counts / (np.bincount(labels)[:, None] + 2),
        weights,
    )


def identify_language(
    text: Column | str, model: LanguageModel, *, min_lead: float = 0.2
) -> Column:
    """Predict the language of each full text, as a struct of ``lang_pred``, ``score`` and ``ambiguous``.

    ``score`` is the normalised score of the nearest codeword, from 0 to 1. A text is ambiguous if the runner-up scores
    within ``min_lead`` of it; ties are broken by language name. A text that is null or has no letters gets ``und``
    with score 0, as does every text if the model has no languages. Rows are scored independently, without a shuffle.
    """

    @F.arrow_udf("lang_pred string, score double, ambiguous boolean")
    def nearest_codeword(texts: pa.Array) -> pa.Array:
        scores = np.zeros((len(texts), len(model.languages) + 2))
        has_letters = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        if model.languages:
            scores[has_letters, 1:-1] = model.decode(
                _compute_margins(texts, model.weights)[has_letters]
            )
        best_index = scores.argmax(axis=1)
        sorted_scores = np.sort(scores)
        ambiguous = (best_index > 0) & (
            sorted_scores[:, -1] - sorted_scores[:, -2] < min_lead
        )
        languages = pa.array([UNDETERMINED, *model.languages], pa.string())
        return pa.StructArray.from_arrays(
            [languages.take(best_index), sorted_scores[:, -1], ambiguous],
            ["lang_pred", "score", "ambiguous"],
        )

    return nearest_codeword(text)


def filter_identified_languages(
    docs: DataFrame, model: LanguageModel, *, min_lead: float = 0.2
) -> DataFrame:
    """Drop rows whose predicted language is undetermined or ambiguous, and fill a null ``lang`` with the prediction.

    A model with no languages cannot classify anything, so in that case every text that contains a letter is kept.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    # Wrap the UDF in a generator so that the filter and the projection share one evaluation.
    predictions = wrap_rows_in_struct(docs).select(
        "row",
        F.inline(F.array(identify_language("row.text", model, min_lead=min_lead))),
    )
    identified = predictions.filter((F.col("score") > 0) & ~F.col("ambiguous"))
    lang = (
        F.coalesce("row.lang", "lang_pred")
        if "lang" in docs.columns
        else F.col("lang_pred")
    )
    return identified.select(F.col("row").withField("lang", lang).alias("row")).select(
        "row.*"
    )


def _sample_excerpts(
    docs: DataFrame, language_counts: dict[str, int], max_rows: int
) -> DataFrame:
    """Extract excerpts from a sample of at most ``max_rows`` texts, stratified by language.

    A row's rank approximates its position in a random ordering of its language, so taking the lowest ranks samples
    all languages evenly.
    """
    count_by_language = F.map_from_arrays(
        array_literal(language_counts.keys(), "string"),
        array_literal(language_counts.values(), "bigint"),
    )
    rank = (F.col("draw") / 2.0**64 + 0.5) * count_by_language[F.col("lang")]

    def extract_excerpt(length: int) -> Column:
        n_offsets = F.greatest(F.length("text") - length + 1, F.lit(1))
        return F.substring(
            "text",
            F.pmod(F.xxhash64("draw", F.lit(length)), n_offsets).cast("int") + 1,
            length,
        )

    return (
        docs.filter(rank <= max_rows)
        .select(
            "lang",
            rank.alias("rank"),
            F.array(*map(extract_excerpt, _EXCERPT_LENGTHS)).alias("excerpts"),
        )
        .distinct()
        .orderBy("rank", "lang")
        .limit(max_rows)
        .select("lang", F.explode("excerpts").alias("excerpt"))
    )


def _normalize_and_pad(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase and concatenate the texts, padding with spaces so that no counted n-gram spans two texts."""
    lowercased = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    return flatten_bytes(
        pc.binary_join_element_wise(" ", lowercased, " " * max(_NGRAM_ORDERS), "")
    )


def _extract_ngram_features(
    data: np.ndarray, offsets: np.ndarray, start: int, end: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Hash the n-grams at the byte positions in ``[start, end)`` that are in or adjacent to a word.

    Return the text index of each position, and one array of feature ids per n-gram order.
    """
    chunk = _LETTERS_ONLY[
        np.append(data[start : end + max(_NGRAM_ORDERS)], np.zeros(8, np.uint8))
    ]
    ngrams = sliding_uint64_view(chunk)[: end - start].astype(np.uint32)
    positions = np.flatnonzero(ngrams & 0xFFFF != _TWO_SPACES)
    ngrams = ngrams[positions]
    chunk_text_ids = np.arange(
        np.searchsorted(offsets, start, "right") - 1, np.searchsorted(offsets, end)
    )
    text_ids = np.repeat(
        chunk_text_ids,
        np.diff(
            np.searchsorted(positions, offsets[chunk_text_ids] - start),
            append=len(positions),
        ),
    )
    masks = (np.uint32(256**order - 1) for order in _NGRAM_ORDERS)
    return text_ids, [
        (ngrams & mask) * _HASH_MULTIPLIER >> np.uint32(32 - _FEATURE_BITS)
        for mask in masks
    ]


def _compute_margins(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Compute each classifier's margin for each text.

    The n-gram weights are summed and divided by the square root of the position count, so confidence grows with length.
    """
    margins = np.zeros((len(texts), weights.shape[1]))
    for chunk in chunk_by_size(byte_lengths(texts), _CHUNK_BYTES):
        margins[chunk] = _compute_chunk_margins(texts[chunk], weights)
    return margins


def _compute_chunk_margins(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    data, offsets = _normalize_and_pad(texts)
    sums = np.zeros((len(texts), weights.shape[1]))
    position_counts = np.zeros(len(texts))
    for start in range(0, len(data), _CHUNK_POSITIONS):
        text_ids, features = _extract_ngram_features(
            data, offsets, start, min(start + _CHUNK_POSITIONS, len(data))
        )
        run_starts = find_run_starts(text_ids)
        position_weights = weights.take(features[0], axis=0)
        for feature_ids in features[1:]:
            position_weights += weights.take(feature_ids, axis=0)
        sums[text_ids[run_starts]] += np.add.reduceat(position_weights, run_starts)
        position_counts[text_ids[run_starts]] += np.diff(
            run_starts, append=len(text_ids)
        )
    return sums / np.sqrt(np.maximum(position_counts, 1))[:, None]


def _fit_classifiers(excerpts: pa.Array, targets: np.ndarray) -> np.ndarray:
    """Fit the logistic regressions for all codeword bits at once, using AdaGrad on shuffled mini-batches."""
    weights = np.zeros((1 << _FEATURE_BITS, targets.shape[1]), np.float32)
    squared_gradient_sum = np.ones_like(weights)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        order = rng.permutation(len(targets))
        for start in range(0, len(order), _EXCERPTS_PER_STEP):
            batch_indices = order[start : start + _EXCERPTS_PER_STEP]
            batch = excerpts.take(batch_indices)
            batch_targets = targets[batch_indices]
            data, offsets = _normalize_and_pad(batch)
            text_ids, features = _extract_ngram_features(data, offsets, 0, len(data))
            loss_gradient = -batch_targets * np.exp(
                -np.logaddexp(0, batch_targets * _compute_margins(batch, weights))
            )
            loss_gradient /= np.sqrt(
                np.maximum(np.bincount(text_ids, minlength=len(batch_indices)), 1)
            )[:, None]
            feature_ids, feature_text_ids = np.concatenate(features).astype(
                np.intp
            ), np.tile(text_ids, len(features))
            gradient = np.column_stack(
                [
                    np.bincount(
                        feature_ids, bit_gradient[feature_text_ids], len(weights)
                    )
                    for bit_gradient in loss_gradient.T
                ]
            )
            squared_gradient_sum += gradient**2
            weights -= _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum)
    return weights
