"""Detect and redact credentials using known patterns and the entropy of key-like strings."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import wrap_rows_in_struct


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose last group captures a secret of at least ``min_length`` characters. Must be valid in re and RE2."""

    kind: str
    pattern: str
    min_length: int


@dataclass(frozen=True)
class CharacterClass:
    """A character set for entropy-based detection.

    A run of these characters is a secret if any ``window`` of it has at least ``min_bits`` of entropy per character.
    The run must also match every pattern in ``mixes``, which distinguishes random strings from long words and numbers.
    """

    kind: str
    characters: str
    window: int
    min_bits: float
    mixes: tuple[str, ...]

    @property
    def pattern(self) -> str:
        """The regex matching runs of at least ``window`` characters."""
        return f"[{self.characters}]{{{self.window},}}"


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]+)", 20),
    SecretPattern("hex", r"([0-9a-f]{24,})", 24),
)

# Ordered from largest to smallest alphabet. About 99% of random windows meet their class's entropy threshold.
CHARACTER_CLASSES = (
    CharacterClass(
        "entropy_base64", "A-Za-z0-9+/_-", 24, 3.85, ("[A-Z]", "[a-z]", "[0-9]")
    ),
    CharacterClass("entropy_base36", "a-z0-9", 24, 3.55, ("[a-z][0-9]+[a-z]+[0-9]",)),
    CharacterClass("entropy_base32", "A-Z0-9", 20, 3.3, ("[A-Z][0-9]+[A-Z]+[0-9]",)),
    CharacterClass("entropy_hex", "0-9A-Fa-f", 20, 2.8, ("[A-Fa-f]", "[0-9]")),
)

# High-entropy false positives: placeholders, sequential characters, integrity hashes, and identifiers or
# paths made of words and numbers.
ALLOW_LIST = (
    r"(?i)example|sample|dummy|changeme|placeholder|redacted",
    r"(?i)0123456|1234567|abcdefg|qwerty",
    r"^sha(1|256|384|512)-",
    r"^([A-Za-z][a-z]{2,}(?![a-z])|[A-Z]{3,}(?![A-Za-z])|v?[0-9]+(?![0-9])|[/_+-]([a-z]{1,2}(?=[/_+-]))?)+$",
)

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, secret_start: long>>"
)


@dataclass(frozen=True)
class SecretScanner:
    """Scans text for secrets. ``allow_list`` suppresses entropy findings only, never matches of a known pattern."""

    shapes: tuple[SecretPattern, ...] = SECRET_PATTERNS
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allow_list: tuple[str, ...] = ALLOW_LIST

    def spans(self, text: str) -> list[tuple[str, int, int, int]]:
        """Return ``(kind, start, end, secret_start)`` for each finding, sorted by start and then by rule order."""
        findings = [
            (rule.kind, *match.span(), match.start(match.lastindex))
            for rule in self.shapes
            for match in re.finditer(rule.pattern, text, re.ASCII)
            if len(match[match.lastindex]) >= rule.min_length
        ]
        covered_mask = bytearray(len(text))
        for _, start, end, _ in findings:
            covered_mask[start:end] = b"\1" * (end - start)
        for char_class in self.classes:
            for candidate in re.finditer(char_class.pattern, text):
                start, end = candidate.span()
                if covered_mask.find(0, start, end) >= 0 and _looks_random(
                    candidate[0], char_class
                ):
                    covered_mask[start:end] = b"\1" * (end - start)
                    if not any(
                        re.search(pattern, candidate[0]) for pattern in self.allow_list
                    ):
                        findings.append((char_class.kind, start, end, start))
        return sorted(findings, key=lambda span: span[1])

    def suspects(self, texts: pa.Array) -> pa.Array:
        """Return a mask of texts matching any rule's pattern. This single-pass prefilter rules out most texts."""
        combined_pattern = "|".join(
            rule.pattern for rule in (*self.shapes, *self.classes)
        )
        return pc.match_substring_regex(texts, combined_pattern).fill_null(False)


def window_entropies(text: str, window_size: int) -> Iterator[float]:
    """Yield the Shannon entropy of each sliding window of ``text``, in bits per character.

    The entropy is ``log2(window_size) - sum(c * log2(c)) / window_size`` over the character counts ``c``. Each step
    changes only two terms, so the sum is updated incrementally.
    """
    terms = [
        count * math.log2(count) if count else 0.0 for count in range(window_size + 1)
    ]
    counts: Counter[str] = Counter()
    total = 0.0
    for index, char_in in enumerate(text):
        counts[char_in] += 1
        total += terms[counts[char_in]] - terms[counts[char_in] - 1]
        if index >= window_size - 1:
            yield math.log2(window_size) - total / window_size
            char_out = text[index - window_size + 1]
            counts[char_out] -= 1
            total -= terms[counts[char_out] + 1] - terms[counts[char_out]]


def _looks_random(candidate: str, char_class: CharacterClass) -> bool:
    if not all(re.search(pattern, candidate) for pattern in char_class.mixes):
        return False
    return any(
        entropy >= char_class.min_bits
        for entropy in window_entropies(candidate, char_class.window)
    )


def secret_spans(
    text: Column | str, scanner: SecretScanner = SecretScanner()
) -> Column:
    """Return the secret spans in the full text as structs of ``kind``, ``start``, ``end`` and ``secret_start``.

    Offsets are in code points, with exclusive ends. An assignment's span includes the name, and ``secret_start`` marks
    the start of the value. Spans from different patterns may overlap; entropy detection only adds runs they do not
    fully cover. Null or empty text gives an empty array. Rows are scanned independently, without a shuffle.
    """
    span_type = pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "secret_start": pa.int64(),
        }
    )

    @F.arrow_udf(_SPANS_SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        match_flags = enumerate(scanner.suspects(texts).to_pylist())
        return pa.array(
            [scanner.spans(texts[i].as_py()) if hit else [] for i, hit in match_flags],
            pa.list_(span_type),
        )

    return scan(text)


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    *,
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret in the ``text`` column with ``placeholder``, merging overlapping or adjacent secrets.

    All rows are preserved, including duplicates and null texts. Other columns are unchanged, except that ``n_chars``,
    if present, is recomputed for redacted rows.
    """

    def redact_text(text: str) -> str | None:
        parts, last_end = [], -1
        for start, end in sorted(
            (secret_start, end) for _, _, end, secret_start in scanner.spans(text)
        ):
            if start > last_end:
                parts += [text[max(last_end, 0) : start], placeholder]
            last_end = max(last_end, end)
        return "".join([*parts, text[last_end:]]) if parts else None

    @F.arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        match_flags = enumerate(scanner.suspects(texts).to_pylist())
        return pa.array(
            [redact_text(texts[i].as_py()) if hit else None for i, hit in match_flags],
            pa.string(),
        )

    row = F.col("row").withField("text", F.coalesce("changed", "row.text"))
    if "n_chars" in docs.columns:
        length = F.length("changed").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(length, "row.n_chars"))
    return (
        wrap_rows_in_struct(docs, changed=redact_batch("text"))
        .select(row.alias("row"))
        .select("row.*")
    )
