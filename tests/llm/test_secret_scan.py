"""Test pattern-based and entropy-based secret detection. All credentials in this file are fake."""

from __future__ import annotations

import hashlib
import math
import random
import string
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.queries import secret_report
from tallyhouse.llm.secret_scan import SecretScanner, redact_secrets, window_entropies
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_documents_df, generate_text

HEX_SECRET = "9f3b6c1e07d2a845be61c0d9"
ALPHANUMERIC_SECRET = "q7Rk2ZpX9vLm4TgB8wNc3YhD5s"


@settings(deadline=None, database=None)
@given(st.text("abcé01", max_size=60), st.integers(1, 12))
def test_incremental_entropy_matches_brute_force(text, size):
    windows = [
        Counter(text[start : start + size]) for start in range(len(text) - size + 1)
    ]
    expected = [
        -sum(count / size * math.log2(count / size) for count in window.values())
        for window in windows
    ]
    assert list(window_entropies(text, size)) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("😀 \"API_key\" :  'hunter22'", [("assign", 3, 24)]),
        ("token=short password=12345", []),
        ("token=token=abcdef", [("assign", 0, 18)]),
        ("secret=token: abcdef", []),
        ("toKen=abcdef ſecret=abcdef".replace("K", "\u212a"), []),
        ("AKIA" + "A" * 15 + " xAKIA" + "B" * 16, [("access", 21, 41)]),
        (f"{'a' * 23} g{'b' * 24}", [("hex", 25, 49)]),
        (f"token={HEX_SECRET}", [("assign", 0, 30), ("hex", 6, 30)]),
        (f"use {ALPHANUMERIC_SECRET}.", [("entropy_base64", 4, 30)]),
        (
            "A" * 40 + ALPHANUMERIC_SECRET + "a" * 40,
            [("entropy_base64", 0, 106), ("hex", 66, 106)],
        ),
        (HEX_SECRET[:21], [("entropy_hex", 0, 21)]),
        (
            f"{ALPHANUMERIC_SECRET}EXAMPLE sha512-{ALPHANUMERIC_SECRET} /usr/lib/Python3/QuickBrownFoxJumps2024 Donaudampfschifffahrtsgesellschaft",
            [],
        ),
        ("password=example", [("assign", 0, 16)]),
    ],
)
def test_spans(text, spans):
    assert [span[:3] for span in SecretScanner().spans(text)] == spans


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + string.digits,
        "0123456789ABCDEF",
    ],
)
def test_detects_nearly_all_random_keys(alphabet):
    rng = random.Random(10)
    assert (
        sum(
            bool(SecretScanner().spans("".join(rng.choices(alphabet, k=40))))
            for _ in range(500)
        )
        >= 490
    )


def test_allow_list_is_configurable():
    assert SecretScanner(allow_list=("^q7R",)).spans(ALPHANUMERIC_SECRET) == []
    assert SecretScanner(allow_list=()).spans(f"{ALPHANUMERIC_SECRET}EXAMPLE")


LONG_TEXT = generate_text(random.Random(11), 200_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (None, f"é token={HEX_SECRET}, {ALPHANUMERIC_SECRET}"),
    (3, "fine"),
    (3, "fine"),
    (4, f"{LONG_TEXT} {HEX_SECRET}"),
]


def test_report_handles_edge_case_rows(spark):
    def make_row(doc_id, counts=(0, 0, 0), pattern_spans="", entropy_spans=""):
        return (
            doc_id,
            *counts,
            hashlib.sha256(pattern_spans.encode()).hexdigest(),
            pattern_spans + entropy_spans,
        )

    multi_secret_row = make_row(
        None, (1, 0, 1), "assign:2:32,hex:8:32", ",entropy_base64:34:60"
    )
    trailing_secret_row = make_row(
        4, (0, 0, 1), f"hex:{len(LONG_TEXT) + 1}:{len(LONG_TEXT) + 25}"
    )
    report_df = secret_report(
        spark, {"documents": make_documents_df(spark, EDGE_CASE_ROWS)}
    )
    assert_same_rows(
        report_df,
        [
            make_row(1),
            make_row(2),
            multi_secret_row,
            make_row(3),
            make_row(3),
            trailing_secret_row,
        ],
    )


def test_redaction_changes_only_secrets(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    changed_rows = [
        (None, "é token=[SECRET], [SECRET]", 26),
        (4, f"{LONG_TEXT} [SECRET]", len(LONG_TEXT) + 9),
    ]
    unchanged_rows = [
        (1, None, None),
        (2, "", None),
        (3, "fine", None),
        (3, "fine", None),
    ]
    assert_same_rows(
        redacted_df.select("doc_id", "text", "n_chars"), changed_rows + unchanged_rows
    )
    assert redact_secrets(make_documents_df(spark, [])).count() == 0
