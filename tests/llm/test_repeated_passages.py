"""Test suffix array construction and repeated passage removal against brute-force implementations."""

from __future__ import annotations

import random
import re
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import suffix_shards
from tallyhouse.llm.repeated_passages import remove_repeated_passages
from tallyhouse.llm.suffix_array import suffix_array
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_documents_df, replace_random_words, generate_text


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.binary(max_size=40)
    | st.lists(st.sampled_from([b"\0", b"a", b"ab", b"\xff"]), max_size=60).map(
        b"".join
    )
)
def test_suffix_array_sorts_all_suffixes(data):
    assert suffix_array(np.frombuffer(data, np.uint8)).tolist() == sorted(
        range(len(data)), key=lambda i: data[i:]
    )


def brute_force_repeated_passages(rows: list[tuple], length: int) -> list[tuple]:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_ids.setdefault(data[start : start + length], doc_id)
    results = []
    for doc_id, data in encoded:
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[start : start + length]] < doc_id
            ):
                mask[start : start + length] = b"x" * length
        kept_bytes = bytes(byte for byte, masked in zip(data, mask) if not masked)
        results.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"x+", mask)],
                kept_bytes,
            )
        )
    return results


def assert_matches_brute_force(spark, rows, length=50, **options):
    result = remove_repeated_passages(
        make_documents_df(spark, rows), length=length, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in result
    ]
    assert_same_rows(actual, brute_force_repeated_passages(rows, length))


def make_corpus() -> list[tuple]:
    rng = random.Random(4)
    original = generate_text(rng, 300)
    shared_line = generate_text(rng, 12)
    texts = [replace_random_words(rng, original, rng.randint(0, 30)) for _ in range(12)]
    texts += [
        f"{generate_text(rng, rng.randint(0, 9))} {shared_line} {generate_text(rng, rng.randint(0, 9))}"
        for _ in range(150)
    ]
    texts += [generate_text(rng, 40) for _ in range(10)] + [
        "ab" * 400,
        "x" + "ab" * 30,
        "a" * 49,
        "a" * 50,
        "a" * 3000,
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, -5))


@pytest.mark.parametrize("length", [9, 50])
def test_removal_matches_brute_force(spark, length):
    assert_matches_brute_force(spark, make_corpus(), length)


def test_skewed_anchors_and_oversized_shards_do_not_affect_results(spark, as_if_large):
    with mock.patch.object(suffix_shards, "_BALANCING_SAMPLE", 1.0):
        assert_matches_brute_force(spark, make_corpus(), shard_bytes=1500)


def test_edge_case_rows(spark):
    rng = random.Random(5)
    passage = "".join(rng.choices("abcdefgh", k=50))
    long_text = generate_text(rng, 30_000)
    repeated_text = generate_text(rng, 20)
    rows = [
        (1, None),
        (2, ""),
        (None, long_text[:500]),
        (None, None),
        (3, passage[:25]),
        (4, passage[25:]),
        (5, passage),
        (6, f"é{passage[:49]}é"),
        (7, f"é{passage}{passage}é"),
        (7, f"é{passage}{passage}é"),
        (8, f"{repeated_text} {repeated_text}"),
        (8, repeated_text),
        (9, long_text),
        (10, replace_random_words(rng, long_text, 50)),
    ]
    assert_matches_brute_force(spark, rows)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_empty_or_too_short_input(spark, rows):
    assert_matches_brute_force(spark, rows)
