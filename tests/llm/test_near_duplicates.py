"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm.bottom_k import BottomK
from tallyhouse.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_documents_df, replace_random_words, generate_text


def brute_force_near_duplicates(texts: list[str], shingle_size: int) -> list[tuple]:
    tokenized = [
        re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        for text in texts
    ]
    shingles = [
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, 1))
        }
        - {()}
        for tokens in tokenized
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (index, len(shingles[index]), label, index == label)
        for index, label in enumerate(labels)
    ]


def make_corpus() -> list[str]:
    rng = random.Random(2)
    texts = [generate_text(rng, rng.randint(1, 60)) for _ in range(20)]
    for length in (12, 60, 400):
        original = generate_text(rng, length)
        texts += [
            replace_random_words(rng, original, rng.randint(0, length // 30 + 1))
            for _ in range(25)
        ]
    revision = generate_text(rng, 120)
    texts += [revision := replace_random_words(rng, revision, 2) for _ in range(15)]
    boilerplate = generate_text(rng, 70)
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(4, 40))}" for _ in range(60)
    ]
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force(spark):
    texts = make_corpus()
    assert_same_rows(
        find_near_duplicate_groups(make_documents_df(spark, enumerate(texts))),
        brute_force_near_duplicates(texts, 5),
    )


def test_tiled_comparison_matches_brute_force(spark, as_if_large):
    texts = make_corpus()
    groups = find_near_duplicate_groups(
        make_documents_df(spark, enumerate(texts)), BottomK(4), block_shingles=300
    )
    assert_same_rows(groups, brute_force_near_duplicates(texts, 4))


@pytest.mark.parametrize("shingles", [5, 100, 125, 130, 5000])
def test_links_pairs_at_jaccard_threshold_but_not_below(shingles):
    for seed in range(20):
        tokens = [f"{seed}-{index}" for index in range(shingles)]
        for num_shared, expected_links in (
            (shingles * 4 // 5, [(1, 0)]),
            (shingles * 4 // 5 - 1, []),
        ):
            texts = [" ".join(tokens).encode(), " ".join(tokens[:num_shared]).encode()]
            assert (
                list(BottomK(1).links(texts, np.arange(2), np.arange(2)))
                == expected_links
            )


LONG_TEXT = generate_text(random.Random(3), 60_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, None),
    (3, ""),
    (4, " \t\n"),
    (5, "One  two"),
    (6, "one\ntwo"),
    (7, "Émile"),
    (8, "émile"),
    (9, "a b c d e f"),
    (9, "a b c d e f"),
    (None, "a b c d e f"),
    (None, "all alone"),
    (None, None),
    (10, "same id"),
    (10, "SAME ID"),
    (10, "one two"),
    (12, LONG_TEXT),
    (11, f"{LONG_TEXT} more"),
]


def test_edge_case_rows(spark):
    assert_same_rows(
        find_near_duplicate_groups(make_documents_df(spark, EDGE_CASE_ROWS)),
        [
            (1, 0, 1, True),
            (2, 0, 2, True),
            (3, 0, 3, True),
            (4, 0, 4, True),
            (5, 1, 5, True),
            (6, 1, 5, False),
            (7, 1, 7, True),
            (8, 1, 8, True),
            (9, 2, 9, True),
            (9, 2, 9, True),
            (None, 2, 9, False),
            (None, 1, None, True),
            (None, 0, None, True),
            (10, 1, 10, True),
            (10, 1, 10, True),
            (10, 1, 5, False),
            (12, 59_996, 11, False),
            (11, 59_997, 11, True),
        ],
    )


def test_deduplication_keeps_one_row_per_group(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated.select("doc_id"),
        [(doc_id,) for doc_id in (1, 2, 3, 4, 5, 7, 8, 9, None, None, 10, 11)],
    )


def test_empty_input(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).count() == 0
