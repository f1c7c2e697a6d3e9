"""Tests for language identification on held-out texts. The toy languages here are synthetic."""

from __future__ import annotations

import random
import string
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.language_id import (
    LanguageModel,
    codewords,
    identify_language,
    filter_identified_languages,
    train_language_model,
)
from tallyhouse.llm.queries import document_languages
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_documents_df, generate_text


def make_labelled_rows(num_languages: int, rows_per_language: int) -> list[tuple]:
    rng = random.Random(13)
    syllables = [
        ["".join(rng.choices(string.ascii_lowercase + "äéж", k=2)) for _ in range(25)]
        for _ in range(num_languages)
    ]
    return [
        (
            doc_id,
            generate_text(rng, 30, syllables[doc_id % num_languages]),
            f"l{doc_id % num_languages}",
        )
        for doc_id in range(num_languages * rows_per_language)
    ]


@pytest.mark.parametrize("languages", [2, 3, 4, 5, 6, 17, 40])
def test_codewords_differ_in_at_least_half_of_their_bits(languages):
    codebook = codewords(languages)
    assert (
        min(np.count_nonzero(a != b) for a, b in combinations(codebook, 2))
        >= codebook.shape[1] / 2
    )


def test_decoding_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codebook = codewords(4)
    model = LanguageModel(
        ("a", "b", "c", "d"), codebook, np.ones(codebook.shape), np.empty(0)
    )
    assert (
        model.decode(3.0 * codebook[2] * (1 - 2 * np.eye(7))).argmax(axis=1) == 2
    ).all()

    differing_bits = np.flatnonzero(codebook[0] != codebook[1])
    margins = 3.0 * codebook[:1]
    reliability = np.ones(codebook.shape)
    margins[0, differing_bits[:2]] *= -1
    reliability[0, differing_bits[:2]] = 0.1
    assert model.decode(margins)[0, 0] == pytest.approx(model.decode(margins)[0, 1])
    assert (
        LanguageModel(model.languages, codebook, reliability, model.weights).decode(
            margins
        )[0, 0]
        > 0.5
    )


def test_held_out_accuracy_on_sample_corpus(spark, medium):
    predictions = document_languages(spark, medium).join(
        spark.read.parquet(f"{medium}/documents.parquet"), "doc_id"
    )
    rows = predictions.select(
        "doc_id",
        "held_out",
        "score",
        (F.col("lang") == F.col("lang_pred")).alias("right"),
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.right for row in rows if row.held_out]) > 0.98


def test_learns_many_languages_without_held_out_labels(spark):
    rows = make_labelled_rows(9, 30)
    masked_rows = [
        (doc_id, text, "wrong" if zlib.crc32(str(doc_id).encode()) % 3 == 1 else lang)
        for doc_id, text, lang in rows
    ]
    result = document_languages(
        spark, {"documents": make_documents_df(spark, masked_rows)}
    )
    assert_same_rows(
        result.select("doc_id", "lang_pred"),
        [(doc_id, lang) for doc_id, _, lang in rows],
    )


def test_edge_case_rows(spark):
    rows = make_labelled_rows(2, 40)
    l0_text, l1_text = rows[0][1], rows[1][1]
    noisy_rows = [(None, l1_text, "l1")] * 500 + [
        (0, None, "l0"),
        (0, "123", "digits"),
        (0, l0_text, None),
    ]
    model = train_language_model(
        make_documents_df(spark, rows + noisy_rows), max_rows=50
    )
    assert model.languages == ("l0", "l1")

    edge_case_rows = [
        (1, None),
        (2, ""),
        (3, "12 ... 😀"),
        (4, "好"),
        (None, l0_text.upper()),
        (5, l1_text, "kept"),
        (5, l1_text, "kept"),
    ]
    docs = make_documents_df(
        spark, [*edge_case_rows, (6, f"{l0_text} " * 100 + f"{l1_text} " * 3000)]
    )
    predictions = (
        docs.select("doc_id", identify_language("text", model).alias("it"))
        .select("doc_id", "it.*")
        .collect()
    )
    by_id = {row.doc_id: row for row in predictions}
    assert [tuple(by_id[doc_id])[1:] for doc_id in (1, 2, 3)] == [
        ("und", 0.0, False)
    ] * 3
    assert by_id[4].ambiguous and [
        by_id[doc_id].lang_pred for doc_id in (None, 5, 6)
    ] == ["l0", "l1", "l1"]

    filtered = filter_identified_languages(docs, model)
    assert filtered.dtypes == docs.dtypes
    assert_same_rows(
        filtered.select("doc_id", "lang"),
        [(None, "l0"), (5, "kept"), (5, "kept"), (6, "l1")],
    )


@pytest.mark.parametrize(
    ("rows", "wanted"),
    [([], []), ([(1, "text")], [("und", 0.0)]), ([(None, "a", "x")], [("x", 1.0)])],
)
def test_zero_or_one_language(spark, rows, wanted):
    assert_same_rows(
        document_languages(spark, {"documents": make_documents_df(spark, rows)}).select(
            "lang_pred", "score"
        ),
        wanted,
    )
