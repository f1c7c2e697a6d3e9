"""Tests that quality limits are fitted per language and source, and that quantile sketches meet their error bound."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tallyhouse.llm import quantile_sketch
from tallyhouse.llm.quality_rules import (
    evaluate_quality,
    filter_by_quality,
    fit_limits,
    sketch_ratios,
    text_counts,
)
from tallyhouse.llm.queries import document_quality
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_documents_df, generate_text, generate_words


def test_merged_sketches_estimate_quantiles_within_error_bound(spark):
    values = np.append(np.random.default_rng(14).lognormal(0, 3, 1500), np.zeros(500))
    dfs = [
        spark.createDataFrame(
            [("k", value) for value in chunk.tolist()], "key string, x double"
        )
        for chunk in np.split(values, [300])
    ]
    sketch_a, sketch_b = (quantile_sketch.sketch(df, ["key"], "x") for df in dfs)
    probabilities = {"a": 0.1, "b": 0.5, "c": 0.99}
    (estimates,) = quantile_sketch.estimate_quantiles(
        quantile_sketch.merge(sketch_a.union(sketch_b), ["key"]), ["key"], probabilities
    ).collect()
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert estimates.n == 2000
    assert [estimates[name] for name in probabilities] == pytest.approx(
        exact, rel=quantile_sketch.RELATIVE_ERROR
    )


def make_corpus() -> list[tuple]:
    rng = random.Random(15)

    def generate_code():
        return " ".join(f"${word}" for word in generate_words(rng, 40))

    rows = [(0, generate_text(rng, 40), "en", "news") for _ in range(400)] + [
        (0, generate_code(), "en", "scripts") for _ in range(110)
    ]
    return [
        *rows,
        (1, generate_code(), "en", "news"),
        (2, generate_code(), "en", None),
        (3, generate_code(), None, "scripts"),
    ]


def test_limits_depend_on_language_and_source(spark, at_both_sizes):
    failed = evaluate_quality(make_documents_df(spark, make_corpus())).filter(
        "NOT kept"
    )
    assert_same_rows(
        failed.select("doc_id", "base_failed", "failed_rules"),
        [(doc_id, False, ["symbols"]) for doc_id in (1, 2, 3)],
    )


def test_fitted_limits_filter_new_documents(spark):
    counts = make_documents_df(spark, make_corpus()).select(
        "lang", "source", text_counts("text").alias("counts")
    )
    limits = fit_limits(sketch_ratios(counts.select("lang", "source", "counts.*")))
    code = make_corpus()[-1][1]
    docs = make_documents_df(
        spark,
        [
            (1, code, "en", "news"),
            (2, code, "en", "scripts"),
            (3, code, "new"),
            (4, "short", "new"),
        ],
    )
    filtered = filter_by_quality(docs, limits)
    assert filtered.dtypes == docs.dtypes and sorted(
        row.doc_id for row in filtered.collect()
    ) == [2, 3]


def test_text_counts_for_edge_case_rows(spark):
    eight_words = "a b c d e f g h"
    filler = " ".join(map(str, range(42)))
    rows = [
        (1, None),
        (2, ""),
        (None, "é😀 #|\n \n \né😀 #|\né😀 #|\r"),
        (3, "x\xa0y"),
        (3, "x\xa0y"),
        (4, f"{eight_words} i {eight_words} i {filler}"),
        (5, f"{eight_words} i {eight_words} i {filler[2:]}"),
        (6, "w " * 300_000),
    ]
    result = document_quality(
        spark, {"documents": make_documents_df(spark, rows)}
    ).drop("failed_rules")
    assert_same_rows(
        result,
        [
            (1, 0, 0, 0, 0, 0, True, False),
            (2, 0, 0, 0, 0, 0, True, False),
            (None, 6, 12, 6, 1, 0, True, False),
            (3, 1, 3, 0, 0, 0, True, False),
            (3, 1, 3, 0, 0, 0, True, False),
            (4, 60, 92, 0, 0, 18, False, True),
            (5, 59, 91, 0, 0, 18, True, False),
            (6, 300_000, 300_000, 0, 0, 300_000, True, False),
        ],
    )


def test_empty_input(spark):
    assert evaluate_quality(make_documents_df(spark, [])).count() == 0
