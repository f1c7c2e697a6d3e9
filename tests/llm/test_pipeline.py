"""Tests that each pipeline stage takes effect and preserves clean documents. The corpus and secret are synthetic."""

from __future__ import annotations

import random

import corpus_pipeline
from tallyhouse.llm.tables import BENCHMARK
from tallyhouse.scratch import materialize
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    make_df,
    generate_text,
)


def test_each_stage_removes_targeted_content(spark):
    rng = random.Random(17)
    benchmark_item = generate_text(rng, 25)
    clean_texts = [generate_text(rng, 100) for _ in range(40)]
    rows = [
        (doc_id, text, "en", "large" if doc_id < 35 else "small")
        for doc_id, text in enumerate(clean_texts)
    ]
    rows += [
        (100, None),
        (101, "12345"),
        (102, clean_texts[0]),
        (103, replace_random_words(rng, clean_texts[1], 1)),
        (None, clean_texts[2]),
        rows[3],
        (104, f"{generate_text(rng, 50)} {benchmark_item}"),
        (105, f"{generate_text(rng, 50)} password: tr0ub4dor", None, "small"),
    ]
    docs, source = make_documents_df(spark, rows), {
        "benchmark": make_df(spark, BENCHMARK, [(1, benchmark_item)])
    }
    input_dtypes, ids_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, source))
        ids_by_stage[name] = sorted(
            (row.doc_id for row in docs.collect()),
            key=lambda doc_id: -1 if doc_id is None else doc_id,
        )

    assert ids_by_stage["language_id"] == [
        None,
        *sorted([*range(40), 3]),
        102,
        103,
        104,
        105,
    ]
    assert ids_by_stage["near_dedup"] == [*range(40), 104, 105]
    assert (
        ids_by_stage["decontamination"]
        == ids_by_stage["secret_scan"]
        == [*range(40), 105]
    )
    assert docs.filter("doc_id = 105").first().text.endswith(" password: [SECRET]")
    assert (
        ids_by_stage["source_mix"].count(39) > 1
        and 20 < sum(doc_id < 35 for doc_id in ids_by_stage["source_mix"]) < 35
    )


def test_empty_corpus(spark):
    assert (
        corpus_pipeline.run(
            spark,
            {
                "documents": make_documents_df(spark, []),
                "benchmark": make_df(spark, BENCHMARK, []),
            },
        ).count()
        == 0
    )
