"""Tests that reports on the sample corpus match reference SQL that uses no sketches, suffix arrays or archives."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from tallyhouse.llm import queries, queries_sql
from tallyhouse.llm.tables import PAGES
from tallyhouse.sources.tables import table_path
from tests.comparing import assert_matches_sql


def test_near_duplicates(spark, medium):
    assert_matches_sql(
        queries.near_duplicates(spark, medium), queries_sql.NEAR_DUPLICATES, medium
    )


def test_repeated_passages(spark, medium):
    assert_matches_sql(
        queries.repeated_passages(spark, medium), queries_sql.REPEATED_PASSAGES, medium
    )


def test_archived_pages_with_duplicate_crawls(spark, medium, tmp_path):
    pages = pq.read_table(table_path(medium, PAGES), columns=list(PAGES.columns))
    recrawled = pages.set_column(0, "page_id", pc.add(pages["page_id"], 10**12))[
        : len(pages) // 2
    ]
    pq.write_table(
        pa.concat_tables([pages, recrawled], promote_options="default"),
        table_path(tmp_path, PAGES),
    )
    archived = queries.archived_pages(spark, tmp_path)
    assert_matches_sql(archived, queries_sql.ARCHIVED_PAGES, tmp_path)
    assert not archived.filter("record_type = 'revisit'").isEmpty()


def test_secrets_with_known_patterns(spark, medium):
    counts = queries.secret_report(spark, medium).drop("base_sha256", "spans")
    assert_matches_sql(counts, queries_sql.SECRETS_BY_SHAPE, medium)


def test_base_quality_counts(spark, medium):
    counts = queries.document_quality(spark, medium).drop("kept", "failed_rules")
    assert_matches_sql(counts, queries_sql.BASE_QUALITY_COUNTS, medium)


def test_flags_only_documents_containing_benchmark_items(spark, medium):
    flagged = (
        queries.benchmark_contamination(spark, medium)
        .filter("contaminated")
        .select("doc_id")
    )
    assert_matches_sql(flagged, queries_sql.DOCUMENTS_WITH_WHOLE_ITEMS, medium)
