"""Jobs that run each operator on the standard tables. Each takes a session and a source and returns a report."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.bottom_k import BottomK
from tallyhouse.llm.chat import (
    ChatTemplate,
    find_multipart_conversations,
    format_conversations,
)
from tallyhouse.llm.decontamination import flag_contaminated
from tallyhouse.llm.documents import build_corpus_lookup
from tallyhouse.llm.language_id import identify_language, train_language_model
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.near_duplicates import find_near_duplicate_groups
from tallyhouse.llm.quality_rules import BASE_COUNTS, evaluate_quality
from tallyhouse.llm.repeated_passages import remove_repeated_passages
from tallyhouse.llm.secret_scan import SECRET_PATTERNS, secret_spans
from tallyhouse.llm.tables import BENCHMARK, CONVERSATIONS, DOCUMENTS, PAGES
from tallyhouse.llm.token_counts import token_counts
from tallyhouse.llm.vocabularies import read_word_pieces
from tallyhouse.llm.warc import read_warc, write_warc
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sources.tables import Source, read_table

_DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
_BATCH_ROWS = 10_000
_CHAT_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def source_mix(spark: SparkSession, source: Source) -> DataFrame:
    """List the document occurrences in a corpus-sized training stream with smoothed source proportions."""
    mixed_df = mix_sources(read_table(spark, source, DOCUMENTS))
    return mixed_df.select(
        "doc_id", "source", "n_tokens", "weight", "epoch", "position"
    )


def near_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.8 on four-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, source, DOCUMENTS), BottomK(shingle_words=4)
    )


def archived_pages(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Write the pages as WARC files to the new directory ``target``, then read back each page's record metadata."""
    output_dir = target or new_scratch_path(spark)
    write_warc(read_table(spark, source, PAGES), output_dir)
    return read_warc(spark, output_dir).select(
        F.col("headers")["page-id"].cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("headers")["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def secret_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of the pattern matches, but never secret values."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    scanned_df = read_table(spark, source, DOCUMENTS).select(
        "doc_id", secret_spans("text").alias("found")
    )
    return scanned_df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, source: Source) -> DataFrame:
    """Report how much of each document repeats 50 or more bytes of an earlier one, with a digest of the remainder."""
    return remove_repeated_passages(read_table(spark, source, DOCUMENTS)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_tokens(
    spark: SparkSession, source: Source, *, vocabulary: str | None = None
) -> DataFrame:
    """Count words and tokens per document. ``vocabulary`` is a path, defaulting to a file in ``TOKENIZER_DIR``."""
    word_pieces = read_word_pieces(
        vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_VOCABULARY)
    )
    counts_df = read_table(spark, source, DOCUMENTS).select(
        "doc_id", token_counts("text", word_pieces).alias("counts")
    )
    return counts_df.select("doc_id", "counts.*")


def benchmark_contamination(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether each document contains benchmark items, how many, and how closely they match."""
    return flag_contaminated(
        read_table(spark, source, DOCUMENTS), read_table(spark, source, BENCHMARK)
    )


def document_languages(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each document's language. A third of the documents are ``held_out`` of training to measure accuracy."""
    docs = read_table(spark, source, DOCUMENTS)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = train_language_model(docs.where(~held_out))
    predictions = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        identify_language("text", model).alias("verdict"),
    )
    return predictions.select("doc_id", "held_out", "verdict.*")


def document_quality(spark: SparkSession, source: Source) -> DataFrame:
    """Report each document's base counts and whether it passes the quality limits for its language and source."""
    quality_df = evaluate_quality(read_table(spark, source, DOCUMENTS))
    return quality_df.select(
        "doc_id", *BASE_COUNTS, "base_failed", "kept", "failed_rules"
    )


def chat_digests(spark: SparkSession, source: Source) -> DataFrame:
    """Format the conversations, then hash the turns and loss-span text parsed back from the output.

    Single-part conversations are hashed in the task that formats them. Digests of separate parts cannot be combined,
    so only multipart conversations need a second shuffle, which streams each one through a single task.
    """
    template = ChatTemplate()
    turns = read_table(spark, source, CONVERSATIONS)
    multipart_lookup = build_corpus_lookup(
        find_multipart_conversations(turns), ["conv_id"], weight="n_turns"
    )
    single_part_digests = _parse_formatted_parts(
        format_conversations(multipart_lookup.attach(turns, "anti"), template), template
    ).select(
        "conv_id",
        "n_turns",
        F.sha2("lines", 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.col("characters").alias("formatted_chars"),
    )
    if not multipart_lookup.size_in_bytes:
        return single_part_digests
    parts = format_conversations(multipart_lookup.attach(turns, "semi"), template)
    sorted_parts = _parse_formatted_parts(
        parts.repartition("conv_id").sortWithinPartitions("conv_id", "part"), template
    )
    return single_part_digests.unionByName(
        sorted_parts.mapInArrow(
            _digest_conversations, from_arrow_schema(_CHAT_DIGEST_SCHEMA)
        )
    )


def _parse_formatted_parts(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    formatted = F.col("formatted")
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    return parts.withColumn("turns", template.turns(formatted)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(lines, "").alias("lines"),
        F.array_join(template.trained_texts(formatted, F.col("loss_spans")), "").alias(
            "trained"
        ),
        F.length(formatted).cast("long").alias("characters"),
    )


def _digest_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    rows = (
        _digest_conversation(conv_id, group)
        for conv_id, group in groupby(parts, lambda part: part["conv_id"])
    )
    while batch_rows := list(islice(rows, _BATCH_ROWS)):
        yield pa.record_batch(list(zip(*batch_rows)), _CHAT_DIGEST_SCHEMA)


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns_hash.update(part["lines"].encode())
        loss_hash.update(part["trained"].encode())
        n_turns += part["n_turns"]
        loss_chars += len(part["trained"])
        formatted_chars += part["characters"]
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
