"""Shared helpers for keying texts by content and joining operator results back to the documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import Lookup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Shuffling a corpus costs far more than broadcasting a table of this size.
_MAX_BROADCAST_BYTES = 32 << 20


def text_key(text: Column | str) -> Column:
    """Return a 16-byte content hash to use as a join key. Unlike an id, it is never null and is collision-resistant."""
    return F.unhex(F.substring(F.sha2(F.coalesce(text, F.lit("")), 256), 1, 32))


def wrap_rows_in_struct(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest each document in a ``row`` struct alongside the given columns, to avoid column name collisions."""
    return docs.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def build_corpus_lookup(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> Lookup:
    """Build a lookup for joining ``df`` to the corpus: a broadcast join up to 32 MiB, otherwise a shuffle join."""
    return Lookup(df, keys, weight, broadcast_up_to=_MAX_BROADCAST_BYTES)
