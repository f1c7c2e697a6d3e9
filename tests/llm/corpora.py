"""Builders for small test corpora. All words are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.llm.tables import DOCUMENTS
from tallyhouse.schemas import Table

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ter",
    "sun",
    "pé",
    "dra",
    "vo",
    "nü",
    "is",
    "gor",
    "eb",
    "ti",
    "ra",
    "qu",
    "zel",
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "text_key",
    "node",
    "size",
    "start",
    "block",
    "weight",
    "kept",
    "score",
    "index",
    "digest",
    "n_words",
)


def generate_words(
    rng: random.Random, num_words: int, syllables: Sequence[str] = _SYLLABLES
) -> list[str]:
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def generate_text(
    rng: random.Random, num_words: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    return " ".join(generate_words(rng, num_words, syllables))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def make_df(spark: SparkSession, table: Table, rows: Iterable[Sequence]) -> DataFrame:
    """Create a three-partition DataFrame with ``CONFLICTING_COLUMNS`` added. Missing trailing values are null."""
    records = [dict(zip(table.columns, row)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(table.schema)), table.schema
    )
    return df.repartition(3).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    )


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, DOCUMENTS, rows)
