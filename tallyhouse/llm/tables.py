"""Names and schemas of the corpus tables."""

from __future__ import annotations

from pyspark.sql.types import DataType, LongType, StringType, StructField, StructType

from tallyhouse.schemas import Table

_LONG, _TEXT = LongType(), StringType()


def _table(name: str, **column_types: DataType) -> Table:
    return Table(
        name,
        StructType(
            [
                StructField(column, data_type)
                for column, data_type in column_types.items()
            ]
        ),
    )


DOCUMENTS = _table(
    "documents", doc_id=_LONG, text=_TEXT, lang=_TEXT, source=_TEXT, n_chars=_LONG
)
PAGES = _table("pages", page_id=_LONG, url=_TEXT, html=_TEXT)
BENCHMARK = _table("benchmark", item_id=_LONG, text=_TEXT)
CONVERSATIONS = _table(
    "conversations", conv_id=_LONG, turn=_LONG, role=_TEXT, text=_TEXT
)
