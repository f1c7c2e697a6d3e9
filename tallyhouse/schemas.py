"""Names and schemas of the source tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(31, 2)
LARGE_COUNT = DecimalType(38, 0)


@dataclass(frozen=True)
class Table:
    """A table's canonical name and schema."""

    name: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return self.schema.fieldNames()

    @property
    def record(self) -> StructType:
        """The CSV record schema: all columns except the sequential ``id``."""
        return StructType([field for field in self.schema if field.name != "id"])


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def _build_change_feed_table(name: str, table: Table) -> Table:
    """Define a CDC table whose rows hold the full post-image; ``op`` is I (insert), U (update) or D (delete)."""
    metadata_schema = _build_schema(
        change_id=LongType(),
        op=StringType(),
        changed_at=TimestampNTZType(),
        batch_no=IntegerType(),
    )
    return Table(name, StructType(metadata_schema.fields + table.schema.fields))


PEOPLE = Table(
    "people_big",
    _build_schema(
        id=LongType(),
        first_name=StringType(),
        last_name=StringType(),
        gender=StringType(),
        department=StringType(),
        salary=IntegerType(),
        country=StringType(),
    ),
)
ORDERS = Table(
    "orders_big",
    _build_schema(
        id=LongType(),
        customer_name=StringType(),
        product_category=StringType(),
        quantity=IntegerType(),
        price_per_unit=PRICE,
        order_date=DateType(),
        country=StringType(),
    ),
)
PEOPLE_REPLICA = Table("people_replica", PEOPLE.schema)

PEOPLE_CHANGES = _build_change_feed_table("people_changes", PEOPLE)
ORDER_CHANGES = _build_change_feed_table("order_changes", ORDERS)

CSV_LINES = _build_schema(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)
PEOPLE_CSV = Table("people_csv", CSV_LINES)
ORDERS_CSV = Table("orders_csv", CSV_LINES)

WORD_LISTS = Table(
    "word_lists",
    _build_schema(list_name=StringType(), slot=IntegerType(), entry=StringType()),
)
PRICE_RANGES = Table(
    "price_ranges",
    _build_schema(product_category=StringType(), low_price=PRICE, high_price=PRICE),
)

TABLES = {
    table.name: table
    for table in (
        PEOPLE,
        ORDERS,
        PEOPLE_REPLICA,
        PEOPLE_CHANGES,
        ORDER_CHANGES,
        PEOPLE_CSV,
        ORDERS_CSV,
        WORD_LISTS,
        PRICE_RANGES,
    )
}
