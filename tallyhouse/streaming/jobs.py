"""Streaming jobs. Each reads a folder of tables, incrementally updates a store and returns its latest result.

Rerunning a job with the same ``target`` resumes from its checkpoint. Replaying a batch after a failure is
idempotent, and results do not depend on row arrival order or batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.literals import create_empty_df
from tallyhouse.functions.measures import AMOUNT_SQL, total_amount
from tallyhouse.operators.changes import INSERT
from tallyhouse.operators.summary import Summary
from tallyhouse.operators.top_k import (
    descending_order,
    top_k_per_group,
    top_k_with_rank,
)
from tallyhouse.plans.sales import sales_metrics, sales_summary
from tallyhouse.plans.staff import SALARY_SUMMARY, mean_of_department_means
from tallyhouse.schemas import ORDER_CHANGES, ORDERS, ORDERS_CSV, PEOPLE, PEOPLE_CHANGES
from tallyhouse.sources.csv_files import route_lines
from tallyhouse.sources.loads import QUARANTINE_TABLE, TYPED_ORDERS
from tallyhouse.sources.mirror import PART, Mirror, IncrementalReport
from tallyhouse.sources.store import Store, publish
from tallyhouse.sources.tables import read_table
from tallyhouse.streaming.feeds import AVAILABLE_NOW, StreamTrigger

_INGESTED = "ingested_order_lines"


def _merge_change_stream(
    mirror: Mirror, changes: DataFrame, pace: StreamTrigger
) -> None:
    pace.run(
        changes.writeStream.foreachBatch(lambda batch_df, _: mirror.merge(batch_df)),
        mirror.store,
        mirror.name,
    )


def _route_orders(lines: DataFrame) -> DataFrame:
    return route_lines(lines, ORDERS.record, TYPED_ORDERS, QUARANTINE_TABLE.name)


def read_ingested_tables(store: Store) -> dict[str, DataFrame]:
    """Read the typed orders and quarantined lines committed by :func:`stream_ingest_orders_csv`."""
    schema = _route_orders(create_empty_df(store.spark, ORDERS_CSV.schema)).schema
    lines = store.spark.read.schema(schema).parquet(f"{store.path}/{_INGESTED}")
    columns = {
        TYPED_ORDERS: ["file_name", "line_no", *ORDERS.record.names],
        QUARANTINE_TABLE.name: QUARANTINE_TABLE.columns,
    }
    return {
        name: lines.filter(F.col("destination") == name).select(*cols)
        for name, cols in columns.items()
    }


def stream_ingest_orders_csv(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest valid order lines exactly once as they arrive, and quarantine invalid ones.

    The input is the raw line table ``orders_csv``. The typed and quarantine tables are two partitions of one file
    sink, so each line is parsed once and a single commit covers both. Read them with :func:`read_ingested_tables`.
    """
    store = Store(spark, target)
    routed = _route_orders(pace.read(spark, folder, ORDERS_CSV))
    writer = routed.writeStream.format("parquet").partitionBy("destination")
    pace.run(writer.option("path", f"{store.path}/{_INGESTED}"), store, _INGESTED)
    return read_ingested_tables(store)[TYPED_ORDERS]


def stream_revenue_by_category(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the order count, total quantity, maximum price and revenue per category as orders arrive."""
    store = Store(spark, target)
    name = "revenue_by_category"
    totals = (
        pace.read(spark, folder, ORDERS)
        .groupBy("product_category")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("quantity").alias("total_quantity"),
            F.max("price_per_unit").alias("max_price"),
            total_amount().alias("total_revenue"),
        )
    )
    writer = totals.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: publish(store, name, batch_df)
    )
    pace.run(writer, store, name)
    return store.current().get(name, create_empty_df(spark, totals.schema))


def stream_hourly_sales(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Aggregate new orders by hour and category from a change feed with duplicate and late events.

    An event counts toward its event-time hour however late it arrives, so no watermark could safely expire its id.
    Inserts are therefore deduplicated in a mirror keyed by ``change_id`` rather than in unbounded streaming state.
    """
    # date_trunc would convert through the session time zone and shift the hours around a DST transition.
    midnight = F.col("changed_at").cast("date").cast("timestamp_ntz")
    sale_columns = {
        "id": F.col("change_id"),
        "hour_start": F.timestamp_add("hour", F.hour("changed_at"), midnight),
    }
    hourly_summary = sales_summary("hour_start", "product_category")

    mirror = Mirror(Store(spark, target), "hourly_sales", hourly_summary)
    empty_sales = create_empty_df(spark, ORDER_CHANGES.schema).withColumns(sale_columns)
    mirror.seed(
        empty_sales.select("id", *hourly_summary.keys, "quantity", "price_per_unit")
    )
    _merge_change_stream(
        mirror,
        pace.read(spark, folder, ORDER_CHANGES)
        .filter(F.col("op") == INSERT)
        .withColumns(sale_columns),
        pace,
    )
    return (
        mirror.current_summary()
        .select(*hourly_summary.keys, *sales_metrics())
        .drop("total_quantity")
    )


def stream_sync_people(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Mirror the staff table by merging its change feed; each row records the last change applied to it."""
    mirror = Mirror(Store(spark, target), "people_mirror")
    mirror.seed(read_table(spark, folder, PEOPLE))
    _merge_change_stream(mirror, pace.read(spark, folder, PEOPLE_CHANGES), pace)
    return mirror.current_rows()


def stream_top_customers(
    spark: SparkSession,
    folder: str,
    *,
    limit: int = 10,
    target: str | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the top customers by total spending as orders are inserted, updated and deleted."""
    sort_order = descending_order("spending_sum", "customer_name")

    def select_partition_top_k(customers: DataFrame) -> DataFrame:
        return top_k_per_group(customers, [PART], sort_order, limit).select(
            PART, "customer_name", "spending_sum"
        )

    def select_global_top_k(customers: DataFrame) -> DataFrame:
        ranked = top_k_with_rank(customers, sort_order, limit)
        return ranked.select(
            "place", "customer_name", F.col("spending_sum").alias("total_spending")
        )

    spending_summary = Summary(("customer_name",), {"spending": AMOUNT_SQL})
    mirror = Mirror(
        Store(spark, target),
        "top_customers",
        spending_summary,
        IncrementalReport(
            select_partition_top_k, select_global_top_k, f"limit={limit}"
        ),
    )
    mirror.seed(
        read_table(spark, folder, ORDERS).select(
            "id", "customer_name", "quantity", "price_per_unit"
        )
    )
    _merge_change_stream(mirror, pace.read(spark, folder, ORDER_CHANGES), pace)
    return mirror.current_report()


def stream_country_pairs(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each country's headcount, pair count and mean of department mean salaries from the staff change feed."""

    def aggregate_by_country(summary: DataFrame) -> DataFrame:
        headcount = F.sum("row_count")
        pair_count = F.when(F.col("country").isNull(), 0).otherwise(
            headcount * headcount
        )
        metrics = [
            headcount.alias("cnt"),
            pair_count.alias("total_pairs"),
            mean_of_department_means(),
        ]
        return summary.groupBy(PART, "country").agg(*metrics)

    mirror = Mirror(
        Store(spark, target),
        "country_pairs",
        SALARY_SUMMARY,
        IncrementalReport(aggregate_by_country, lambda df: df),
    )
    mirror.seed(
        read_table(spark, folder, PEOPLE).select(
            "id", "country", "department", "salary"
        )
    )
    _merge_change_stream(mirror, pace.read(spark, folder, PEOPLE_CHANGES), pace)
    return mirror.current_report()
