"""End-to-end report pipelines that start from a stored table, input files or generated data."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import rounded_mean
from tallyhouse.operators.ordering import number_rows
from tallyhouse.operators.stacking import stack
from tallyhouse.operators.top_k import descending_order, top_k_with_rank
from tallyhouse.plans import loading, sales, staff
from tallyhouse.schemas import MONEY_TOTAL, ORDERS, PEOPLE, TABLES, Table
from tallyhouse.scratch import (
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
)
from tallyhouse.sources.csv_files import Dialect, read_csv_lines
from tallyhouse.sources.delivery import (
    publish_export,
    resolve_export_path,
    get_sorted_export_partitions,
)
from tallyhouse.sources.layouts import Csv
from tallyhouse.sources.loads import replace_from_csv
from tallyhouse.sources.store import Release, Store
from tallyhouse.sources.tables import (
    Source,
    has_table,
    read_with_source_schema,
    read_input_lines,
    read_table_snapshot,
    read_table,
)

log = logging.getLogger(__name__)

DEFAULT_STATEMENT = """
    SELECT country, department, count(*) AS cnt, avg(salary) AS avg_salary
    FROM people_big
    GROUP BY country, department
"""
HANDOVER = Dialect(("country", "salary", "last_name", "first_name", "department"), ";")

_PREVIEW_ROWS = 10
_MAX_RANKED_BY_ONE_TASK = 10_000


def sql_over_view(
    spark: SparkSession, source: Source, *, statement: str = DEFAULT_STATEMENT
) -> DataFrame:
    """Run a SQL statement, registering the source tables it references as temp views and replacing existing ones."""
    for name in TABLES.keys() & set(re.findall(r"\w+", statement.lower())):
        if has_table(spark, source, TABLES[name]):
            read_with_source_schema(
                spark, source, TABLES[name]
            ).createOrReplaceTempView(name)
        else:
            spark.catalog.dropTempView(name)
    return spark.sql(statement)


def _build_row_count_report(summary: DataFrame) -> DataFrame:
    return summary.agg(
        F.lit(1).alias("place"), F.coalesce(F.sum("row_count"), F.lit(0)).alias("total")
    )


def _label_column(column: str | None) -> Column:
    return (F.col(column) if column else F.lit(None)).cast("string").alias("label")


def people_report_run(spark: SparkSession, source: Source) -> DataFrame:
    """Run the staff reports: row count, department means, top countries, top salaries and same-country pairs.

    Four of the five reports share one summary, so the table is scanned only twice. It remains registered as
    the temp view ``people_big``.
    """
    people = read_table_snapshot(spark, source, PEOPLE)
    people.createOrReplaceTempView(PEOPLE.name)
    summary = materialize(staff.SALARY_SUMMARY.of(people))

    departments = staff.SALARY_SUMMARY.roll_up(summary, "department").select(
        _label_column("department"),
        rounded_mean(F.col("salary_sum"), F.col("salary_count")).alias("avg_salary"),
    )
    countries = summary.groupBy(_label_column("country")).agg(
        staff.mean_of_department_means()
    )
    top_earners = top_k_with_rank(
        people.select("id", "salary"), descending_order("salary", "id"), 10
    )
    reports = {
        "rows": _build_row_count_report(summary),
        "department": top_k_with_rank(departments, [F.desc_nulls_last("label")], 10),
        "country": top_k_with_rank(
            countries, descending_order("avg_salary", "label"), 10
        ),
        "salary": top_earners.select(
            "place", _label_column("id"), F.col("salary").alias("total")
        ),
        "pairs": staff.same_country_pairs(summary).withColumn("place", F.lit(1)),
    }
    return stack("report", reports).select(
        "report", "place", "label", "total", "avg_salary"
    )


def orders_report_run(spark: SparkSession, source: Source) -> DataFrame:
    """Run the sales reports: row count, highest price, top categories, revenue and top customers.

    The table remains registered as the temp view ``orders_big``.
    """
    orders = read_table_snapshot(spark, source, ORDERS)
    orders.createOrReplaceTempView(ORDERS.name)
    return _build_sales_reports(orders, F.col("id"), numbered=True)


def _build_sales_reports(
    orders: DataFrame, order_label: Column, numbered: bool
) -> DataFrame:
    """Union the five sales reports, each with ``label``, ``figure`` and, if ``numbered``, a rank in ``place``."""

    def format_report(rows: DataFrame, label: Column, metric_col: str) -> DataFrame:
        rank_cols = [F.col("place").cast("int")] if numbered else []
        return rows.select(
            *rank_cols,
            label.alias("label"),
            F.col(metric_col).cast(MONEY_TOTAL).alias("figure"),
        )

    def build_top_k_report(
        rows: DataFrame, key: str, metric_col: str, k: int
    ) -> DataFrame:
        label = order_label if key == "id" else F.col(key)
        return format_report(
            top_k_with_rank(rows, descending_order(metric_col, key), k),
            label.cast("string"),
            metric_col,
        )

    categories, metrics = materialize_with_metrics(
        sales.sales_summary("product_category").of(
            orders, F.max("price_per_unit").alias("top_price")
        ),
        count=F.count("*"),
        top_price=F.max("top_price"),
    )
    # This predicate is pushed down and checked against file statistics, avoiding another full table scan.
    max_price_orders = orders.filter(
        F.col("price_per_unit").eqNullSafe(F.lit(metrics["top_price"]))
    )
    revenue = categories
    revenue_ordering = descending_order("revenue_sum", "product_category")
    if numbered and metrics["count"] <= _MAX_RANKED_BY_ONE_TASK:
        revenue = top_k_with_rank(categories, revenue_ordering, metrics["count"])
    elif numbered:
        revenue = number_rows(categories, revenue_ordering, "place")
    reports = {
        "rows": format_report(
            _build_row_count_report(categories), _label_column(None), "total"
        ),
        "price": build_top_k_report(max_price_orders, "id", "price_per_unit", 1),
        "quantity": build_top_k_report(
            categories, "product_category", "quantity_sum", 3
        ),
        "revenue": format_report(revenue, F.col("product_category"), "revenue_sum"),
        "spending": build_top_k_report(
            sales.spending(orders, "customer_name"),
            "customer_name",
            "total_spending",
            10,
        ),
    }
    return stack("report", reports)


def _log_preview(release: Release, table: Table) -> None:
    """Log the first rows of a table. Ids start at 1 after a load, so filtering on id enables data skipping."""
    rows = sorted(release[table.name].filter(F.col("id") <= _PREVIEW_ROWS).collect())
    log.info("First rows of %s:\n%s", table.name, "\n".join(map(str, rows)))


def people_files_to_reports(
    spark: SparkSession,
    source: Source,
    *,
    files: str | None = None,
    columns: Sequence[str] | None = None,
    delimiter: str = ",",
    target: str | None = None,
) -> DataFrame:
    """Load staff CSV files into a validated table and return its row count and the three salary reports."""
    dialect = Dialect(columns, delimiter)
    lines = read_input_lines(spark, source, PEOPLE, files, dialect)
    release = replace_from_csv(Store(spark, target), PEOPLE, lines, dialect)
    _log_preview(release, PEOPLE)

    def format_report(
        rows: DataFrame, label_col: str | None, metric_col: str
    ) -> DataFrame:
        return rows.select(
            _label_column(label_col), F.col(metric_col).cast("double").alias("figure")
        )

    reports = {
        "rows": format_report(release[PEOPLE.name].groupBy().count(), None, "count"),
        "department": format_report(
            staff.avg_salary_by_department(spark, release), "department", "avg_salary"
        ),
        "country": format_report(
            staff.nested_avg_salary(spark, release), "country", "avg_salary"
        ),
        "salary": format_report(staff.top_salaries(spark, release), "id", "salary"),
    }
    return stack("report", reports)


def orders_files_to_reports(
    spark: SparkSession,
    source: Source,
    *,
    files: str | None = None,
    columns: Sequence[str] | None = None,
    delimiter: str = ",",
    target: str | None = None,
) -> DataFrame:
    """Load order CSV files into a validated table and return its row count and the four sales reports.

    The highest-priced order is identified by its source file and line number.
    """
    dialect = Dialect(columns, delimiter)
    lines = read_input_lines(spark, source, ORDERS, files, dialect)
    release = replace_from_csv(
        Store(spark, target), ORDERS, lines, dialect, keep_origin=True
    )
    _log_preview(release, ORDERS)
    return _build_sales_reports(
        release[ORDERS.name], F.concat_ws(":", "file_name", "line_no"), numbered=False
    )


def generate_load_report(
    spark: SparkSession,
    source: Source,
    *,
    rows: int | None = None,
    seed: int = 42,
    csv_target: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Generate synthetic orders, write them as CSV, load the files and return sales metrics per category.

    Each step is deterministic and fully overwrites its output, so an interrupted run can safely be
    retried.
    """
    rows = read_table(spark, source, ORDERS).count() if rows is None else rows
    csv_target = resolve_output_folder(spark, csv_target, "export")
    loading.generate_orders(spark, source, rows=rows, seed=seed, target=csv_target)
    lines = read_csv_lines(
        spark, resolve_export_path(spark, csv_target, "orders"), ORDERS.record
    )
    release = replace_from_csv(Store(spark, target), ORDERS, lines, expected_rows=rows)
    categories = sales.sales_summary("product_category").of(release[ORDERS.name])
    return categories.select("product_category", *sales.sales_metrics())


def people_csv_handover(
    spark: SparkSession,
    source: Source,
    *,
    path: str | None = None,
    columns: Sequence[str] = HANDOVER.columns,
    delimiter: str = HANDOVER.delimiter,
    target: str | None = None,
) -> DataFrame:
    """Export the staff table, sorted by id, as CSV to a fixed ``path`` and reload it as a downstream consumer would.

    The loaded table has new sequential ids, and is only published if its row count matches the source.
    """
    people = read_table_snapshot(spark, source, PEOPLE)
    dialect = Dialect(columns, delimiter)
    path = path or resolve_export_path(spark, None, "people")
    sorted_people = people.repartitionByRange(
        get_sorted_export_partitions(spark), "id"
    ).sortWithinPartitions("id")
    publish_export(
        sorted_people.select(*dialect.fields(PEOPLE.record).names),
        path,
        Csv(delimiter=delimiter),
    )
    lines = read_csv_lines(spark, path, PEOPLE.record, dialect)
    return replace_from_csv(
        Store(spark, target), PEOPLE, lines, dialect, expected_rows=people.count()
    )[PEOPLE.name]
