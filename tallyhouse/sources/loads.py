"""Load DataFrames and CSV lines into a store's keyed tables. All loads are validated before they are published."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.errors import VerificationError
from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.ordering import sort_into_partitions, with_running_sum
from tallyhouse.operators.quality import compute_key_stats
from tallyhouse.schemas import CSV_LINES, Table
from tallyhouse.scratch import (
    materialize_with_metrics,
    observe_metrics,
    passing_scratch,
)
from tallyhouse.sources.csv_files import (
    HEADER_LINE,
    DEFAULT_DIALECT,
    Dialect,
    parse_lines,
    route_lines,
)
from tallyhouse.sources.store import Draft, Release, Store

log = logging.getLogger(__name__)

TYPED_ORDERS = "typed_orders"
QUARANTINE_TABLE = Table(
    "quarantine", StructType([*CSV_LINES, StructField("reason", StringType())])
)

# Files are processed in blocks of 2**20 lines, so one huge file parallelizes as well as many small ones.
_BLOCK_BITS = 20
_MAX_ABORTED_FILES_LOGGED = 20


def file_log_name(table: Table) -> str:
    """Return the name of the file log table, which records each file's status and first bad line per load."""
    return f"{table.name}_files"


def drop_with_file_log(draft: Draft, table: Table) -> None:
    """Drop a table and its file log before replacing it, so its source files no longer count as loaded."""
    draft.drop(table.name)
    draft.drop(file_log_name(table))


def _validate_and_get_max_id(df: DataFrame, table: Table) -> int:
    key_stats = compute_key_stats(df, "id")
    if key_stats.distinct != key_stats.rows:
        raise VerificationError(
            f"{table.name} has {key_stats.rows} rows but {key_stats.distinct} different ids."
        )
    return key_stats.high or 0


def replace_table(store: Store, table: Table, df: DataFrame) -> Release:
    """Overwrite a table with ``df``, cast to its schema. Fails, keeping the old table, unless ``id`` is unique."""
    typed_df = df.select(
        *[F.col(field.name).cast(field.dataType) for field in table.schema]
    )
    with store.draft() as draft:
        drop_with_file_log(draft, table)
        _validate_and_get_max_id(draft.write(table.name, typed_df), table)
        return draft.publish()


def replace_from_csv(
    store: Store,
    table: Table,
    lines_df: DataFrame,
    dialect: Dialect = DEFAULT_DIALECT,
    keep_origin: bool = False,
    expected_rows: int | None = None,
) -> Release:
    """Overwrite a table with the records from all files that have no bad lines.

    Ids are sequential from 1, ordered by file name and line number. Rejected files are reported in the file log
    and as warnings. With ``keep_origin``, each row also keeps its ``file_name`` and ``line_no``. If
    ``expected_rows`` is set, the load fails on a row count mismatch.
    """
    with store.draft() as draft, passing_scratch(store.spark):
        drop_with_file_log(draft, table)
        row_count = _load_valid_files(
            draft,
            table,
            lines_df,
            dialect,
            ["file_name", "line_no"] if keep_origin else [],
        )
        if expected_rows not in (None, row_count):
            raise VerificationError(
                f"Expected {expected_rows} rows for {table.name} but loaded {row_count}."
            )
        return draft.publish()


def append_from_csv(
    store: Store, table: Table, lines_df: DataFrame, dialect: Dialect = DEFAULT_DIALECT
) -> Release:
    """Like :func:`replace_from_csv`, but append to the table, continuing its ids and skipping loaded files.

    The rows and the file log are published atomically, so an interrupted run is safe to restart. Aborted files
    are retried on every run, in case they have been fixed.
    """
    with store.draft() as draft, passing_scratch(store.spark):
        stored_columns = draft.columns(table.name) if table.name in draft else []
        if file_log_name(table) in draft:
            loaded_files_df = (
                draft[file_log_name(table)]
                .filter("loaded")
                .select("file_name", "records")
            )
            lines_df = Lookup(loaded_files_df, ["file_name"], weight="records").attach(
                lines_df, "anti"
            )
        _load_valid_files(
            draft, table, lines_df, dialect, stored_columns[len(table.columns) :]
        )
        return draft.publish()


def _load_valid_files(
    draft: Draft,
    table: Table,
    lines_df: DataFrame,
    dialect: Dialect,
    origin_cols: list[str],
) -> int:
    """Append the valid files to the draft and return the number of rows loaded.

    A row's id depends on which earlier files are valid, so the first pass validates and the second writes.
    Parsing twice is cheaper than staging the parsed rows in between.
    """
    last_id = (
        _validate_and_get_max_id(draft[table.name], table) if table.name in draft else 0
    )
    lines_df = lines_df.withColumn("block", F.shiftright("line_no", _BLOCK_BITS))
    blocks_df, block_metrics = materialize_with_metrics(
        _validate_blocks(parse_lines(lines_df, table.record, dialect)),
        gaps=F.bool_or(F.expr("last_line - first_line + 1 > records")),
    )
    file_status_df, file_metrics = observe_metrics(
        _validate_files(blocks_df).withColumn("release", F.lit(draft.number + 1)),
        records=F.coalesce(F.sum(F.when(F.col("loaded"), F.col("records"))), F.lit(0)),
        aborted=F.count_if(~F.col("loaded")),
    )
    file_log_df = draft.append(file_log_name(table), file_status_df)
    _log_aborted_files(file_log_df, file_metrics.get["aborted"])
    row_count = file_metrics.get["records"]
    if not row_count and table.name in draft:
        return 0

    valid_blocks_df = blocks_df.join(file_log_df.filter("loaded"), "file_name", "semi")
    keyed_df = _with_serial_id(
        lines_df, valid_blocks_df, last_id, has_gaps=bool(block_metrics["gaps"])
    )
    new_df = draft.append(
        table.name,
        parse_lines(keyed_df, table.record, dialect).select(
            *table.columns, *origin_cols
        ),
    )
    key_stats = compute_key_stats(new_df, "id")
    if not key_stats.is_run_of(row_count, first=last_id + 1):
        raise VerificationError(
            f"Expected {row_count} consecutive ids after {last_id}, but stored {key_stats}."
        )
    log.info("Loaded %d rows into %s.", row_count, table.name)
    return row_count


def _validate_blocks(df: DataFrame) -> DataFrame:
    is_record = F.col("line_no") != HEADER_LINE
    error = F.when(
        is_record & F.col("reason").isNotNull(),
        F.struct("line_no", "line_text", "reason"),
    )
    return (
        df.select(
            "file_name",
            "block",
            F.when(is_record, F.col("line_no")).alias("line_no"),
            error.alias("fault"),
        )
        .groupBy("file_name", "block")
        .agg(
            F.count("line_no").alias("records"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
            F.count("fault").alias("bad_lines"),
            F.min("fault").alias("first_bad"),
        )
    )


def _validate_files(blocks_df: DataFrame) -> DataFrame:
    return blocks_df.groupBy("file_name").agg(
        (F.sum("bad_lines") == 0).alias("loaded"),
        F.sum("records").alias("records"),
        F.sum("bad_lines").alias("bad_lines"),
        F.min("first_bad").alias("first_bad"),
    )


def _log_aborted_files(file_log_df: DataFrame, aborted_count: int) -> None:
    if aborted_count:
        errors_df = file_log_df.filter(~F.col("loaded")).select(
            "file_name", "first_bad.line_no", "first_bad.reason"
        )
        first_errors = errors_df.orderBy("file_name").take(_MAX_ABORTED_FILES_LOGGED)
        details = "; ".join(
            f"{name} at line {line_no} ({reason})"
            for name, line_no, reason in first_errors
        )
        log.warning(
            "Aborted %d files, all listed in the file log: %s", aborted_count, details
        )


def _with_serial_id(
    df: DataFrame, blocks_df: DataFrame, last_id: int, has_gaps: bool
) -> DataFrame:
    """Return the records in the given blocks with sequential ids.

    A record's id is its block's offset plus its position in the block. The position is derived from the line
    number to avoid a shuffle; a window sort per block is only needed when line numbers have gaps.
    """
    keys = ["file_name", "block"]
    offsets_df = with_running_sum(
        sort_into_partitions(blocks_df, keys), "through", F.col("records")
    ).select(
        *keys,
        "first_line",
        "records",
        (F.col("through") - F.col("records") + last_id).alias("id_offset"),
    )
    if has_gaps:
        position = F.row_number().over(Window.partitionBy(*keys).orderBy("line_no"))
    else:
        position = F.col("line_no") - F.col("first_line") + 1
    records_df = Lookup(offsets_df, keys, weight="records").attach(
        df.filter(F.col("line_no") != HEADER_LINE), "inner"
    )
    return records_df.select(
        (F.col("id_offset") + position).alias("id"), *CSV_LINES.fieldNames()
    )


def load_with_quarantine(
    store: Store,
    name: str,
    schema: StructType,
    lines_df: DataFrame,
    dialect: Dialect = DEFAULT_DIALECT,
) -> Release:
    """Write each valid record to the table ``name`` and each bad line to ``quarantine``, parsing every line once.

    Both tables keep ``file_name`` and ``line_no``. They are published atomically after reconciling row counts:
    each file's header, valid and bad lines must add up to its total line count.
    """
    schemas = {
        name: StructType([CSV_LINES["file_name"], CSV_LINES["line_no"], *schema]),
        QUARANTINE_TABLE.name: QUARANTINE_TABLE.schema,
    }
    with store.draft() as draft:
        draft.write_split(
            route_lines(lines_df, schema, name, QUARANTINE_TABLE.name, dialect),
            "destination",
            schemas,
        )

        counts_df = lines_df.select(
            "file_name", (F.col("line_no") != HEADER_LINE).cast("int").alias("open")
        )
        for table_name in schemas:
            counts_df = counts_df.union(
                draft[table_name].select("file_name", F.lit(-1))
            )
        mismatch = (
            counts_df.groupBy("file_name")
            .agg(F.sum("open").alias("open"))
            .filter("open <> 0")
            .first()
        )
        if mismatch is not None:
            raise VerificationError(
                f"{mismatch.open} lines of {mismatch.file_name} are unaccounted for."
            )
        return draft.publish()
