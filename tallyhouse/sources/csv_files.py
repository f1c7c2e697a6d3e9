"""Read CSV files as numbered lines and parse them into typed records."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tallyhouse.filesystem import Folder
from tallyhouse.functions.csv_fields import (
    is_fully_parsed,
    unquote_field,
    split_raw_fields,
    cast_field,
)
from tallyhouse.functions.literals import create_literal_df
from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.ordering import (
    sort_into_partitions,
    with_next,
    with_previous,
    with_running_sum,
)
from tallyhouse.schemas import CSV_LINES
from tallyhouse.scratch import materialize, materialize_with_metrics

HEADER_LINE = 1
_UNREAD_FILE_LINE_NO = 0
_LINE_KEY_COLUMNS = ["file_name", "line_no"]
# Files that writers create alongside their data: commit markers, checksums and temporary output.
_METADATA_FILE_PATTERN = re.compile(
    r"(^|/)(_SUCCESS|_temporary|_spark_metadata|_(started|committed)_\d+|\.[^/]*\.crc)(/|$)"
)


@dataclass(frozen=True)
class Dialect:
    """CSV format options. ``columns`` lists the columns in file order and defaults to all columns in schema order."""

    columns: Sequence[str] | None = None
    delimiter: str = ","

    def __post_init__(self):
        if len(self.delimiter) != 1 or self.delimiter in '"\r\n':
            raise ValueError(
                "The delimiter must be one character, and neither a quote nor a line end."
            )

    def fields(self, schema: StructType) -> StructType:
        """Return the fields of ``schema`` that the file contains, in file order."""
        if self.columns is None:
            return schema
        if not self.columns or len(set(self.columns) & set(schema.names)) < len(
            self.columns
        ):
            raise ValueError(
                f"Each listed column must be a different one of {', '.join(schema.names)}."
            )
        return StructType([schema[name] for name in self.columns])


DEFAULT_DIALECT = Dialect()


def read_csv_lines(
    spark: SparkSession,
    path: str,
    schema: StructType,
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Return ``file_name``, ``line_no`` and ``line_text`` for every record in the files at ``path``.

    The path is a folder, a file or a glob. File names are relative to the input folder, and large files are split
    across tasks. Lines separated by quoted line breaks are merged under the first line number if they form a valid
    record for ``schema``. All other lines stay separate, so an unmatched quote affects only its own line.

    Spark skips files whose names begin with ``_`` or ``.``. Unless it is writer metadata, each such file appears
    as a single row with line number 0 and null text, which :func:`parse_lines` rejects.
    """
    folder, pattern = _split_glob_path(spark, path)
    raw_df, metrics = materialize_with_metrics(
        spark.read.text(str(path), lineSep="\n", recursiveFileLookup=True).select(
            F.col("_metadata.file_path").alias("url"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("tag"),
            F.col("value").alias("line_text"),
            F.expr(
                """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1"""
            ).alias("toggles"),
        ),
        any_toggles=F.bool_or("toggles"),
    )
    # The ids in "tag" are consecutive within a file split, so one offset per split converts them to line numbers.
    lines_before = F.sum("lines").over(
        Window.partitionBy("url").orderBy("split")
    ) - F.col("lines")
    offsets_df = (
        raw_df.groupBy("url", "split")
        .agg(F.count("*").alias("lines"), F.min("tag").alias("first_tag"))
        .select("url", "split", (lines_before + 1 - F.col("first_tag")).alias("shift"))
        .withColumn("file_name", _relative_file_name(folder, F.col("url")))
    )
    lines_df = (
        Lookup(offsets_df, ["url", "split"])
        .attach(raw_df)
        .withColumn("line_no", F.expr("tag + shift"))
    )
    if metrics["any_toggles"]:
        lines_df = _merge_multiline_records(lines_df, schema, dialect)
    lines_df = lines_df.select(
        *_LINE_KEY_COLUMNS, _strip_carriage_return("line_text").alias("line_text")
    )
    skipped = [
        {"file_name": name, "line_no": _UNREAD_FILE_LINE_NO}
        for name in _list_hidden_files(folder, pattern)
    ]
    return (
        lines_df.union(create_literal_df(spark, skipped, CSV_LINES.toDDL()))
        if skipped
        else lines_df
    )


def _split_glob_path(spark: SparkSession, path: str) -> tuple[Folder, str]:
    """Split ``path`` into its deepest folder without wildcards and a glob relative to that folder."""
    source = Folder(spark, path)
    if source.is_folder():
        return source, "*"
    prefix_end = re.match(r"[^*?\[{\\]*/", source.path).end()
    return Folder(spark, source.path[:prefix_end]), source.path[prefix_end:]


def _relative_file_name(folder: Folder, url: Column) -> Column:
    uri_prefix = r"^[^:]+:(//[^/]*)?"
    depth = re.sub(uri_prefix, "", folder.path).rstrip("/").count("/")
    encoded = F.regexp_replace(url, f"{uri_prefix}(/[^/]+){{{depth}}}/", "")
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def _list_hidden_files(folder: Folder, pattern: str) -> list[str]:
    paths = folder.matches("[_.]*" if pattern == "*" else pattern)
    while folder.has_match(f"{pattern}/*"):
        paths += folder.matches(f"{pattern}/[_.]*")
        pattern += "/*"
    return [
        path
        for path in paths
        if path.rpartition("/")[2][0] in "_."
        and not _METADATA_FILE_PATTERN.search(path)
    ]


def _strip_carriage_return(column: str) -> Column:
    return F.expr(
        rf"if(endswith({column}, '\r'), left({column}, length({column}) - 1), {column})"
    )


def _merge_multiline_records(
    lines_df: DataFrame, schema: StructType, dialect: Dialect
) -> DataFrame:
    span_lines_df = _find_record_spans(
        lines_df, len(dialect.fields(schema)), dialect.delimiter
    ).select(
        "file_name",
        F.col("line_no").alias("first"),
        F.explode(F.sequence("line_no", "last_line")).alias("line_no"),
    )
    lines_df = Lookup(span_lines_df, _LINE_KEY_COLUMNS).attach(lines_df)
    merged_df = (
        lines_df.filter(F.col("first").isNotNull())
        .groupBy("file_name", "first")
        .agg(
            F.sort_array(F.collect_list(F.struct("line_no", "line_text"))).alias(
                "apart"
            )
        )
        .select(
            "file_name",
            F.col("first").alias("line_no"),
            "apart",
            F.array_join("apart.line_text", "\n").alias("whole"),
        )
        .withColumn("line_text", _strip_carriage_return("whole"))
    )
    merged_record = F.array(F.struct("line_no", F.col("whole").alias("line_text")))
    resolved_df = parse_lines(merged_df, schema, dialect).select(
        "file_name",
        F.when(F.col("reason").isNull(), merged_record)
        .otherwise(F.col("apart"))
        .alias("lines"),
    )
    single_line_df = lines_df.filter(F.col("first").isNull()).select(
        *CSV_LINES.fieldNames()
    )
    return single_line_df.unionByName(
        resolved_df.select("file_name", F.inline_outer("lines"))
    )


def _find_record_spans(
    lines_df: DataFrame, num_fields: int, delimiter: str
) -> DataFrame:
    """Return ``line_no`` and ``last_line`` for each multiline span with ``num_fields`` well-formed fields.

    A span runs from one line with an odd number of quotes to the next. Fields are counted line by line, so only
    well-formed records are ever concatenated, no matter how far apart two unmatched quotes are.
    """

    def count_delimiters(*parts: Column) -> Column:
        """Count unquoted delimiters in a quote-balanced line. Return ``num_fields`` (too many) if it is malformed."""
        text = F.concat(*parts)
        fields = split_raw_fields(text, delimiter)
        return F.when(
            is_fully_parsed(text, fields, delimiter), F.size(fields) - 1
        ).otherwise(num_fields)

    line = F.col("line_text")
    quote = F.lit('"')
    has_odd_quotes = F.col("toggles")
    quoted = lines_df.filter(
        line.contains('"') & (F.col("line_no") != HEADER_LINE)
    ).select(
        *_LINE_KEY_COLUMNS,
        has_odd_quotes,
        F.when(has_odd_quotes, count_delimiters(line, quote)).alias("as_first"),
        F.when(has_odd_quotes, 0)
        .otherwise(count_delimiters(quote, line, quote))
        .alias("as_inner"),
        F.when(
            has_odd_quotes, count_delimiters(quote, _strip_carriage_return("line_text"))
        ).alias("as_last"),
    )
    counts = with_running_sum(
        sort_into_partitions(materialize(quoted), _LINE_KEY_COLUMNS),
        "inner",
        F.col("as_inner"),
    )
    bounds = counts.filter(has_odd_quotes).withColumn(
        "end", F.struct("line_no", F.expr("inner + as_last AS through"))
    )
    spans = materialize(
        with_next(bounds, "next", "end", ["file_name"])
        .filter(F.expr("as_first + next.through - inner") == num_fields - 1)
        .withColumn("last_line", F.col("next.line_no"))
    )

    # A line that ends one record cannot start another, so keep every other span in a chain of overlapping spans.
    spans, metrics = materialize_with_metrics(
        with_previous(spans, "before", "last_line", ["file_name"]),
        chained=F.bool_or(F.expr("before = line_no")),
    )
    if not metrics["chained"]:
        return spans
    chains = with_running_sum(spans, "chain", F.expr("int(NOT before <=> line_no)"))
    return with_running_sum(chains, "link", F.lit(1), ["chain"]).filter(
        F.col("link") % 2 == 1
    )


def parse_lines(
    lines_df: DataFrame, schema: StructType, dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    """Add the typed columns of ``schema`` to each line, plus a rejection ``reason`` that is null for valid lines.

    The reason is 'file_name' for a file that could not be read, 'fields' for malformed fields or a wrong field
    count, and otherwise the name of the first column whose value cannot be cast to its type. Columns that the
    dialect does not list are null. Streaming DataFrames are supported.

    Group or partition by the reason rather than filtering on it: Spark pushes the filter down below the parsing
    and then reparses the line for each field that the filter depends on.
    """
    line = F.col("line_text")
    fields = F.col("_fields")
    csv_schema = dialect.fields(schema)
    text_columns = {
        field.name: f"_text_{index}" for index, field in enumerate(csv_schema)
    }
    rejection_reasons = [
        F.when((F.col("line_no") == _UNREAD_FILE_LINE_NO) & line.isNull(), "file_name"),
        F.when(
            (F.size(fields) != len(csv_schema))
            | ~is_fully_parsed(line, fields, dialect.delimiter),
            "fields",
        ),
        *(
            F.when(
                F.col(text_columns[field.name]).isNotNull()
                & F.col(field.name).isNull(),
                field.name,
            )
            for field in csv_schema
            if not isinstance(field.dataType, StringType)
        ),
    ]
    typed_columns = {field.name: F.lit(None).cast(field.dataType) for field in schema}
    typed_columns |= {
        field.name: cast_field(F.col(text_columns[field.name]), field.dataType)
        for field in csv_schema
    }
    return (
        lines_df.withColumn("_fields", split_raw_fields(line, dialect.delimiter))
        .withColumns(
            {
                name: unquote_field(F.get(fields, index))
                for index, name in enumerate(text_columns.values())
            }
        )
        .withColumns(typed_columns)
        .select(
            *lines_df.columns,
            *schema.fieldNames(),
            F.coalesce(*rejection_reasons).alias("reason"),
        )
    )


def route_lines(
    lines_df: DataFrame,
    schema: StructType,
    valid: str,
    rejected: str,
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Parse the non-header lines and set each line's ``destination`` to ``valid`` or ``rejected``.

    Only rejected lines keep their raw text.
    """
    is_rejected = F.col("reason").isNotNull()
    return parse_lines(
        lines_df.filter(F.col("line_no") != HEADER_LINE), schema, dialect
    ).withColumns(
        {
            "destination": F.when(is_rejected, rejected).otherwise(valid),
            "line_text": F.when(is_rejected, F.col("line_text")),
        }
    )
