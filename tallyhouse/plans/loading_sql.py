"""DuckDB reference queries for testing the load jobs."""

_CSV_RECORD_PATTERN = "^" + ",".join(['("(?:[^"]|"")*"|[^,"]*)'] * 6) + "$"


def _split(lines_table: str) -> str:
    return f"""
        SELECT file_name, line_no, line_text, regexp_matches(line_text, '{_CSV_RECORD_PATTERN}') AS well_formed,
               [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE nullif(f, '') END FOR f IN raw] AS field
        FROM (
            SELECT *, [g.a, g.b, g.c, g.d, g.e, g.f] AS raw
            FROM (SELECT *, regexp_extract(line_text, '{_CSV_RECORD_PATTERN}', ['a', 'b', 'c', 'd', 'e', 'f']) AS g FROM {lines_table})
        )
        WHERE line_no <> 1
    """


def _try_cast_field(position: int, pattern: str, sql_type: str) -> str:
    field_sql = f"field[{position}]"
    return f"CASE WHEN regexp_full_match({field_sql}, ' *{pattern} *') THEN try_cast(trim({field_sql}) AS {sql_type}) END"


def _load_valid_files(parsed_sql: str, last_id: str = "0") -> str:
    return f"""
        SELECT {last_id} + row_number() OVER (ORDER BY file_name, line_no) AS id, * EXCLUDE (line_text, reason)
        FROM (SELECT * FROM ({parsed_sql}) QUALIFY count(reason) OVER (PARTITION BY file_name) = 0)
    """


_INTEGER_PATTERN = "[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

_PARSED_PEOPLE = f"""
    SELECT file_name, line_no, line_text, field[1] AS first_name, field[2] AS last_name, field[3] AS gender,
           field[4] AS department, {_try_cast_field(5, _INTEGER_PATTERN, "INT")} AS salary, field[6] AS country,
           CASE WHEN NOT well_formed THEN 'fields'
                WHEN field[5] IS NOT NULL AND salary IS NULL THEN 'salary' END AS reason
    FROM ({_split("people_csv")})
"""

PARSED_ORDERS = f"""
    SELECT file_name, line_no, line_text, field[1] AS customer_name, field[2] AS product_category,
           {_try_cast_field(3, _INTEGER_PATTERN, "INT")} AS quantity, {_try_cast_field(4, _DECIMAL_PATTERN, "DECIMAL(10,2)")} AS price_per_unit,
           {_try_cast_field(5, _DATE_PATTERN, "DATE")} AS order_date, field[6] AS country,
           CASE WHEN NOT well_formed THEN 'fields'
                WHEN field[3] IS NOT NULL AND quantity IS NULL THEN 'quantity'
                WHEN field[4] IS NOT NULL AND price_per_unit IS NULL THEN 'price_per_unit'
                WHEN field[5] IS NOT NULL AND coalesce(year(order_date), 0) < 1 THEN 'order_date' END AS reason
    FROM ({_split("orders_csv")})
"""

LOADED_ORDERS_WITH_ORIGIN = _load_valid_files(PARSED_ORDERS)

LOAD_PEOPLE_CSV = (
    f"SELECT * EXCLUDE (file_name, line_no) FROM ({_load_valid_files(_PARSED_PEOPLE)})"
)

LOAD_ORDERS_CSV = (
    f"SELECT * EXCLUDE (file_name, line_no) FROM ({LOADED_ORDERS_WITH_ORIGIN})"
)

TABLE_REPLACE = "SELECT * FROM people_big"

SERIAL_ID = "SELECT row_number() OVER (ORDER BY id) AS id, id AS source_id, * EXCLUDE (id) FROM orders_big"

APPEND_PEOPLE_CSV = f"""
    SELECT * FROM people_big
    UNION ALL
    SELECT * EXCLUDE (file_name, line_no)
    FROM ({_load_valid_files(_PARSED_PEOPLE, "(SELECT coalesce(max(id), 0) FROM people_big)")})
"""

QUARANTINE_ORDERS_CSV = f"""
    SELECT file_name, line_no, line_text, reason FROM ({PARSED_ORDERS}) WHERE reason IS NOT NULL
"""

JDBC_SCAN = "SELECT * FROM orders_big"
