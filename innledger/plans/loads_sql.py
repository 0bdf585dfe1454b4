"""DuckDB SQL equivalents of the Bronze, Silver and Gold job outputs, over the raw tables."""

from innledger import schemas
from innledger.plans import kpis_sql
from innledger.plans.cleaning_sql import CLEAN_TABLES, parse_date
from innledger.plans.kpis_sql import sum_or_zero

_TABLE_NAME = r"regexp_extract(file_path, '([^/]*)\.csv$', 1)"

LANDED_RECORDS = rf"""
WITH files AS (
    SELECT file_path, modified_at, {_TABLE_NAME} AS table_name, list_filter(
        regexp_extract_all(
            ltrim(file_text, chr(65279)) || chr(10), '((?:"[^"]*"|[^"\n])*?)\r?\n', 1),
        lambda line: line <> '') AS lines
    FROM landing_files WHERE ends_with(file_path, '.csv')),
numbered AS (
    SELECT file_path, modified_at, table_name, unnest(range(len(lines))) AS record_no,
        unnest(lines) AS line
    FROM files),
split AS (
    SELECT * EXCLUDE (line), list_transform(
        regexp_extract_all(line || ',', '((?:"[^"]*")+|[^,"]*),', 1),
        lambda field: nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
    ) AS fields
    FROM numbered)
SELECT *, first(fields) OVER (PARTITION BY file_path ORDER BY record_no) AS header FROM split"""

LOADED_RECORDS = f"SELECT * FROM ({LANDED_RECORDS}) WHERE record_no > 0 AND len(fields) <= len(header)"


def _field(name: str) -> str:
    return f"fields[list_position(header, '{name}')]"


def _typed_field(name: str, data_type: str) -> str:
    field_sql = _field(name)
    if data_type == "string":
        return field_sql
    if data_type == "date":
        return parse_date(field_sql)
    pattern = r"-?\d+(\.\d\d?)?" if data_type == schemas.MONEY else r"-?\d+"
    return f"CASE WHEN regexp_full_match({field_sql}, '{pattern}') THEN try_cast({field_sql} AS {data_type}) END"


def select_landed_records(table: str, columns: schemas.Columns) -> str:
    """Build SQL for a table's landed records with typed ``columns``, numbered in landing order."""
    select_list = ", ".join(
        f"{_typed_field(name, data_type)} AS {name}"
        for name, data_type in columns.items()
    )
    return f"""
    SELECT row_number() OVER (ORDER BY modified_at, file_path, record_no) AS line_no,
        file_path, record_no, header, fields, {select_list}
    FROM ({LOADED_RECORDS}) WHERE table_name = '{table}'"""


_EXPECTED_COLUMNS = ", ".join(
    f"('{table}', {list(columns)})" for table, columns in schemas.TABLES.items()
)

LANDING_FILE_AUDIT = f"""
WITH contents AS (
    SELECT file_path, any_value(table_name) AS name, any_value(header) AS header,
        count(*) - 1 AS records, count(*) FILTER (len(fields) < len(header)) AS short,
        count(*) FILTER (len(fields) > len(header)) AS long
    FROM ({LANDED_RECORDS}) GROUP BY file_path)
SELECT file_path,
    CASE WHEN NOT ends_with(file_path, '.csv') THEN 'ignored' WHEN header IS NULL THEN 'empty'
        ELSE 'loaded' END AS outcome,
    if(outcome = 'ignored', NULL, {_TABLE_NAME}) AS table_name,
    coalesce(records, 0) AS record_count, coalesce(short, 0) AS short_count,
    coalesce(long, 0) AS long_count,
    if(expected IS NULL, NULL, coalesce(array_to_string(list_sort(
        list_filter(expected, lambda c: NOT list_contains(header, c))), ','), ''))
        AS missing_columns,
    if(expected IS NULL, NULL, coalesce(array_to_string(list_sort(
        list_filter(header, lambda c: NOT list_contains(expected, c))), ','), '')) AS extra_columns
FROM landing_files LEFT JOIN contents USING (file_path)
LEFT JOIN (VALUES {_EXPECTED_COLUMNS}) AS declared (name, expected) USING (name)"""

_UNREADABLE_COUNT = " + ".join(
    f"({_field(name)} IS NOT NULL AND {name} IS NULL)::INT" for name in schemas.BOOKINGS
)

LANDING_BOOKINGS_SCAN = f"""
SELECT * EXCLUDE (line_no, header, fields), {_UNREADABLE_COUNT} AS unreadable_count
FROM ({select_landed_records("bookings", schemas.BOOKINGS)})"""

BRONZE_INGEST = f"""
WITH names AS (SELECT DISTINCT table_name, unnest(header) AS column_name FROM ({LANDED_RECORDS}))
SELECT table_name, column_name, count(record_no) AS row_count,
    count(fields[list_position(header, column_name)]) AS filled_count,
    coalesce(sum(length(fields[list_position(header, column_name)])), 0)::BIGINT AS char_count,
    TIMESTAMP '2025-01-01' AS ingestion_date
FROM names LEFT JOIN ({LOADED_RECORDS}) USING (table_name) GROUP BY table_name, column_name"""

SILVER_REFRESH = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name,
        (SELECT count(*) FROM {table}) AS bronze_rows, count(*) AS silver_rows,
        count(*) - count({name}) AS null_count,
        {f"count(*) FILTER ({name})" if name in schemas.PAYMENT_FLAGS else "NULL::BIGINT"}
            AS true_count
    FROM ({query})"""
    for table, query in CLEAN_TABLES.items()
    for name in (
        *schemas.RAW_TABLES[table],
        *schemas.PAYMENT_FLAGS * (table == "payments"),
    )
)

# KPI name -> (query, headline metric, control total column).
_KPIS = {
    "daily_revenue": (
        kpis_sql.DAILY_REVENUE,
        sum_or_zero("gross_revenue"),
        "gross_revenue",
    ),
    "cancellation_rate_by_source": (
        kpis_sql.CANCELLATION_RATE_BY_SOURCE,
        "avg(cancellation_rate_pct)",
        None,
    ),
    "collection_rate_by_hotel": (
        kpis_sql.COLLECTION_RATE_BY_HOTEL,
        "avg(collection_rate)",
        "total_payments_value",
    ),
    "overbooking_alerts": (kpis_sql.OVERBOOKING_ALERTS, "count(*)", None),
    "customer_value": (
        kpis_sql.CUSTOMER_VALUE,
        sum_or_zero("revenue_sum"),
        "revenue_sum",
    ),
}

GOLD_PUBLISH = " UNION ALL ".join(
    f"""SELECT '{kpi}' AS kpi, count(*) AS row_count, count(*) > 0 AS written,
        ({headline})::DOUBLE AS headline FROM ({query})"""
    for kpi, (query, headline, _) in _KPIS.items()
)


def _control_totals(bronze_queries: dict[str, str]) -> str:
    """Build SQL for the control totals, with ``bronze_queries`` replacing the raw tables."""
    amount_cols = {"bookings": "total_amount", "payments": "amount"}
    tables = [
        ("bronze", name, f"FROM {name}", amount_cols.get(name))
        for name in bronze_queries
    ]
    tables += [
        ("silver", name, query, amount_cols.get(name))
        for name, query in CLEAN_TABLES.items()
    ]
    tables += [
        ("gold", name, query, amount_col)
        for name, (query, _, amount_col) in _KPIS.items()
    ]
    ctes = ", ".join(
        f"{name} AS MATERIALIZED ({query})" for name, query in bronze_queries.items()
    )
    return f"WITH {ctes} " + " UNION ALL ".join(
        f"""SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS row_count,
            {sum_or_zero(amount_col) if amount_col else "NULL::DECIMAL(22, 2)"} AS control_total FROM ({query})"""
        for layer, name, query, amount_col in tables
    )


def _simulate_csv_roundtrip(table: str) -> str:
    string_cols = [
        name
        for name, data_type in schemas.RAW_TABLES[table].items()
        if data_type == "string"
    ]
    nullif_exprs = ", ".join(f"nullif({name}, '') AS {name}" for name in string_cols)
    return f"SELECT * REPLACE ({nullif_exprs}) FROM {table}"


FULL_REFRESH = _control_totals(
    {table: _simulate_csv_roundtrip(table) for table in schemas.TABLES}
)

FULL_REFRESH_RESTART = _control_totals(
    {
        table: select_landed_records(
            table, {name: schemas.RAW_TABLES[table][name] for name in columns}
        )
        for table, columns in schemas.TABLES.items()
    }
)

SILVER_CSV_ROUNDTRIP = f"WITH customers AS ({CLEAN_TABLES['customers']}) {_simulate_csv_roundtrip('customers')}"

RECORD_LINEAGE = f"""
WITH judged AS (
    SELECT *,
        CASE WHEN len(fields) > len(header) THEN 'quarantined'
            WHEN table_name NOT IN {tuple(schemas.TABLES)} THEN 'bronze_only'
            WHEN table_name = 'hotels' AND {_field("country")} = 'XX' THEN 'invalid_country'
            END AS dropped,
        CASE table_name WHEN 'rooms' THEN {_field("room_id")}
            WHEN 'customers' THEN {_field("customer_id")}
            ELSE record_no || ' ' || file_path END AS identity
    FROM ({LANDED_RECORDS}) WHERE record_no > 0)
SELECT file_path, record_no, table_name,
    coalesce(dropped, if(row_number() OVER alike = 1, 'kept', 'repeated_id')) AS outcome,
    if(dropped IS NULL, first(file_path) OVER alike, NULL) AS kept_file_path,
    if(dropped IS NULL, first(record_no) OVER alike, NULL) AS kept_record_no
FROM judged
WINDOW alike AS (
    PARTITION BY table_name, dropped, identity ORDER BY modified_at, file_path, record_no)"""
