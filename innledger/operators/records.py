"""Parse chunks of landed CSV text into numbered records, table columns and file audit reports."""

import hashlib
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    count_if,
    get,
    left,
    length,
    lit,
    nullif,
    posexplode_outer,
    size,
    sort_array,
    substring_index,
    when,
)

from innledger import schemas
from innledger.functions import csv_text
from innledger.functions.parsing import parse
from innledger.operators.chunks import FILE

INGESTION_DATE = "ingestion_date"


def table_name_from_path(file_path: Column) -> Column:
    """Return the target table name: the file name without '.csv', or null for any other suffix."""
    file_name = substring_index(file_path, "/", -1)
    return when(
        file_name.endswith(".csv"), left(file_name, length(file_name) - len(".csv"))
    )


def parse_records(chunks: DataFrame) -> DataFrame:
    """Explode chunks into one row per record, with ``record_no``, ``fields`` and ``surplus``.

    ``surplus`` is the record's field count minus the header's field count.
    """
    record = col("record")
    # Chunks are never empty, but plain posexplode would split each file a second time to check.
    exploded_records = posexplode_outer("records").alias("offset", "record")
    return (
        chunks.select("*", size("header").alias("width"))
        .select("*", exploded_records)
        .select(
            *chunks.drop("first_record_no", "records").columns,
            (col("first_record_no") + col("offset")).alias("record_no"),
            csv_text.fields(record).alias("fields"),
            (csv_text.field_count(record) - col("width")).alias("surplus"),
        )
    )


def is_data_record() -> Column:
    """Return whether a row is a data record rather than the file header."""
    return col("record_no") > 0


def has_extra_fields() -> Column:
    """Return whether a record has more fields than its header, making all of them unreliable."""
    return col("surplus") > 0


def quarantined(chunks: DataFrame) -> DataFrame:
    """Return records that have extra fields, with their file, number, header and all fields."""
    return (
        parse_records(chunks)
        .filter(has_extra_fields())
        .select(*FILE, "record_no", "header", "fields")
    )


def to_storage_name(name: str) -> str:
    """Convert ``name`` to a column or directory name that is unique even when case is ignored.

    Simple lowercase names are returned unchanged. Source files may contain both 'Notes' and
    'notes', or a name reserved by the lake, so other names are sanitized and given a hash suffix.
    """
    if re.fullmatch("[a-z][a-z0-9_]{0,99}", name) and name != INGESTION_DATE:
        return name
    words = re.findall("[a-z0-9]+", name.lower()) or ["unnamed"]
    return f"{'_'.join(words)[:100]}-{hashlib.sha256(name.encode()).hexdigest()[:12]}"


def to_string_table(
    chunks: DataFrame, columns: Iterable[str], observation: Observation | None = None
) -> DataFrame:
    """Return the loadable records with ``columns`` as strings, plus lineage columns.

    Columns are matched by header name. A field is null if it is empty, the record is too short,
    or the file lacks the column. As the rows are written, ``observation`` records in
    ``over_long`` whether any record was dropped for having extra fields.
    """
    index_cols = {name: f"slot_{i}" for i, name in enumerate(columns)}
    indexed_chunks = chunks.withColumns(
        {
            index_col: array_position("header", name).cast("int") - 1
            for name, index_col in index_cols.items()
        }
    )

    def extract_field(name: str) -> Column:
        text = nullif(get("fields", index_cols[name]), lit(""))
        return text.alias(to_storage_name(name), metadata={"header": name})

    lineage_cols = zip(
        ("modified_at", "file_path", "record_no"), schemas.LANDING_ORDER, strict=True
    )
    data_records = parse_records(indexed_chunks).filter(is_data_record())
    if observation is not None:
        data_records = data_records.observe(
            observation, bool_or(has_extra_fields()).alias("over_long")
        )
    return data_records.filter(~has_extra_fields()).select(
        *map(extract_field, index_cols),
        *(col(name).alias(alias) for name, alias in lineage_cols),
    )


def get_header_mapping(table: DataFrame) -> dict[str, str]:
    """Map each header name to its column name in a table built by ``to_string_table``."""
    return {
        f.metadata["header"]: f.name for f in table.schema if "header" in f.metadata
    }


def parse_typed_records(chunks: DataFrame, columns: schemas.Columns) -> DataFrame:
    """Return the loadable records with typed ``columns`` and a per-row count of parse failures."""
    string_table = to_string_table(chunks, columns)
    parsed_cols = {
        name: parse(col(name), data_type) for name, data_type in columns.items()
    }
    parse_failures = [
        (col(name).isNotNull() & value.isNull()).cast("int")
        for name, value in parsed_cols.items()
        if columns[name] != "string"
    ]
    return string_table.select(
        col("_file_path").alias("file_path"),
        col("_record_no").alias("record_no"),
        *(value.alias(name) for name, value in parsed_cols.items()),
        sum(parse_failures, lit(0)).alias("unreadable_count"),
    )


def audit_files(files: DataFrame, chunks: DataFrame) -> DataFrame:
    """Report each file's load outcome, record counts, and missing or extra header columns."""
    records_by_file = parse_records(chunks).groupBy("file_path")
    file_stats = records_by_file.agg(
        count_if(is_data_record()).alias("record_count"),
        count_if(col("surplus") < 0).alias("short_count"),
        count_if(has_extra_fields()).alias("long_count"),
        F.max(when(~is_data_record(), col("header"))).alias("header"),
    )
    table = col("table_name")
    header = col("header")
    expected = coalesce(
        *(
            when(table == name, lit(list(columns)))
            for name, columns in schemas.TABLES.items()
        )
    )
    outcome = (
        when(table.isNull(), "ignored")
        .when(header.isNull(), "empty")
        .otherwise("loaded")
    )

    def format_names(names: Column) -> Column:
        return array_join(sort_array(names), ",")

    return files.join(file_stats, "file_path", "left").select(
        "file_path",
        outcome.alias("outcome"),
        table,
        *(coalesce(name, lit(0)).alias(name) for name in file_stats.columns[1:-1]),
        format_names(array_except(expected, header)).alias("missing_columns"),
        format_names(array_except(header, expected)).alias("extra_columns"),
    )
