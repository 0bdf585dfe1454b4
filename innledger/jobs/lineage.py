"""Record-level lineage: reconcile landed records with the stored tables to detect data loss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from innledger import schemas
from innledger.operators import cleaning, records
from innledger.operators.keys import composite_key, join_dimension, union_all
from innledger.scratch import materialize, scratch_scope
from innledger.sources.lake import Lake
from innledger.sources.landing import LandingFolder
from innledger.sources.tables import Table

MAX_LISTED_FILES = 100

_RECORD_KEY = ["file_path", "record_no"]
_RETAINED_RECORD_KEY = ["kept_file_path", "kept_record_no"]
_STORED_RECORD_KEY = ["_file_path", "_record_no"]
_KEEP_FIRST_TABLES = ("rooms", "customers")


class LineageMismatchError(RuntimeError):
    """Raised when the landed files and the stored tables do not contain the same records."""


def publish_lineage(landing: LandingFolder, lake: Lake) -> Table:
    """Overwrite ``quality/record_lineage`` with each record's outcome and retained Silver record.

    Outcomes are derived from the quarantine, Bronze and Silver tables. If a record is missing from
    all of them, stored twice, or stored but not landed, ``LineageMismatchError`` lists its file.
    """
    with scratch_scope(lake.spark):
        landed_df = materialize(
            records.parse_records(landing.chunks()).select(*_RECORD_KEY, "table_name")
        )
        table_names = [
            row.table_name
            for row in landed_df.select("table_name").distinct().collect()
        ]
        quarantined_df = (
            lake.quarantine("landing").read().select(*_RECORD_KEY, lit("quarantined"))
        )
        null_retained_key = lit(None).cast("string"), lit(None).cast("bigint")
        outcome_dfs = [
            quarantined_df.select("*", *null_retained_key).toDF(
                *_RECORD_KEY, "outcome", *_RETAINED_RECORD_KEY
            )
        ]
        outcome_dfs += [
            _get_record_outcomes(lake, name)
            for name in table_names
            if lake.bronze(name).exists()
        ]
        combined_df = union_all(
            [landed_df.filter(records.is_data_record()), *outcome_dfs]
        )

        is_reconciled = expr(
            "count(*) = 2 AND count(table_name) = 1 AND count(outcome) = 1"
        )
        lineage_df = materialize(
            combined_df.groupBy(_RECORD_KEY).agg(
                *(
                    F.max(name).alias(name)
                    for name in ("table_name", "outcome", *_RETAINED_RECORD_KEY)
                ),
                is_reconciled.alias("is_accounted"),
            )
        )
        mismatched_files = (
            lineage_df.filter("NOT is_accounted")
            .select("file_path")
            .distinct()
            .orderBy("file_path")
        )
        if paths := [row.file_path for row in mismatched_files.take(MAX_LISTED_FILES)]:
            raise LineageMismatchError(
                f"{mismatched_files.count()} files are not accounted for: {paths}"
            )
        table = lake.table("quality", "record_lineage")
        table.replace(lineage_df.drop("is_accounted"))
    return table


def _get_record_outcomes(lake: Lake, table: str) -> DataFrame:
    """Return each Bronze row's outcome, which is null if no cleaning rule explains its removal."""
    record_key_cols = [
        col(name).alias(alias)
        for name, alias in zip(_STORED_RECORD_KEY, _RECORD_KEY, strict=True)
    ]
    bronze_df = lake.bronze(table).read()
    if table not in schemas.TABLES:
        return bronze_df.select(*record_key_cols, lit("bronze_only").alias("outcome"))

    join_cols = (
        [schemas.PRIMARY_KEYS[table]]
        if table in _KEEP_FIRST_TABLES
        else _STORED_RECORD_KEY
    )
    join_key = composite_key(join_cols).alias("_key")
    silver_keys = (
        lake.silver(table)
        .read_base()
        .select(join_key, *_STORED_RECORD_KEY)
        .toDF("_key", *_RETAINED_RECORD_KEY)
    )
    invalid_country = (
        cleaning.has_invalid_country() if table == "hotels" else lit(False)
    )
    outcome = (
        when(composite_key(_RETAINED_RECORD_KEY) == composite_key(_RECORD_KEY), "kept")
        .when(col("kept_file_path").isNotNull(), "repeated_id")
        .when(col("invalid_country"), "invalid_country")
    )
    bronze_keys = bronze_df.select(
        *record_key_cols, join_key, invalid_country.alias("invalid_country")
    )
    return join_dimension(bronze_keys, silver_keys, "_key", "left").select(
        *_RECORD_KEY, outcome.alias("outcome"), *_RETAINED_RECORD_KEY
    )
