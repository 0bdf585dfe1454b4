"""Test data builders. All people, hotels and addresses in the tests are fictional."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from innledger import schemas

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "tinyint": pa.int8(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    schemas.MONEY: pa.decimal128(12, 2),
}

_BOOKING = {
    "booking_id": "B1",
    "customer_id": "C1",
    "hotel_id": "H1",
    "room_id": "R1",
    "created_at": "2025-01-01",
    "checkin_date": "2025-03-01",
    "checkout_date": "2025-03-05",
    "nights": 4,
    "currency": "EUR",
    "total_amount": "400",
    "status": "confirmed",
    "source": "web",
}
_DEFAULTS = {
    "hotels": {"hotel_id": "H1", "hotel_name": "Alpha", "stars": 4, "country": "IT"},
    "rooms": {
        "room_id": "R1",
        "hotel_id": "H1",
        "room_type_code": "DBL",
        "room_type_desc": "Double",
        "max_occupancy": 2,
    },
    "customers": {
        "customer_id": "C1",
        "first_name": "Ada",
        "last_name": "First",
        "email": "ada@example.com",
        "country": "IT",
        "gdpr_optin": 1,
    },
    "bookings": _BOOKING,
    "booking_changes": _BOOKING
    | {"changed_at": datetime(2025, 1, 6), "received_at": datetime(2025, 1, 6)},
    "payments": {
        "payment_id": "P1",
        "booking_id": "B1",
        "provider": "card",
        "status": "settled",
        "amount": "400",
        "currency": "EUR",
        "transaction_date": date(2025, 1, 2),
    },
    "landing_files": {"modified_at": datetime(2025, 1, 1)},
    "price_offers": {
        "shown_at": datetime(2024, 6, 1),
        "hotel_id": "H1",
        "checkin_date": date(2025, 3, 1),
        "list_price": "100",
        "offered_price": "100",
        "booked": True,
    },
}

_DELIVERED_RECORDS = {
    "hotels": ["H1,Alpha,4,IT", "H2,Beta,3,XX"],
    "rooms": ["R1,H1,DBL,Double,2", "R1,H1,STE,Suite,4"],
    "customers": ["C1,Ada,First,ada@example.com,IT,1", "C1,Ada,Again,,IT,0"],
    "bookings": [
        "B1,C1,H1,R1,2025-01-01,2025-03-01,2025-03-05,4,EUR,400.00,confirmed,web",
        "B2,C1,H1,R1,2025-01-01,2025-03-07,2025-03-04,3,XXX,300.00,cancelled,web",
        "B3,C1,H1,R1,2025-01-01,2025-03-07,2025-03-09,two,USD,-50.00,confirmed,web",
    ],
    "payments": [
        "P1,B1,card,settled,400.00,EUR,2025-01-02",
        "P2,B9,card,settled,10,EUR,",
    ],
}
DELIVERY = {
    f"{table}.csv": "\n".join([",".join(schemas.TABLES[table]), *records])
    for table, records in _DELIVERED_RECORDS.items()
}


def day(offset: int) -> date:
    """Return the date ``offset`` days after 2025-02-28."""
    return date(2025, 2, 28) + timedelta(days=offset)


def make_booking(
    booking_id: str | None, checkin_day: int, checkout_day: int, **overrides: object
) -> dict:
    """Build a booking row with check-in and check-out given as ``day`` offsets."""
    dates = {
        "checkin_date": str(day(checkin_day)),
        "checkout_date": str(day(checkout_day)),
    }
    return {"booking_id": booking_id, **dates, **overrides}


def make_arrow_table(table: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build a raw Arrow table from partial rows, filling in defaults and numbering from 1."""
    column_types = schemas.RAW_TABLES[table]
    complete_rows = [
        {
            "line_no": row_number,
            "change_id": row_number,
            "offer_id": row_number,
            **_DEFAULTS[table],
            **row,
        }
        for row_number, row in enumerate(rows, start=1)
    ]
    for row in complete_rows:
        for name, data_type in column_types.items():
            if data_type == schemas.MONEY and row[name] is not None:
                row[name] = Decimal(row[name])
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in column_types.items()}
    )
    return pa.Table.from_pylist(complete_rows, schema)


def raw(spark: SparkSession, table: str, *rows: Mapping) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table, rows), schemas.to_ddl(schemas.RAW_TABLES[table])
    )


def write_raw(path: Path, table: str, rows: Sequence[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path)


def collect_column(df: DataFrame, column: str, order: str = "line_no") -> list:
    """Collect the values of ``column``, sorted by the ``order`` column."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[order])]


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of each action in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def list_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return [executions.apply(i) for i in range(executions.size())]

    plans = []
    last_execution_id = max(
        (execution.executionId() for execution in list_executions()), default=-1
    )
    yield plans
    plans += [
        e.physicalPlanDescription()
        for e in list_executions()
        if e.executionId() > last_execution_id
    ]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
