"""Table schemas, keys and code values of the booking system."""

from collections.abc import Mapping

Columns = Mapping[str, str]

MONEY = "decimal(12,2)"
MONEY_TOTAL = "decimal(22,2)"

# Booking system codes: the placeholder country, the accepted currencies and the two
# booking statuses that are reported separately.
INVALID_COUNTRY = "XX"
VALID_CURRENCIES = ("EUR", "USD", "GBP")
CONFIRMED = "confirmed"
CANCELLED = "cancelled"

HOTELS = {
    "hotel_id": "string",
    "hotel_name": "string",
    "stars": "int",
    "country": "string",
}
ROOMS = {
    "room_id": "string",
    "hotel_id": "string",
    "room_type_code": "string",
    "room_type_desc": "string",
    "max_occupancy": "int",
}
CUSTOMERS = {
    "customer_id": "string",
    "first_name": "string",
    "last_name": "string",
    "email": "string",
    "country": "string",
    "gdpr_optin": "tinyint",
}
BOOKINGS = {
    "booking_id": "string",
    "customer_id": "string",
    "hotel_id": "string",
    "room_id": "string",
    "created_at": "date",
    "checkin_date": "date",
    "checkout_date": "date",
    "nights": "int",
    "currency": "string",
    "total_amount": MONEY,
    "status": "string",
    "source": "string",
}
PAYMENTS = {
    "payment_id": "string",
    "booking_id": "string",
    "provider": "string",
    "status": "string",
    "amount": MONEY,
    "currency": "string",
    "transaction_date": "date",
}
PRICE_OFFERS = {
    "offer_id": "bigint",
    "shown_at": "timestamp_ntz",
    "hotel_id": "string",
    "room_type_desc": "string",
    "checkin_date": "date",
    "list_price": MONEY,
    "offered_price": MONEY,
    "currency": "string",
    "booked": "boolean",
}
TABLES = {
    "hotels": HOTELS,
    "rooms": ROOMS,
    "customers": CUSTOMERS,
    "bookings": BOOKINGS,
    "payments": PAYMENTS,
}
PRIMARY_KEYS = {
    "hotels": "hotel_id",
    "rooms": "room_id",
    "customers": "customer_id",
    "bookings": "booking_id",
    "payments": "payment_id",
}
# (child table, parent table) pairs, where the child references the parent's primary key.
FOREIGN_KEYS = (
    ("rooms", "hotels"),
    ("bookings", "hotels"),
    ("bookings", "rooms"),
    ("bookings", "customers"),
    ("payments", "bookings"),
)

BOOKING_DATES = ("created_at", "checkin_date", "checkout_date")
PAYMENT_FLAGS = ("dq_orphan", "dq_over_amount")

# Spark does not guarantee row order, so these sort keys define "first" and "latest": position
# in an export, position across landing files, and booking version in the change feed.
EXPORT_ORDER = ("line_no",)
LANDING_ORDER = ("_landed_at", "_file_path", "_record_no")
VERSION_ORDER = ("changed_at", "change_id")

LINE_NO = {"line_no": "bigint"}
_RAW_BOOKINGS = BOOKINGS | dict.fromkeys(BOOKING_DATES, "string")
_CHANGE_METADATA = {
    "change_id": "bigint",
    "changed_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
}

RAW_TABLES = {
    "hotels": LINE_NO | HOTELS,
    "rooms": LINE_NO | ROOMS,
    "customers": LINE_NO | CUSTOMERS,
    "bookings": LINE_NO | _RAW_BOOKINGS,
    "payments": PAYMENTS,
    "booking_changes": _CHANGE_METADATA | _RAW_BOOKINGS,
    "landing_files": {
        "file_path": "string",
        "modified_at": "timestamp_ntz",
        "file_text": "string",
    },
    "price_offers": PRICE_OFFERS,
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
