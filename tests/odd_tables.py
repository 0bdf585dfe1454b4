"""Small synthetic raw tables for tests, in which most rows cover an edge case."""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

from innledger import schemas
from tests.building import day, write_raw

_TEXTS = [
    *("Ada", "", " padded ", "NA", "null"),
    *('a "quote"', "a,b", "two\nlines", "back\\", "雪😀", None),
]
_BAD_DATES = [
    *("tbd", "", "2025-02-30", "2025-3-1"),
    *(" 2025-03-01", "2025-03-01\n", "0000-01-01", None),
]
_CURRENCIES = ["EUR", "EUR", "USD", "GBP", "eur", "CHF", "", None]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    choice = rng.choice

    def random_id(prefix: str, max_id: int) -> str | None:
        if rng.random() < 0.06:
            return choice([None, "", f"{prefix.lower()}1", f"{prefix}1 "])
        return f"{prefix}{rng.randint(1, max_id)}"

    def random_date(day_number: int) -> str | None:
        return choice(_BAD_DATES) if rng.random() < 0.05 else str(day(day_number))

    def random_amount() -> str | None:
        if rng.random() < 0.3:
            return choice(
                [None, "0", "-0.50", "200", "500", "1000", "0.01", "99999999.99"]
            )
        return f"{rng.uniform(40, 1100):.2f}"

    def make_hotel() -> dict:
        return {
            "hotel_id": random_id("H", 6),
            "hotel_name": choice(_TEXTS),
            "stars": choice([1, 3, 5, None]),
            "country": choice(["IT", "FR", "NA", "XX", "xx", "XX ", "", None]),
        }

    def make_room() -> dict:
        return {
            "room_id": random_id("R", 20),
            "hotel_id": random_id("H", 7),
            "room_type_code": choice(["DBL", None]),
            "room_type_desc": choice(
                ["Double", "Double", "double", "Suite", "", "😀", "～", None]
            ),
            "max_occupancy": choice([1, 2, 2, 4, 4, 0, None]),
        }

    def make_customer() -> dict:
        email = f"guest{rng.randint(1, 60)}@example.com"
        emails = [email, email, email.upper(), f" {email} ", "desk@example.com"]
        return {
            "customer_id": random_id("C", 60),
            "first_name": choice(_TEXTS),
            "last_name": choice(_TEXTS),
            "email": choice([*emails, *emails, "", " \t", " 　", "no-at-sign", None]),
            "country": choice(["IT", "NA", None]),
            "gdpr_optin": choice([0, 1, None]),
        }

    def make_booking() -> dict:
        checkin = rng.randint(-70, 130)
        nights = choice([0, 1, 1, 2, 3, 3, 5, 9, 40, -2])
        return {
            "booking_id": random_id("B", 300),
            "customer_id": random_id("C", 62),
            "hotel_id": random_id("H", 6),
            "room_id": "R1" if rng.random() < 0.2 else random_id("R", 21),
            "created_at": random_date(checkin - rng.randint(-2, 60)),
            "checkin_date": random_date(checkin),
            "checkout_date": random_date(checkin + nights),
            "nights": choice([nights, nights, 1, None]),
            "currency": choice(_CURRENCIES),
            "total_amount": random_amount(),
            "status": choice(
                ["confirmed"] * 4 + ["cancelled", "Confirmed", "no_show", "", None]
            ),
            "source": choice(["web", "web", "Web", "agent", "", None]),
        }

    def make_payment() -> dict:
        return {
            "payment_id": random_id("P", 900),
            "booking_id": random_id("B", 320),
            "provider": choice(["card", None]),
            "status": choice(["settled", "settled", "declined", "refunded", None]),
            "amount": random_amount(),
            "currency": choice(_CURRENCIES),
            "transaction_date": choice([day(rng.randint(-99, 99)), day(0), None]),
        }

    def make_change(change_id: int) -> dict:
        changed_at = datetime(2025, 1, 1) + timedelta(days=rng.randint(0, 20))
        delay = timedelta(hours=choice([0, 1, 72, 300]), microseconds=choice([0, 1]))
        timestamps = {"changed_at": changed_at, "received_at": changed_at + delay}
        return (
            make_booking()
            | timestamps
            | {"change_id": change_id, "booking_id": f"B{rng.randint(240, 330)}"}
        )

    def make_offer(offer_id: int) -> dict:
        price = choice([49.99, 50, 90, 100, 110, 200, 200.01])
        return {
            "offer_id": offer_id,
            "shown_at": choice(
                [datetime(2024, 6, 30)] * 20 + [datetime(2024, 7, 1), None]
            ),
            "hotel_id": random_id("H", 6),
            "checkin_date": choice([day(0)] * 10 + [day(1), None]),
            "list_price": choice(["100"] * 20 + ["0", None]),
            "offered_price": str(price),
            "booked": choice([rng.random() < 40 / price] * 20 + [None]),
        }

    row_factories = {
        "hotels": make_hotel,
        "rooms": make_room,
        "customers": make_customer,
        "bookings": make_booking,
        "payments": make_payment,
    }

    def make_csv(table: str) -> str:
        header = rng.sample(list(schemas.TABLES[table]), len(schemas.TABLES[table]))
        header = choice(
            [
                header,
                header,
                header[:-1],
                [*header, choice(["notes", "Notes", "a.b `c`"])],
            ]
        )
        buffer = io.StringIO()
        quoting = choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_ending = choice(["\n", "\r\n"])
        writer = csv.writer(buffer, quoting=quoting, lineterminator=line_ending)
        writer.writerow(header)
        for _ in range(choice([0, 12, 12, 30])):
            row = row_factories[table]()
            malformed = [
                "412,50",
                "two",
                "1e3",
                "+1",
                "1.",
                "1.005",
                "300",
                "99999999999",
            ]
            fields = [
                choice(malformed) if rng.random() < 0.05 else row.get(c) for c in header
            ]
            writer.writerow(choice([fields] * 8 + [fields[:2], [*fields, ""], []]))
        return choice(["", "", "﻿"]) + buffer.getvalue().removesuffix(
            choice(["", line_ending])
        )

    files = {
        f"day-{n}/{table}.csv": make_csv(table)
        for n in range(5)
        for table in row_factories
    }
    files |= {
        "day-1/ROOMS.CSV": make_csv("rooms"),
        "day-2/bookings.csv.tmp": make_csv("bookings"),
        "day-6/bookings.csv": "",
        "day-7/bookings.csv": "﻿\r\n\n",
        "_late/a b+%20[1]:/customers.csv": make_csv("customers"),
        "../bookings.csv": make_csv("bookings"),
        "day-3/bookings.csv/Bookings.csv": make_csv("bookings"),
        "day-3/.csv": "ingestion_date,_file_path\n1,2\n",
        "day-3/_only header.csv": "a,b\n",
    }
    tables = {
        table: [make_row() for _ in range(count)]
        for (table, make_row), count in zip(
            row_factories.items(), (14, 50, 160, 600, 450), strict=True
        )
    }
    tables["booking_changes"] = [make_change(change_id) for change_id in range(1, 200)]
    for table in ("bookings", "payments", "booking_changes"):
        tables[table] += rng.choices(tables[table], k=30)
    landing_times = [datetime(2025, 1, 1), datetime(2025, 1, 1, microsecond=1)]
    tables["landing_files"] = [
        {"file_path": path, "modified_at": choice(landing_times), "file_text": text}
        for path, text in files.items()
    ]
    tables["price_offers"] = [make_offer(offer_id) for offer_id in range(4000)] * 2
    for table, rows in tables.items():
        line_numbers = rng.sample(range(1, 3 * len(rows)), len(rows))
        numbered_rows = [
            row | {"line_no": n} for row, n in zip(rows, line_numbers, strict=True)
        ]
        write_raw(output_dir / f"{table}.parquet", table, numbered_rows)
