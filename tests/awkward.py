"""Synthetic edge-case rows that fit the schemas: low-cardinality ids, many ties, nulls anywhere and boundary values."""

from __future__ import annotations

import json
import random
from collections.abc import Callable

from tests.rows import (
    booking,
    event,
    hotel,
    landed_file,
    message,
    payment,
    reject,
    room_count,
    room_type,
)

HOTEL_IDS = ["H1", " H1 ", "H2", "H3", "h1", "H1\t", "007", "", " ", None]
CITIES = [
    "dELHI",
    " Mumbai ",
    "Pune",
    "new delhi",
    "Delhi\xa0",
    "दिल्ली",
    "",
    "  ",
    "N/A",
    None,
]
DAYS = [
    "2025-06-30",
    "2025-07-01",
    "2025-08-10",
    "2025-10-31",
    "2025-11-01",
    "2025-12-31",
    "2026-01-01",
    None,
]
# Timestamps around North American daylight saving transitions, and exactly on hour and gap boundaries.
TIMES = [
    "2026-03-08 01:55:00",
    "2026-03-08 02:05:00",
    "2026-03-08 02:15:00.000001",
    "2026-03-08 03:05:00",
    "2025-11-01 00:00:00",
    "2025-11-02 01:30:00",
    "2025-08-31 23:59:59.999999",
]
BOOKING_VALUES = {
    "hotel_id": HOTEL_IDS,
    "city": CITIES,
    "room_type": ["sUITE", "Deluxe ", "Villa", "", None],
    "booking_date": ["2025-07-31", "2025-08-02", "2025-08-11", "2025-01-01", None],
    "checkin_date": DAYS,
    "checkout_date": DAYS,
    "nights": [-1, 0, 1, 30, 31, None],
    "booking_channel": [
        "ota",
        " Online Travel Agents",
        "Online Travel Agent",
        'a "b",\r\nc\\',
        "",
        None,
    ],
    "market_segment": ["GROUP", "corporate ", "Groups", "null", None],
    "booking_status": ["cancelled", " CANCELLED ", "Canceled", "Pending", "", None],
    "room_price_per_night": ["499.99", "500", "100000", "100000.01", None],
    "total_amount": ["-0.01", "0", "0.01", "100.01", "99999999999999.99", None],
}
PAYMENT_VALUES = {
    "payment_status": ["FAILED", "failed ", "Refunded", "Chargeback", "", None],
    "paid_amount": ["-0.01", "0", "1500", None],
    "payment_date": ["2025-08-01", "2025-08-03", "2024-02-29", None],
}


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def generate_rows(
        row_factory: Callable[..., dict], count: int, required: dict, optional: dict
    ) -> list[dict]:
        rows = []
        for _ in range(count):
            columns = [*required, *rng.sample(sorted(optional), rng.randint(0, 2))]
            rows.append(
                row_factory(
                    **{
                        column: rng.choice((required | optional)[column])
                        for column in columns
                    }
                )
            )
        return rows + rows[:5]

    def make_ids(prefix: str, count: int) -> list[str | None]:
        return [
            *(f"{prefix}{index}" for index in range(count)),
            f" {prefix}1",
            "NULL",
            "",
            None,
        ]

    booking_ids = make_ids("B", 150)
    message_values = {
        "message_id": range(60),
        "sent_at": [*TIMES, None],
        "received_at": TIMES,
        "booking_id": booking_ids,
    }
    hotel_names = [
        "Grand",
        " grand ",
        "GRAND",
        "Ünï",
        "üNÏ",
        "\U0001f33f",
        "Ａ",
        "",
        None,
    ]
    hotel_values = {
        "hotel_name": hotel_names,
        "city": CITIES,
        "total_rooms": [9, 10, 500, 501, None],
    }
    inventory_values = {
        "available_rooms": [0, 1, 1000, 1001, None],
        "occupied_rooms": [-1, 0, 100, 101, None],
    }
    event_values = {
        "started_at": [*TIMES, None],
        "ended_at": [*TIMES, None],
        "status": ["success", "failed", "Failed"],
    }
    load_values = {"checksum": ["aa", "bb", None], "row_count": [0, 5, None]}
    rejected_bookings = generate_rows(
        booking,
        40,
        {"booking_id": booking_ids},
        {k: BOOKING_VALUES[k] for k in list(BOOKING_VALUES)[:10]},
    )
    csv_contents = [
        "",
        "\N{BOM}\r\n",
        'hotel_id\n"open',
        "city,city\na,b",
        "hotel_id\na,",
    ]
    csv_contents += ["total_rooms\n 3.0 \r+4", "x" * 2000]
    return {
        "hotels_raw": [
            hotel(),
            hotel(hotel_id="H2", city="mumbai"),
            hotel(hotel_id="H3", total_rooms=900),
            {},
        ]
        + generate_rows(hotel, 80, {"hotel_id": make_ids("X", 30)}, hotel_values),
        "room_types_raw": [{}]
        + generate_rows(
            room_type,
            80,
            {"room_type_id": make_ids("R", 30)},
            {
                "hotel_id": HOTEL_IDS,
                "room_type": BOOKING_VALUES["room_type"],
                "base_rate": [999, 1000, 50001, None],
            },
        ),
        "bookings_raw": [{}]
        + generate_rows(booking, 500, {"booking_id": booking_ids}, BOOKING_VALUES),
        "payments_raw": [{}]
        + generate_rows(
            payment,
            400,
            {"payment_id": make_ids("P", 200), "booking_id": make_ids("B", 30)},
            PAYMENT_VALUES,
        ),
        "room_inventory_raw": [{}]
        + generate_rows(
            room_count, 150, {"date": DAYS}, {"hotel_id": HOTEL_IDS, **inventory_values}
        ),
        "booking_feed": generate_rows(message, 300, message_values, BOOKING_VALUES),
        "csv_files": [
            landed_file(
                file_id=index,
                delivery_id=index % 4,
                dataset=dataset,
                arrived_at=TIMES[2],
                content=content,
            )
            for index, (content, dataset) in enumerate(
                (c, d) for c in csv_contents for d in ("hotels_raw", "Hotels")
            )
        ],
        "past_run_log": generate_rows(
            event,
            120,
            event_values | load_values,
            {"dataset": ["other"], "message": ["", "a\nb"]},
        ),
        "past_rejects": [
            reject(
                rejected_id=-index, run_id=f"run {index % 3}", row_data=json.dumps(row)
            )
            for index, row in enumerate(rejected_bookings)
        ],
        "hotel_feed": [
            hotel(message_id=1, received_at=TIMES[6], total_rooms=501, hotel_id=" H2"),
            hotel(message_id=2, received_at=TIMES[6], total_rooms=101, city=None),
            hotel(message_id=3, received_at=TIMES[4], total_rooms=102),
            *generate_rows(
                hotel,
                30,
                {
                    "message_id": range(9),
                    "received_at": TIMES,
                    "hotel_id": HOTEL_IDS[3:],
                },
                hotel_values,
            ),
        ],
    }
