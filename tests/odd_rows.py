"""Small input tables sampled from a few edge-case values to cover nulls, ties and boundaries.

All data is synthetic, including the addresses and the deliberately malformed JSON.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from tests.rows import at

ONE_MICROSECOND = timedelta(microseconds=1)

USER_IDS = ["u1", "u1", "u1", "u2", "u3", "u4", "u5", "U1", "", " u2", "ü", "x" * 40]
EVENT_TYPES = [
    "page_view",
    " Page_View ",
    "add_to_cart",
    "checkout",
    "purchase",
    "PURCHASE",
]
STATUSES = [
    *["completed"] * 6,
    " Completed ",
    "completed\t",
    "failed",
    "refunded",
    "pending",
    "",
]
AMOUNTS = [
    "0",
    "-1",
    "0.0001",
    "0.005",
    "10",
    "10",
    "100",
    "100.0001",
    "999.996",
    "1000",
    "1000.5",
]

# The last day is the spring-forward DST transition in the test session's time zone.
DAYS = [
    "01-01",
    "01-08",
    "01-31 23:50",
    "02-05",
    "02-12",
    "02-14 23:45",
    "02-29",
    "03-10 02:00",
]
MINUTES = [timedelta(minutes=minutes) for minutes in (0, 1, 15, 30, 60)]
TIMES = [
    at(day) + offset + epsilon
    for day in DAYS
    for offset in MINUTES
    for epsilon in (-ONE_MICROSECOND, ONE_MICROSECOND)
]

# Sentinel values that producers use for "unknown" and "never".
BOUNDARY_TIMESTAMPS = [
    datetime.min,
    datetime.min + MINUTES[2],
    datetime.max - MINUTES[2],
    datetime.max,
]

LOAD_TIMES = [
    *map(
        at,
        [
            "02-06",
            "02-14 12:30",
            "02-15",
            "02-29 23:00",
            "02-29 23:30",
            "03-01",
            "03-02",
        ],
    ),
    at("02-15") + ONE_MICROSECOND,
    at("02-29 23:00") + ONE_MICROSECOND,
]

EVENT_JSON = [
    '{"page":"/a","duration_ms":12.5,"referrer":"mail"}',
    '{"page":"/a","duration_ms":"-12.5","referrer":"search"}',
    '{"page":"/b","duration_ms":"n/a","referrer":null}',
    '{"page":"/caf\\u00e9","duration_ms":true,"referrer":""}',
    '{"page":{"z":1,"a":[2]},"duration_ms":300}',
    '{"page":7,"Page":"/x","duration_ms":0}',
]
USER_JSON = [
    '{"plan":"free","country":"NO"}',
    '{"plan":"pro"}',
    '{"plan":3}',
    '{"Plan":"x"}',
]
PAYMENT_JSON = [
    '{"method":"card","attempt":1}',
    '{"method":"bank"}',
    '{"method":{"b":1,"a":2}}',
]
BAD_JSON = [
    "",
    "{}",
    "null",
    "[1,2]",
    "[]",
    '"text"',
    '{"page":',
    '{"a":1,"a":2}',
    '{"plan":1}x',
]
BAD_JSON += [
    '{"page":"/a"},"duration_ms":5',
    '{"page":"/b"}}]]junk',
    '{"plan":"x"}},{"x":1',
]

FOLDERS = [
    "raw/events/",
    "raw/events/a b/",
    "raw/transactions/",
    "raw/events_old/",
    "RAW/events/",
]
FILES = [f"{folder}{number}.parquet" for folder in FOLDERS for number in range(4)]


def generate_edge_case_tables(
    seed: int, event_times: list[datetime] = TIMES
) -> dict[str, list[dict]]:
    """Generate rows for all input tables except landing file contents, using `event_times`."""
    rng = Random(seed)

    def sample_rows(
        size: int, required: dict[str, list], **optional: list
    ) -> list[dict]:
        def sample_row() -> dict:
            present = {
                name: values for name, values in optional.items() if rng.random() > 0.1
            }
            return {
                name: rng.choice(values)
                for name, values in (required | present).items()
            }

        rows = [sample_row() for _ in range(size)]
        return rows + rows[: size // 10]

    def add_row_numbers(rows: list[dict], column: str = "file_row") -> list[dict]:
        return [row | {column: position} for position, row in enumerate(rows)]

    event_ids = ["hot"] * 40 + [f"e{number}" for number in range(120)] + ["", "E1"]
    txn_ids = ["hot"] * 40 + [f"t{number}" for number in range(120)] + ["", "T1"]
    event_values = {
        "user_id": [*USER_IDS, "stranger"],
        "event_type": [*EVENT_TYPES, *EVENT_TYPES, "\tclick", " ", "ÉCHEC"],
        "session_id": ["", *[f"s{number}" for number in range(12)]],
        "properties": [*EVENT_JSON, *EVENT_JSON, *BAD_JSON],
        "received_at": event_times,
        "server_time": TIMES,
    }
    payment_values = {
        "user_id": [*USER_IDS, "stranger"],
        "amount": [Decimal(amount) for amount in [*AMOUNTS * 6, "99999999999999.9999"]],
        "currency": ["USD", "USD", "usd", "EUR", " eur", ""],
        "status": STATUSES,
        "type": ["purchase", " Purchase", "fee", ""],
        "created_at": event_times,
        "updated_at": TIMES[::9],
    }
    return {
        "raw_events": sample_rows(
            400,
            {"event_id": event_ids},
            **event_values,
            _ingested_at=LOAD_TIMES,
            _source_file=FILES[:12],
            _row_number=[0, 1, 63, 64, -1, 2**40],
        ),
        "raw_transactions": sample_rows(
            400,
            {"txn_id": txn_ids},
            **payment_values,
            metadata=[*PAYMENT_JSON * 4, *BAD_JSON],
            _ingested_at=LOAD_TIMES,
        ),
        "raw_users": sample_rows(
            60,
            {"user_id": [*USER_IDS, "idle1", "idle2", "idle3"]},
            email=[
                "a@example.com",
                " A@Example.com",
                "",
                " ",
                "é" * 300,
                *map(str, range(40)),
            ],
            properties=[*USER_JSON * 4, *BAD_JSON],
            created_at=TIMES[::5],
            updated_at=TIMES[::5],
            _ingested_at=LOAD_TIMES,
        ),
        "landing_events": add_row_numbers(
            sample_rows(80, {"file_name": FILES}, event_id=event_ids, **event_values)
        ),
        "landing_transactions": add_row_numbers(
            sample_rows(
                80,
                {"file_name": FILES},
                txn_id=txn_ids,
                **payment_values,
                metadata=[
                    {"attempt": 2, "channel": "web", "method": "card"},
                    {"method": ""},
                    {},
                ],
            )
        ),
        "stage_listing": [
            {
                "file_name": name,
                "last_modified": rng.choice(LOAD_TIMES),
                "size_bytes": size,
            }
            for size, name in enumerate(FILES)
        ],
        "load_log": sample_rows(
            50,
            {
                "file_name": FILES,
                "pipe_name": [
                    "EVENTS_PIPE",
                    "EVENTS_PIPE",
                    "TRANSACTIONS_PIPE",
                    "events_pipe",
                ],
                "status": ["LOADED", "LOAD_FAILED", "loaded"],
                "last_load_time": LOAD_TIMES,
            },
            row_count=[0, 1, 33, 100],
            first_error_message=["timed out", ""],
        ),
        "exchange_rates": add_row_numbers(
            sample_rows(
                40,
                {},
                currency=["EUR", "EUR", "eur", " eur", "USD"],
                rate_date=[at(day).date() for day in DAYS[1:-1]],
                usd_rate=list(
                    map(Decimal, ["0", "-1", "0.5", "1.23456789", "9999999999"])
                ),
                published_at=LOAD_TIMES[:2],
            ),
            "rate_id",
        ),
    }
