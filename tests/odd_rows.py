"""Small edge-case input tables with many nulls, duplicates, ties, boundary values and hot keys.

All names, addresses and malformed lines are synthetic test data.
"""

import csv
from datetime import date, datetime, timedelta
from decimal import Decimal
from io import StringIO
from itertools import pairwise
from math import inf, nan
from random import Random

from tallyhouse.jobs.year_end import AUDIT_END, AUDIT_START
from tallyhouse.sources.schemas import COLUMNS, DELIVERY_TABLES

HOT_ID = 7
MAX_LONG = 2**63 - 1

NAMES = [None, "", "Ada", " Ada ", 'O"Neil, Jr', "Žofia", "back\\slash", "x" * 600]
EMAILS = [
    None,
    "",
    "nobody",
    "a@b@c",
    "@shop.test",
    "none@shop.invalid",
    "É@x.test",
    "é@x.test",
]
INVALID_AMOUNTS = [None, nan, inf, -inf, 1e300, 99999999.995, -99999999.995]
BOUNDARY_AMOUNTS = [
    0.0,
    0.005,
    1.005,
    -10.0,
    50.0,
    99.995,
    100.0,
    150.0,
    299.996,
    300.0,
    99999999.99,
]
STATUSES = [None, "", "Completed", " completed", "pending", "shipped", "refunded"]
OUTLIER_DATES = [
    None,
    date(1, 1, 9),
    date(1970, 1, 1),
    date(2023, 12, 31),
    date(2052, 2, 29),
]
BOUNDARY_DATES = [
    date(2024, 1, 31),
    date(2024, 2, 1),
    date(2025, 12, 31),
    date(2026, 1, 1),
]

EVENT_TYPES = [
    "page_view",
    "page_view",
    "add_to_cart",
    "add_to_cart",
    "purchase",
    "search",
]
PAGES = [
    None,
    "",
    "/",
    "/ü?x",
    "/products/01",
    "/products/1/",
    "/Products/1",
    "/products/+1",
    "😀",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2025-03-09",
    "2025-02-29 10:00:00",
    "2025-03-09 24:00:00",
    "2025-03-09 23:59:60",
    "2025-03-09 10:00:00Z",
    " 2025-03-09 10:00:00",
    "2025-03-09 10:00:00\n",
    "2025-03-09 10:00:00.1234567",
    "0000-01-01 00:00:00",
]
MALFORMED_LINES = [
    "",
    " ",
    ",,,,",
    '"","","","",""',
    "1,2,2025-03-01,5",
    "1,2,2025-03-01,5,,",
    '1,2,2025-03-01,5,"open',
    '1,2,2025-03-01,5,mid"dle',
    '1,2,2025-03-01,5,"closed"late',
    "+1,2,2025-03-01,5,2025-03-01",
    "١,2,2025-03-01,5,2025-03-01",
    "9223372036854775808,2,2025-03-01,5,2025-03-01",
    "1,2,2025-02-29,5,2025-02-29",
    "1,2,2025-3-1,5,2025-3-1",
    "1,2,2025-03-01,1e3,",
    "1,2,2025-03-01,5.,",
    '"-004","2","2025-03-01","-5.125","2025-03-01"',
]

CRONS = [
    "* * * * *",
    "*/7 * * * *",
    "*/10 * * * *",
    "05 * * * *",
    "0 6 * * *",
    "59 23 * * *",
]
UNSUPPORTED_CRONS = [
    "*/0 * * * *",
    "*/60 * * * *",
    "60 * * * *",
    "0 24 * * *",
    "0 6 * * 1",
    "@daily",
    "",
]
SELECTIONS = [
    'key:"k1"',
    '+key:"k2" or tag:nightly',
    '+key:"k3" - tag:materialization=view - key:"k1"',
    'tag:materialization=table or tag:materialization=view - +key:"k0"',
    'key:"gone" or tag:Nightly',
]
MALFORMED_SELECTIONS = [
    "",
    "key:k1",
    'key:"k1" or',
    'tag:a - tag:b or key:"k1"',
    "+tag:nightly",
]


def tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    customers, orders = _customers(rng), _orders(rng)
    rows_by_table = {
        "raw_customers": customers,
        "raw_orders": orders,
        "customer_demographics": _demographics(rng),
        "product_catalog": _products(rng),
        "web_events": _events(rng),
        "csv_lines": export_lines(
            raw_customers=[
                *map(csv_line, customers[10:] + _customers(rng)[:10]),
                *MALFORMED_LINES,
            ],
            raw_orders=[
                *map(csv_line, orders[:60] + _orders(rng)[::12]),
                *MALFORMED_LINES,
            ],
        ),
        "dataset_catalog": _catalog(rng),
        "dataset_edges": _edges(rng),
        "dataset_updates": _updates(rng),
        "dataset_runs": _steps(rng),
        "job_schedules": _jobs(rng),
    }
    timestamps = [datetime(2026, 1, 1, 6, minute) for minute in range(5)]
    for source, table in DELIVERY_TABLES.items():
        rows_by_table[table] = [
            (*row, rng.choice(timestamps[:4])) for row in rows_by_table[source]
        ]
    source_names = [*DELIVERY_TABLES, "RAW_ORDERS", "unknown"]
    arrivals = [
        (arrival_id, rng.choice(source_names), rng.choice(timestamps))
        for arrival_id in range(20)
    ]
    return rows_by_table | {"source_arrivals": arrivals}


def csv_line(row: tuple) -> str:
    """Serialize a row to a CSV line with the standard library writer."""
    buffer = StringIO()
    csv.writer(buffer, lineterminator="").writerow(row)
    return buffer.getvalue()


def export_lines(**lines_by_target: list[str]) -> list[tuple]:
    """Build ``csv_lines`` rows: one file per target, with a header and the given lines."""
    lines = [
        (target, f"{target}.csv", line_number, line)
        for target, body in lines_by_target.items()
        for line_number, line in enumerate([",".join(COLUMNS[target]), *body], start=1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _maybe_edge_case(rng: Random, default: object, edge_cases: list) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.2 else default


def _skewed_id(rng: Random, max_id: int) -> int:
    return HOT_ID if rng.random() < 1 / 3 else rng.randint(1, max_id)


def _customer_id(rng: Random, max_id: int = 45) -> int | None:
    return _maybe_edge_case(rng, _skewed_id(rng, max_id), [None, None, -1, MAX_LONG])


def _day(rng: Random) -> date | None:
    return _maybe_edge_case(
        rng,
        date(2025, 2, 5) + timedelta(rng.randrange(70)),
        OUTLIER_DATES + BOUNDARY_DATES,
    )


def _with_duplicates_and_null_row(rng: Random, rows: list[tuple]) -> list[tuple]:
    with_duplicates = rows + rng.choices(rows, k=len(rows) // 6) + rows[:1] * 8
    rng.shuffle(with_duplicates)
    return [*with_duplicates, (None,) * len(rows[0])]


def _customers(rng: Random) -> list[tuple]:
    def make_email() -> str | None:
        template = rng.choice(["box{}@shop.test", " BOX{}@Shop.test "])
        return _maybe_edge_case(rng, template.format(rng.randrange(150)), EMAILS)

    rows = [
        (_customer_id(rng, 40), *rng.choices(NAMES, k=2), make_email(), _day(rng))
        for _ in range(100)
    ]
    return _with_duplicates_and_null_row(rng, rows)


def _orders(rng: Random) -> list[tuple]:
    rows = [
        (
            _maybe_edge_case(rng, order_id, [None, 1, order_id - 1]),
            _customer_id(rng),
            _day(rng),
            _maybe_edge_case(
                rng,
                rng.randrange(-20_000, 130_000) / 1000,
                INVALID_AMOUNTS + BOUNDARY_AMOUNTS,
            ),
            rng.choice(["completed", rng.choice(STATUSES)]),
        )
        for order_id in range(200)
    ]
    return _with_duplicates_and_null_row(rng, rows)


def _demographics(rng: Random) -> list[tuple]:
    rows = [
        (
            _customer_id(rng, 50),
            rng.choice([None, "US", "US", "us", "unknown"]),
            rng.choice([None, "north"]),
            rng.choice([None, "18-24", "25-34"]),
            rng.choice([None, "female", "male"]),
            rng.choice([None, 0, -1, 52_000, 99_999_999, -100_000_000, MAX_LONG]),
        )
        for _ in range(50)
    ]
    return _with_duplicates_and_null_row(rng, rows)


def _products(rng: Random) -> list[tuple]:
    rows = [
        (
            _maybe_edge_case(rng, rng.randint(-1, 15), [None]),
            rng.choice(NAMES),
            rng.choice([None, "home", "Home", "toys"]),
            rng.choice([None, Decimal("0.00"), Decimal("-1.50"), Decimal("29.99")]),
        )
        for _ in range(30)
    ]
    return _with_duplicates_and_null_row(rng, rows)


def _events(rng: Random) -> list[tuple]:
    def make_timestamp() -> str | None:
        # The range crosses midnight and the hour skipped by the North American DST transition.
        event_time = datetime(2025, 3, 8, 21) + timedelta(
            minutes=15 * rng.randrange(26)
        )
        event_time += timedelta(
            _maybe_edge_case(rng, 0, [-8, 7, 400]),
            microseconds=_maybe_edge_case(rng, 0, [-1, 1]),
        )
        return _maybe_edge_case(
            rng, event_time.isoformat(rng.choice(" T")), INVALID_TIMESTAMPS
        )

    def make_page_url() -> str | None:
        product_url = (
            f"/products/{_skewed_id(rng, 20) - 2}{rng.choice(['', '?from=#a', '#a?b'])}"
        )
        return _maybe_edge_case(rng, product_url, PAGES)

    rows = [
        (
            _maybe_edge_case(rng, event_id, [None, 1]),
            _customer_id(rng),
            _maybe_edge_case(
                rng, rng.choice(EVENT_TYPES), [None, "Purchase", "page_view "]
            ),
            make_page_url(),
            make_timestamp(),
        )
        for event_id in range(1200)
    ]
    return _with_duplicates_and_null_row(rng, rows)


def _catalog(rng: Random) -> list[tuple]:
    paths = [
        None,
        [],
        ["marts", None],
        ["marts", "customer_lifetime_value"],
        ["Marts", "x"],
    ]
    tags = [
        None,
        [],
        ["refresh_2min", None],
        ["nightly", "nightly"],
        ["materialization=table"],
    ]
    datasets = [
        (
            dataset_id,
            dataset_id % 2,
            f"k{rng.randrange(6)}",
            _maybe_edge_case(rng, "model", ["source", "csv_file", "script", "Model"]),
            rng.choice(
                [None, "view", "table", "table", "table", "incremental", "View"]
            ),
            rng.choice(paths),
            rng.choice(tags),
            rng.choice([None, "a", "b"]),
        )
        for dataset_id in range(1, 41)
    ]
    views = [
        (view_id, 2, "link", "model", None, None, None, "a")
        for view_id in range(100, 106)
    ]
    return datasets + views


def _edges(rng: Random) -> list[tuple]:
    forward_edges = [
        tuple(sorted((_skewed_id(rng, 44), rng.randint(8, 44)))) for _ in range(50)
    ]
    view_edges = pairwise([2, *range(100, 106), 5])
    cycle_edges = pairwise([36, 38, 43, 36, 39, 40, 39])
    return [
        *forward_edges,
        *forward_edges[:5],
        *view_edges,
        *cycle_edges,
        (104, 103),
        (4, 4),
        (42, 6),
        (1, 42),
    ]


def _log_time(rng: Random) -> datetime:
    base_time = _maybe_edge_case(rng, AUDIT_END, [AUDIT_START])
    return base_time + timedelta(
        0, 30 * rng.randint(-45, 6), _maybe_edge_case(rng, 0, [-1, 1])
    )


def _updates(rng: Random) -> list[tuple]:
    return [
        (
            update_id,
            dataset_id,
            None,
            _log_time(rng),
            _maybe_edge_case(rng, "a", [None, "A", "b", ""]),
            _maybe_edge_case(rng, 100, [None, 0, 49, 50, 200, 201, MAX_LONG]),
        )
        for update_id in range(700)
        if (dataset_id := _skewed_id(rng, 44)) not in (3, 9, 21)
    ]


def _steps(rng: Random) -> list[tuple]:
    def make_step(step_id: int) -> tuple:
        start = _log_time(rng)
        end = start + timedelta(seconds=30 * rng.randint(-1, 4))
        timestamps = _maybe_edge_case(
            rng, (start, end), [(start, end)] * 6 + [(start, None), (None, None)]
        )
        run_id = rng.randrange(9)
        job_id = _maybe_edge_case(rng, _skewed_id(rng, 26), [None])
        status = rng.choice(
            ["SUCCESS", "SUCCESS", "SUCCESS", "FAILURE", "failure", "STARTED"]
        )
        return (step_id, run_id, job_id, _skewed_id(rng, 44), status, *timestamps)

    return [make_step(step_id) for step_id in range(300)]


def _jobs(rng: Random) -> list[tuple]:
    crons = CRONS + UNSUPPORTED_CRONS + CRONS
    selections = SELECTIONS + MALFORMED_SELECTIONS + SELECTIONS
    return [
        (
            job_id,
            rng.randrange(2),
            f"job_{job_id}",
            crons[(job_id - HOT_ID) % len(crons)],
            selections[job_id % len(selections)],
        )
        for job_id in range(25)
    ]
