"""A small test snapshot with many edge cases. All data is synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, timedelta

from tests.support import day, timestamp_at

EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "\t",
    'a "b", c',
    "back\\slash",
    "two\nlines",
    "cr\r\nlf",
    "#x",
]
# These two characters sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_NAMES += ["～", "🌶"]
STORES = (
    ["Norte"] * 12
    + ["Sur"] * 5
    + ["norte", "Nórte ", "Nort", "Sur 2", *EDGE_CASE_NAMES]
)
PRODUCTS = (
    ["Taco"] * 12 + ["Sopa"] * 6 + ["Flan", "Te", "Té", "x" * 450, *EDGE_CASE_NAMES]
)
DAYS = [day(n) for n in (-27, -26, -6, -1, 0, 1, 1, 2)] * 3 + [None, date(1999, 12, 31)]
UNITS = [1, 2, 3, 4, 8, 40] * 3 + [None, 0, -2]
AMOUNTS = [10.0, 19.99, 0.1, 0.2, 45.5, 7.25] * 4 + [
    *(None, 0.0, -3.5, 1.005, 2.675, -0.125, 0.004, 999999.995, 1e6, 123456789012.34),
    *(float("nan"), float("inf"), float("-inf")),
]
STOCKS = [0, 0, 0, 1, 5, 30, 9999, -1, None]
STATUSES = ["RECIBIDO", "EN_COCINA", "EN_RUTA", "COMPLETADO", "ANULADO"] * 3
STATUSES += ["recibido", "EN_RUTA ", "", None]

DATE_CELLS = ["2026-03-01", "2026-03-02", " 2026-03-03 ", "2026-02-28"] * 9 + [
    *(
        None,
        "",
        "  ",
        "2026-02-30",
        "2026-3-1",
        "01/03/2026",
        "2026-03-01\n",
        "\t2026-03-01",
    ),
    *("2026-03-01T00:00:00", "0000-01-01", "２０２６-03-01"),
]
INTEGER_CELLS = ["5", " 5", "+5", "005", "2", "0"] * 6 + [
    *(
        None,
        "",
        " ",
        "-1",
        "-0",
        "3.0",
        "1e2",
        "1_000",
        "٣",
        "5\n",
        "+",
        "9223372036854775808",
    ),
]
DECIMAL_CELLS = ["90", "90.0", " 9e1 ", "12.345", ".5", "7."] * 6 + [
    *(
        None,
        "",
        "-0.0",
        "-4",
        "NaN",
        "inf",
        "Infinity",
        "1,5",
        "7d",
        "0x10",
        "1e400",
        ".",
        "1e",
    ),
]

# Field values for delivery events, as raw JSON.
EDGE_CASE_IDS = [
    '"7"',
    '" 8 "',
    '"+9"',
    "null",
    "3.0",
    "1e1",
    "true",
    '"web-1"',
    "9223372036854775808",
]
EDGE_CASE_AMOUNTS = [
    "-1",
    "0",
    '"7.5"',
    '" 8 "',
    "1e2",
    "1.005",
    "null",
    "true",
    '"NaN"',
    "1e400",
    "[1]",
]
EDGE_CASE_TIMESTAMPS = [
    *(
        "null",
        '""',
        "17",
        '"2026-03-02"',
        '"2026-03-02 10:00:00"',
        '"2026-02-30T10:00:00"',
    ),
    *(
        '"2026-03-02T24:00:00"',
        '"2026-03-08T02:30:00"',
        '"2036-01-01T00:00:00.123456+05:30"',
    ),
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "7",
    '"text"',
    "[]",
    "{}",
    "{",
    "{'pedido_id': 1}",
    "a=b",
]

SALES_HEADER = "fecha,tienda,producto,cantidad,total"
CSV_FILES = {
    "ventas/plain.csv": f"{SALES_HEADER}\n2026-03-01,Sur,Taco, 5,90\n2026-03-01,Sur,Taco,5,90.0",
    "ventas/a b+c%20é.csv": f"\ufeff\r\n\n{SALES_HEADER.upper()}\r\n"
    "2026-03-01,Sur,Flan,1,2\r\n\r\n",
    "ventas/../../_up/.x.csv": f"{SALES_HEADER}\n2026-03-01,a\rb,Taco,1,2\n{SALES_HEADER}\n",
    f"ventas/{'long' * 90}.csv": 'Total,caja,"fecha",producto,tienda,cantidad,caja\n'
    '3.5,,2026-03-02,"a ""b"", c",Sur,2,\n',
    "ventas/broken.csv": f'{SALES_HEADER}\n2026-03-01,"Sur,Taco,1,2\n2026-03-01,Sur,Taco,1\n'
    '2026-03-01,Sur,Taco,1,1,204.50\n2026-03-01,"Sur"x,Taco,1,2\n2026-03-01,"",Taco,1,2\n \n'
    '"2026-03-01"," ",Sopa,"-1",0\n',
    "ventas/doubled.csv": f"{SALES_HEADER},TOTAL\n2026-03-01,Sur,Taco,1,2,3\n",
    "ventas/padded.csv": "fecha, tienda,producto,cantidad,total,\n2026-03-01,Sur,Taco,1,2,\n",
    "ventas/semicolons.csv": SALES_HEADER.replace(",", ";"),
    "ventas/empty.csv": "",
    "ventas/blank.csv": "\n\n",
    "inventario/plain.csv": "Stock,fecha,tienda,producto\n"
    "4,2026-03-01,Depot,Sal\n-1,2026-03-01,a,b\n",
    "inventario/sales.csv": f"{SALES_HEADER}\n",
    "otros/notes.csv": "a,b\n",
}


def _generate_event(rng: random.Random, arrival_time) -> str:
    event_time = arrival_time - timedelta(
        minutes=rng.choice([0, 0, 0, 15, 30, 120, 121, -5, -6, 3000])
    )
    fields = {
        "pedido_id": str(rng.choice([0, rng.randrange(120), rng.randrange(120)])),
        "estado": json.dumps(rng.choice([*STATUSES, 5, True])),
        "fecha_evento": json.dumps(event_time.isoformat()[: rng.choice([-6, None])]),
        "monto": str(rng.choice([10, 19.99, 0.1, 45.5])),
    }
    for name, edge_cases in (
        ("pedido_id", EDGE_CASE_IDS),
        ("monto", EDGE_CASE_AMOUNTS),
        ("fecha_evento", EDGE_CASE_TIMESTAMPS),
    ):
        if rng.random() < 0.12:
            fields[name] = rng.choice(edge_cases)
    if rng.random() < 0.08:
        del fields[rng.choice(list(fields))]
    if rng.random() < 0.2:
        fields |= {
            "Monto": "-1",
            "tip": '{"monto": 2.50, "created_at": "}"}',
            "note": '"é\\n"',
        }
    if rng.random() < 0.1:
        fields["created_at"] = '"2020-01-01T00:00:00Z"'
    payload = (
        "{"
        + rng.choice([", ", ",\n"]).join(f'"{k}": {v}' for k, v in fields.items())
        + "}"
    )
    malformed = [
        f"{payload}}}",
        f"{payload} x",
        f"[{payload}]",
        f"{payload},{payload}",
        payload[:-1],
        *MALFORMED_PAYLOADS,
    ]
    return (
        rng.choice(malformed)
        if rng.random() < 0.08
        else rng.choice([payload, f" {payload}\n"])
    )


def _generate_messages(rng: random.Random) -> list[tuple]:
    """Generate messages on a 30-minute grid so arrivals often tie with each other and deadlines."""
    rows = []
    for message_id in rng.sample(range(10_000), 700):
        arrival_time = timestamp_at(
            days=rng.choice([0, 0, 0, 3, 7, 9, 14, 21]),
            minutes=30 * rng.randrange(7),
            microseconds=rng.choice([0, 0, 0, 1]),
        )
        rows += [
            (message_id, arrival_time, _generate_event(rng, arrival_time))
        ] * rng.choice([1, 1, 1, 1, 3])
    return rng.sample(rows, len(rows))


def _generate_json_files(rng: random.Random) -> dict[str, str]:
    event = '{"pedido_id": 500, "estado": null, "fecha_evento": null, "monto": "1.5"}'
    events = [
        payload
        for _ in range(60)
        if _is_json(payload := _generate_event(rng, timestamp_at()))
    ]
    return {
        "delivery/many.json": "[\n" + ",\n".join(events) + "\n]\n",
        "delivery/mixed.json": f'[7, null, "x", [{event}], {json.dumps(event)}, {event}, {event}]',
        "delivery/object.json": event,
        "delivery/cut.json": f"[{event}, {event[:20]}",
        "delivery/twice.json": f"[{event}][{event}]",
        "delivery/none.json": "[]",
        "delivery/empty.json": "",
    }


def _is_json(text: str | None) -> bool:
    try:
        json.loads(text or "")
    except ValueError:
        return False
    return True


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)

    def generate_rows(count: int, *columns: list) -> list[tuple]:
        sampled_rows = [
            tuple(rng.choice(values) for values in columns) for _ in range(count)
        ]
        return [*sampled_rows, *sampled_rows[: count // 10], (None,) * len(columns)]

    def add_upload_metadata(rows: list[tuple]) -> list[tuple]:
        upload_times = [timestamp_at(hours=rng.randrange(0, 72, 12)) for _ in rows]
        return [
            (n // 4, n % 4 + 1, upload_times[n // 4], *row)
            for n, row in enumerate(rows)
        ]

    timestamps = [
        None,
        *(timestamp_at(hours=7 * n, microseconds=n) for n in range(-30, 3)),
    ]
    order_ids = [None, *range(100, 200)]
    files = {**CSV_FILES, **_generate_json_files(rng)}
    sales = generate_rows(500, DAYS, STORES, PRODUCTS, UNITS, AMOUNTS)
    return {
        "pos_rows": add_upload_metadata(
            generate_rows(
                400, DATE_CELLS, STORES, PRODUCTS, INTEGER_CELLS, DECIMAL_CELLS
            )
        ),
        "erp_rows": add_upload_metadata(
            generate_rows(300, DATE_CELLS, [*STORES, "Depot"], PRODUCTS, INTEGER_CELLS)
        ),
        "bucket_files": [
            (name, timestamp_at(days=-90), text) for name, text in files.items()
        ],
        "delivery_messages": _generate_messages(rng),
        "sales_staging": generate_rows(
            120, [*DAYS, day(3)], STORES, PRODUCTS, UNITS, AMOUNTS
        )
        + sales[:40],
        "inventory_staging": generate_rows(
            120, [*DAYS, day(3)], STORES, PRODUCTS, STOCKS
        ),
        "sales_final": sales,
        "inventory_final": generate_rows(
            400, DAYS, [*STORES, "Depot", "Old"], [*PRODUCTS, "Sal"], STOCKS
        ),
        "delivery_realtime": generate_rows(
            150, order_ids, STATUSES, timestamps, AMOUNTS, timestamps
        ),
        "dim_store": [(2, "Sur"), (9, "Old"), (4, None)],
        "dim_product": [],
        "dim_date": [(day(1), 2026, 3, 1, 1), (date(1999, 12, 31), 1999, 12, 31, 6)],
    }
