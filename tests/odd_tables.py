"""A small synthetic shop dataset covering the edge cases each table can contain."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from larder.functions.day_folders import format_day_folder

ID = pa.int64()
DAY = pa.date32()
TEXT = pa.string()

_PRODUCT_FIELDS = {
    "product_id": ID,
    "product_name": TEXT,
    "aisle_id": ID,
    "department_id": ID,
}

SCHEMAS = {
    "shop_orders": {
        "order_id": ID,
        "client_id": ID,
        "product_id": ID,
        "quantity": pa.int32(),
        "order_date": DAY,
        "store_id": ID,
    },
    "shop_clients": {"client_id": ID, "fullname": TEXT, "location_area_id": ID},
    "shop_products": _PRODUCT_FIELDS,
    "shop_aisles": {"aisle_id": ID, "aisle": TEXT},
    "shop_departments": {"department_id": ID, "department": TEXT},
    "shop_stores": {
        "store_id": ID,
        "store_name": TEXT,
        "store_code": TEXT,
        "location_area_id": ID,
        "floor_area": pa.decimal128(8, 2),
        "opened_on": DAY,
        "delivers": pa.bool_(),
    },
    "source_catalog": {"table_name": TEXT, "table_type": TEXT, "table_schema": TEXT},
    "product_snapshots": {**_PRODUCT_FIELDS, "ds": DAY},
    "bronze_files": {"file_id": ID, "file_path": TEXT, "file_text": TEXT},
    "oos_responses": {
        "response_id": ID,
        "feed_id": ID,
        "ds": DAY,
        "fetched_at": pa.timestamp("us"),
        "body": TEXT,
    },
    "oos_history": {"feed_date": DAY, "product_id": ID, "ds": DAY},
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  Padded  name ",
    "PADDED NAME",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash",
    "ends in\\",
    'both \\" kinds',
    "two\nlines",
    "windows\r\nlines",
    "007",
    "NULL",
    "#comment",
    "Олена Коваль",
    "éclair",
    "～",
    "🙂" * 51,
    "🙂" * 52,
    "🙂" * 127,
    "x" * 127 + " ",
]

EDGE_CASE_IDS = [0, -1, 2**31 - 1, 2**31, -(2**31), -(2**31) - 1, 2**63 - 1, -(2**63)]

_CLIENT_IDS = [*range(1, 31), *EDGE_CASE_IDS]
_PRODUCT_IDS = [*range(1, 25), *EDGE_CASE_IDS]


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write every table as a Parquet export. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), folder / f"{name}.parquet"
        )
    return str(folder)


def format_csv(
    header: list[str], rows: list[tuple], line_terminator: str = "\n"
) -> str:
    """Format a header and rows using the bronze layer's CSV dialect."""

    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        if value == "" or any(char in text for char in ',"\r\n'):
            return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
        return text

    return "".join(
        ",".join(map(format_field, row)) + line_terminator for row in [header, *rows]
    )


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate edge-case rows for every table, keyed by table name."""
    rng = random.Random(7)
    texts = EDGE_CASE_TEXTS * 2
    products = [
        (
            product_id,
            name,
            rng.choice([1, 1, 1, 2, 1002, 77, None]),
            rng.choice([1, 3, 4, 101, 2**31, None]),
        )
        for product_id, name in zip(_PRODUCT_IDS[2:], texts, strict=False)
    ]
    clients = [
        (client_id, name, rng.choice([5, 5, None]))
        for client_id, name in zip(_CLIENT_IDS[3:], texts, strict=False)
    ]
    orders = _generate_orders(rng)
    return {
        "shop_orders": orders,
        "shop_clients": clients,
        "shop_products": products,
        "shop_aisles": [
            (1, "🙂" * 51),
            (2, None),
            (3, "x" * 52),
            (1001, "taken"),
            (1002, None),
            (2**31, ""),
        ],
        "shop_departments": [(1, "old"), (4, ""), (101, None), (-(2**31) - 1, "far")],
        "shop_stores": [
            (1, "two\nlines", "007", 5, Decimal("120.50"), date(1999, 12, 31), True),
            (2, "", "", None, Decimal("-0.01"), date(2020, 2, 29), False),
            (3, None, None, None, None, None, None),
        ],
        "source_catalog": [
            *(
                (name, "BASE TABLE", "public")
                for name in ("orders", "clients", "products", "aisles", "stores")
            ),
            *(
                (name, "BASE TABLE", "old")
                for name in ("orders", "Orders", "a,b", "🙂", "～", "", "../up", "x*")
            ),
            ("departments", "VIEW", "public"),
            ("departments", "base table", "old"),
            ("pg_class", "BASE TABLE", "pg_catalog"),
            ("pg_class", "BASE TABLE", "PG_CATALOG"),
        ],
        "product_snapshots": _generate_snapshots(rng, products),
        "bronze_files": [
            (file_id, *file)
            for file_id, file in enumerate(
                _generate_csv_files(orders, products, clients)
            )
        ],
        "oos_responses": _generate_responses(rng),
        "oos_history": _generate_history(rng),
    }


def _generate_orders(rng: random.Random) -> list[tuple]:
    days = [
        date(2021, 2, 1) + timedelta(days=offset)
        for offset in (-1, 0, 1, 2, 6, 7, 8, 13, 28, 29, 95, 260, 300)
    ]
    rows = []
    for order_id in [*range(100, 400, 3), *EDGE_CASE_IDS]:
        client_id = rng.choice([1, 4, *_CLIENT_IDS])
        day = rng.choice(days)
        store_id = rng.choice([1, 2, 9, None])
        for _ in range(rng.randint(1, 6)):
            product_id = rng.choice([3, 4, 5, 6] * 6 + _PRODUCT_IDS)
            row = [
                order_id,
                client_id,
                product_id,
                rng.choice([1, 1, 2, 5, 0, -3]),
                day,
                store_id,
            ]
            if rng.random() < 0.1:
                row[rng.randrange(6)] = None
            if rng.random() < 0.05:
                row[1], row[4], row[5] = 2, rng.choice(days), 3
            rows += [tuple(row)] * rng.choice([1, 1, 1, 2])
    boundary_rows = [
        (7, 7, 7, quantity, days[1], 1) for quantity in (2**31 - 1, 2**31 - 1, -(2**31))
    ]
    return [
        *rows,
        *boundary_rows,
        (8, 8, 8, 1, date(1970, 1, 1), 1),
        *[(None,) * 6] * 2,
    ]


def _generate_snapshots(rng: random.Random, products: list[tuple]) -> list[tuple]:
    rows = []
    for day in (
        date(2021, 11, 16),
        date(2021, 2, 2),
        date(2021, 3, 1),
        date(2021, 9, 30),
        date(2021, 10, 1),
    ):
        for product_id, name, aisle_id, department_id in [*products, (1, "gone", 1, 1)]:
            row = (
                product_id,
                rng.choice([name] * 5 + [None]),
                aisle_id,
                rng.choice([department_id] * 4 + [1, 101]),
                day,
            )
            rows += [row] * rng.choice([0, 1, 1, 1, 2])
    return rows


def _generate_csv_files(
    orders: list[tuple], products: list[tuple], clients: list[tuple]
) -> list[tuple[str, str]]:
    order_header = list(SCHEMAS["shop_orders"])
    product_header = list(SCHEMAS["shop_products"])
    first, second, third, last = (
        format_day_folder(date(2021, 9, 29) + timedelta(days=offset))
        for offset in (0, 1, 3, 11)
    )
    # These records are intentionally malformed.
    malformed_rows = [(1, 2, 3), (1, 2, 3, 4, "2021-03-01", 5, 6)]
    malformed_rows += [
        (order_id, 2, 3, 4, "2021-03-01", 5)
        for order_id in ("x", "2.5", " 1", "+1", "1e3", "٣", 2**63)
    ]
    malformed_rows += [
        (1, 2, 3, 2**31, day, 5)
        for day in ("2021-03-01", "2021-02-30", "01.03.2021", "2021-3-1")
    ]
    return [
        (
            f"orders/{first}/a.csv",
            format_csv(order_header, orders[:40] + malformed_rows),
        ),
        (
            f"orders/{first}/b.csv",
            format_csv(
                order_header[::-1], [row[::-1] for row in orders[40:60]], "\r\n"
            ),
        ),
        (f"orders/{second}/a.csv", ""),
        (
            f"orders/{third}/a.csv",
            "\n\n"
            + format_csv(order_header[:5], [row[:5] for row in orders[:30]], "\n\n"),
        ),
        (
            f"orders/{last}/a.csv",
            format_csv(
                [*order_header, "remark"], [(*row, "a,\nb") for row in orders[10:70]]
            )[:-1],
        ),
        (
            f"orders/{last}/b.csv",
            format_csv(
                order_header, [("007", "-0", 3, 4, "2021-03-01", ""), *malformed_rows]
            ),
        ),
        (f"orders/{last}/b.csv", format_csv(order_header, orders[10:12])),
        (f"orders/{last}/c.csv", format_csv(order_header, [])),
        (f"orders/{last}/_temporary/0/a.csv", format_csv(order_header, orders[:3])),
        (f"orders/{last}/_SUCCESS", ""),
        ("orders/2021/2021_10/2021_10_32/a.csv", format_csv(order_header, orders[:3])),
        ("orders/2021/2021_10/2021_11_1/a.csv", format_csv(order_header, orders[:3])),
        ("orders/2021/2021_11/2021_11_01/a.csv", format_csv(order_header, orders[:3])),
        (f"Orders/{last}/a.csv", format_csv(order_header, orders[:3])),
        (
            f"products/{second}/a.csv",
            format_csv(
                [*product_header, "unit_weight"], [(*row, 2.5) for row in products]
            ),
        ),
        (
            f"products/{third}/a.csv",
            format_csv(product_header, [*products, ("n/a", "x", 1, 1)], "\r\n"),
        ),
        (
            f"clients/{first}/a.csv",
            format_csv(
                list(SCHEMAS["shop_clients"]), [*clients, (1, "a", "x"), (1, "a")]
            ),
        ),
        (
            f"clients/{last}/a.csv",
            format_csv(
                ["fullname", "client_id"], [(row[1], row[0]) for row in clients]
            ),
        ),
        ("notes.txt", "not a snapshot"),
    ]


def _generate_responses(rng: random.Random) -> list[tuple]:
    # Synthetic API responses, most of them intentionally invalid.
    invalid_bodies = [
        None,
        "",
        "[]",
        " [ ] ",
        "<html>",
        '[{"date": "2021-',
        '{"message": null}',
        '{"Message": 1}',
        "7",
    ]
    invalid_elements = [
        None,
        5,
        [],
        {},
        {"date": "2021-02-30", "product_id": 1},
        {"date": "2021-09-01", "product_id": "7"},
    ]
    rows = []
    for index in range(70):
        day = date(2021, 2, 8) + timedelta(days=rng.choice([0, 1, 2, 5, 30]))
        dates = [str(day), str(day), "2021-02-02"]
        elements = [
            {"date": rng.choice(dates), "product_id": rng.choice(_PRODUCT_IDS)}
            for _ in range(5)
        ]
        json_body = json.dumps(
            [*elements, rng.choice(invalid_elements)], indent=rng.choice([None, 2])
        )
        body = (
            rng.choice(invalid_bodies)
            if rng.random() < 0.5 or day.day == 9
            else json_body
        )
        rows.append(
            (
                index * 37 % 71,
                rng.choice([1, 2, 3, -1]),
                day,
                datetime(2021, 4, rng.randint(1, 2)),
                body,
            )
        )
    return [*rows, (99, 1, date(2021, 2, 7), datetime(2021, 4, 1), "[]")]


def _generate_history(rng: random.Random) -> list[tuple]:
    rows = []
    for product_id in [3, 4, 5, 999, *EDGE_CASE_IDS]:
        for offset in range(-6, 10):
            day = date(2021, 2, 1) + timedelta(days=offset)
            report_date = day + timedelta(days=rng.choice([0, 0, 0, 2, -1]))
            rows += [(day, product_id, report_date)] * rng.choice([0, 1, 1, 1, 1, 2])
    full_page = [
        (date(2021, 3, 1), product_id, date(2021, 3, 1)) for product_id in range(101)
    ]
    return [
        *rows,
        *full_page * 2,
        (None, 3, date(2021, 2, 2)),
        (date(2021, 2, 2), None, date(2021, 4, 1)),
    ]
