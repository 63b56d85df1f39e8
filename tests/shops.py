"""Small shop datasets for tests. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

from orderlens.sources import tables
from orderlens.sources.tables import Table

TableRows = dict[Table, list[tuple]]

GUEST_CUSTOMER_ID = 1
STATUSES = [
    "Delivered",
    " delivered\xa0",
    "canceled",
    "CANCELED",
    "canceled ",
    "cancelled",
    "",
]
CATEGORIES = [
    "teas",
    "Teas",
    " teas\t",
    "a/b c",
    "a b/c",
    "crème",
    "a, b",
    "",
    "  ",
    "😀",
    "ｚ",
]
STATES = ["AA", "AA", "BB", "aa", "NA"]
NOTES = [
    'say "hi", now',
    "back\\slash\\",
    "two\nlines",
    "a\r\nb\rc",
    " padded ",
    "NA",
    "null",
    "",
]


def _parse_2024_timestamp(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(f"2024-{text}")


def seven_orders() -> TableRows:
    """Return a seven-order dataset whose metrics can be computed by hand."""
    orders = [
        (1, 1, "delivered", "01-01 12:00", None, "01-04", "01-05"),
        (2, 1, "delivered", "02-10", None, "02-15 12:00", "02-15"),
        (3, 2, "canceled", "01-31 18:00", None, "02-02", "02-10"),
        (4, 2, "delivered", "04-01 06:00", None, "04-05", "04-05"),
        (5, 3, "shipped", "02-20", None, None, "03-01"),
        (6, 4, "delivered", "03-01", None, "03-03", "03-10"),
        (7, 9, "delivered", None, None, "03-20", "03-18"),
    ]
    products_by_order = {1: [1, 1, 2], 2: [3, 2], 3: [1], 4: [3], 5: [9], 6: [1]}
    amounts = [(1, 60), (1, 40), (2, 50), (3, 30), (4, 20), (5, None), (7, 10)]
    return {
        tables.ORDERS: [
            (*order[:3], *map(_parse_2024_timestamp, order[3:])) for order in orders
        ],
        tables.ORDER_ITEMS: [
            (order_id, item_no, product_id)
            for order_id, product_ids in products_by_order.items()
            for item_no, product_id in enumerate(product_ids, 1)
        ],
        tables.PAYMENTS: [
            (order_id, 1, "card", 1, amount and Decimal(amount))
            for order_id, amount in amounts
        ],
        tables.CUSTOMERS: [
            (customer_id, "01234", "town", "AA") for customer_id in (1, 2, 3, 4)
        ],
        tables.PRODUCTS: [(1, "x"), (2, "y"), (3, "z")],
    }


def _random_order(rng: random.Random, order_id: int) -> tuple:
    purchase_ts = datetime(2023, 1, 1) + timedelta(
        days=rng.choice([*range(59), *range(90, 520)])
    )
    estimated_ts = purchase_ts + timedelta(days=rng.randint(3, 9))
    if rng.random() < 0.8:
        purchase_ts += timedelta(
            hours=rng.randint(0, 23), microseconds=rng.choice([0, 123456])
        )
    delivered_ts = rng.choice(
        [estimated_ts, *[purchase_ts + timedelta(hours=rng.randint(-9, 250))] * 9]
    )
    status = rng.choice(["delivered"] * 20 + ["shipped"] * 3 + STATUSES)
    customer_id = GUEST_CUSTOMER_ID if rng.random() < 1 / 3 else rng.randint(2, 160)
    approved_ts = purchase_ts + timedelta(minutes=rng.randint(-30, 3000))
    delivered_ts = None if status == "shipped" else delivered_ts
    return (
        order_id,
        customer_id,
        status,
        purchase_ts,
        approved_ts,
        delivered_ts,
        estimated_ts,
        rng.choice(NOTES),
    )


def _add_nulls_and_duplicates(
    rng: random.Random, rows: list[tuple], keep: int = 0
) -> list[tuple]:
    """Null out random values after the first `keep` columns, duplicate some rows, and shuffle."""
    rows_with_nulls = [
        (*row[:keep], *(None if rng.random() < 0.04 else value for value in row[keep:]))
        for row in rows
    ]
    dirty_rows = rows_with_nulls + rng.sample(
        rows_with_nulls, len(rows_with_nulls) // 12
    )
    rng.shuffle(dirty_rows)
    return dirty_rows


def messy(seed: int = 7) -> TableRows:
    """Generate shop tables with nulls, duplicates, conflicting keys, ties and hot keys."""
    rng = random.Random(seed)
    orders = [
        _random_order(rng, order_id) for order_id in [*range(400), *range(0, 400, 20)]
    ]
    orders += [orders[5]] * 40
    # This purchase timestamp falls in the DST gap of the test session's time zone.
    orders.append(
        (
            400,
            2,
            "delivered",
            *map(_parse_2024_timestamp, ["03-10 02:30", None, "03-11", "03-12"]),
        )
    )

    def random_amount() -> Decimal:
        cents = rng.choice([1000, 1000, 0, -2500, 900000, *rng.sample(range(20000), 9)])
        return Decimal(cents) / 100

    items = [
        (
            order_id,
            item_no,
            0 if rng.random() < 1 / 3 else rng.randint(1, 44),
            random_amount(),
        )
        for order_id in range(10, 430)
        for item_no in range(60 if order_id % 100 == 0 else rng.randint(1, 4))
    ]
    payments = [
        (
            order[0],
            payment_no,
            "card",
            1,
            random_amount(),
            order[3] + timedelta(hours=hours),
        )
        for order in orders[3:400]
        for payment_no, hours in enumerate(
            rng.sample([-1, 0, 2, 30, 168, 169], rng.randint(1, 2))
        )
    ]
    customers = [
        (customer_id, f"{rng.randint(0, 999):05}", "town", rng.choice(STATES))
        for customer_id in [*range(1, 150), *range(1, 150, 9)]
    ]
    products = [
        (product_id, rng.choice(CATEGORIES), 100, rng.choice(NOTES))
        for product_id in [*range(40), *range(0, 40, 4)]
    ]
    updates = [
        (
            update_id,
            datetime(2024, 7, rng.randint(1, 3)),
            *_random_order(rng, rng.randint(340, 440)),
        )
        for update_id in range(150)
    ]
    risk_scores = [0.0, 0.05, 0.15, 0.35, 0.5, 0.95, 1.0, float("nan")]
    quotes = [
        (
            rng.randint(0, 420),
            rng.choice("aaAbc"),
            rng.choice([*risk_scores, rng.random()]),
        )
        for _ in range(500)
    ]
    return {
        tables.ORDERS: _add_nulls_and_duplicates(rng, orders),
        tables.ORDER_ITEMS: _add_nulls_and_duplicates(rng, items),
        tables.PAYMENTS: _add_nulls_and_duplicates(rng, payments),
        tables.CUSTOMERS: _add_nulls_and_duplicates(rng, customers),
        tables.PRODUCTS: _add_nulls_and_duplicates(rng, products),
        tables.ORDER_UPDATES: _add_nulls_and_duplicates(rng, updates, keep=3),
        tables.CARRIER_QUOTES: _add_nulls_and_duplicates(rng, quotes),
        tables.EXPORT_LINES: export_lines(messy_exports()),
    }


def export_lines(folders: dict[str, dict[str, list[str]]]) -> list[tuple]:
    """Flatten a `{folder: {file_name: lines}}` mapping into rows of the export lines table."""
    return [
        (folder, file_name, line_no, text)
        for folder, files in folders.items()
        for file_name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def messy_exports() -> dict[str, dict[str, list[str]]]:
    """Return a complete export with malformed records, plus variants with bad files or headers."""
    complete = {
        "Orders.csv": [
            "\ufeff Order ID ,customer-id,order  status,order_purchase_timestamp,"
            "order_delivered_timestamp,order_estimated_delivery_date,order_id,Door.Note,items,",
            "01,c1,delivered,2024-01-01 10:00:00, 2024-01-03T10:00:00.5 ,2024-01-05,"
            'x,"a ""b"",\r\nc",7',
            '1,"c1",CANCELED,2024-02-30,2024-02-03,03/02/2024',
            '"NA",N/A, NA,2024-01-01 24:00:00,0000-01-01,2024-01-01 10:00',
            "2,c2",
            "2,c2",
            "",
            '3,c1,"cut of',
            '4,c"1,delivered',
            '5,"c1"x,delivered',
            "6,c1,delivered,,,,,,,,one too many",
        ],
        "df_order_items.csv": [
            "order_id,order_item_id,product_id",
            *("01,1,p1", "01,,p2", "1,1,", "2,1,p2"),
        ],
        "payments.csv": [
            "payment_value,order_id",
            *(
                f"{value},01"
                for value in (" 1.5 ", "-.5", "+2.", "1e1", '"12,50"', "1d", "1e999")
            ),
            "tbd,1",
            "NaN,2",
            "5,",
        ],
        "web customers.csv": [
            "customer_id,customer_zip_code_prefix",
            "c1,00123",
            "c2,1",
            "c2,2",
        ],
        "products.csv": [
            "product_id,product_category_name",
            'p1,"gauze, tape"',
            "p2,teas",
        ],
    }
    return {
        "complete": complete,
        "stale copies": complete
        | {"ORDERS.csv": ["order_id", "9"], "a_orders.csv": ["order_id"]},
        "no item numbers": complete
        | {"df_orderitems.csv": ["order_id,product_id", "01,p1", "1,"]},
        "unlinked items": complete | {"df_orderitems.csv": ["order_id,price", "01,1"]},
        "no amounts": complete | {"payments.csv": ["order_id", "01"]},
        "no categories": complete | {"products.csv": ["product_id", "p1"]},
        "broken header": complete | {"Orders.csv": ['order_id,"status', "1,x"]},
        "empty header": complete | {"web customers.csv": ["", "c1"]},
        "no product ids": complete | {"products.csv": ["sku", "p1"]},
        "wrong suffix": {
            name.replace("payments.csv", "payments.CSV"): lines
            for name, lines in complete.items()
        },
        "no csv": {"about.txt": ["hello"]},
    }
