"""Generator for a small shop dataset with a high rate of edge cases and malformed values.

All names, addresses, payments and malformed strings are synthetic. One hot key accounts for a third
of each table. Timestamps include ties and boundary values, and span a daylight-saving gap.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.building import write_table

START_TIME = datetime(2025, 3, 8)
MICROSECOND = timedelta(microseconds=1)
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, -1.0, 0.0, -0.0]
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "NULL",
        "null",
        "\\N",
        " padded ",
        "tab\there",
        "a,b",
        '"',
        '""',
        '"a" b"',
    ),
    *(
        "back\\slash\\",
        '\\"',
        "line\nbreak",
        "return\rhere",
        "both\r\nends\r\n",
        "\n",
        "#note",
    ),
    *(
        "nul\x00here",
        "\x00",
        "\ufeffmark",
        "\uffff",
        "wide\u2028line\x85",
        "😀 é",
        'long, "' * 4000,
    ),
]
_NAMES = [
    " Ana\t de\xa0 Sá\r\n",
    "\xa0",
    "e\u0301 😀",
    "x\u2003y\x0bz",
    "solo",
    "",
    None,
]
_EMAILS = [
    *(
        " A.B@Shop.Example\xa0",
        "İÉ@Ü.example",
        "a b@c.example",
        "a@b",
        "@b.example",
        "a@.b",
    ),
    *("a@b.", "a@b..c", "a@@b.c", "a@b.c@d.e", "a@b.c\n", "a@b.c\u2028", "", None),
]
_BARCODES = [
    *(
        "4006381333931",
        "4006381333932",
        "4-006381 333931",
        "400638133393",
        "40063813339310",
    ),
    *(
        "４006381333931",
        "400638133393\n",
        "4006381333931\n",
        "0000000000000",
        "- -",
        "",
        None,
    ),
]
_URLS = [
    *(
        "/a?x=1&y=%C3%A9+z&x=2",
        "/a?&&flag&=&k=&a=b=c&",
        "/a#top?x=1",
        "/a?x=1#b&y=2",
        "/a??q=1",
    ),
    *(
        "/a?off=50%+x&n%4=%e9+",
        "/a?v=%2541%2B&%6b=%ED%A0%80",
        "/a?é=é%20",
        "/a?",
        "/a",
        "",
        None,
    ),
]
_JSON_PROPS = [
    *(
        '{"campaign":"a\\u00e9\\n","position":7,"screen":{"width":-3},"flags":[1,[2],null]}',
        "{}",
    ),
    *(
        ' {"b":null,"😀":1,"\uffee":2,"B":3,"":4}\n',
        '{"position":"7","campaign":7,"flags":"[1]"}',
    ),
    *(
        '{"position":7.0,"screen":{"width":1e2}}',
        '{"position":9223372036854775807,"flags":[]}',
    ),
    *(
        '{"position":9223372036854775808,"screen":[{"width":1}]}',
        '{"a":1,"a":1,"flags":{}}',
    ),
    *(
        '{"screen":"{\\"width\\":1}","Campaign":"x"}',
        '{"p\\u006fsition":4,"campaign":""}',
    ),
    *(
        '{"a":1} x',
        '{"a":1}{}',
        '{"a":1},2',
        '{"a":1}]',
        "{'a':1}",
        '{"a":01}',
        '{"a":',
        "[{}]",
    ),
    *('"{}"', "null", "", None),
]
_TIMESTAMP_TEMPLATES = [
    *("2025-03-09{}02:30:00", "2024-02-29{}23:59:59", "1500-01-01{}00:00:00"),
    *(
        "2025-02-29{}10:00:00",
        "2025-01-01{}24:00:00",
        "2025-01-01{}23:59:60",
        "2025-1-1{}01:00:00",
    ),
    *("0000-01-01{}00:00:00", "2025-01-01{}10:00:00.5", " 2025-01-01{}10:00:00", ""),
]
_AMOUNTS = [
    "-0.00",
    "007.50",
    "999999999999.99",
    "1000000000000.00",
    "1.5",
    "+1.00",
    "１.00",
    "",
]


class _RandomDataGenerator(random.Random):
    def key(self, count: int) -> int | None:
        """Return a skewed key: 1 a third of the time, occasionally null, negative or unmatched."""
        return self.choices([1, None, self.randint(-2, count + 5)], [10, 1, 19])[0]

    def moment(self, days: int, step_minutes: int = 10) -> datetime:
        steps = self.randrange(days * 24 * 60 // step_minutes)
        return (
            START_TIME
            + steps * timedelta(minutes=step_minutes)
            + self.mostly(0, [-1, 1]) * MICROSECOND
        )

    def mostly(self, default, edge_cases: list):
        return default if self.random() < 0.8 else self.choice(edge_cases)

    def redelivered(self, rows: list[dict]) -> list[dict]:
        """Append duplicates of a sample of rows, plus hundreds of duplicates of the first row."""
        return rows + self.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 3)


def write_edge_case_dataset(data_dir: Path, seed: int = 0) -> None:
    rng = _RandomDataGenerator(seed)
    lines = _generate_purchase_lines(rng)
    tables = {
        "shop_events": rng.redelivered(_generate_events(rng)),
        "shoppers": _generate_shoppers(rng),
        "shopper_changes": rng.redelivered(_generate_changes(rng)),
        "products": _generate_products(rng),
        "price_history": _generate_prices(rng),
        "purchases": _generate_purchases(rng, lines),
        "purchase_lines": rng.redelivered(lines),
        "payment_feed": _generate_payments(rng),
        "tracking_feed": rng.redelivered(_generate_messages(rng)),
        "categories": _generate_categories(rng),
        "promotions": _generate_promotions(rng),
        **_generate_tpch_tables(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_table(data_dir, name, rows, files=3)


def _generate_events(rng: _RandomDataGenerator) -> list[dict]:
    max_delay = timedelta(hours=2)
    delays = [
        max_delay,
        max_delay,
        max_delay + MICROSECOND,
        -MICROSECOND,
        timedelta(days=2),
    ]
    invalid_timestamps = [None, datetime(1969, 12, 31), datetime(2031, 1, 1)]
    rows = []
    for event_id in range(-10, 2500):
        event_ts = rng.mostly(
            rng.moment(3), [START_TIME + timedelta(hours=26, minutes=30)]
        )
        shopper_id = rng.key(150)
        base_device_id = (
            rng.randint(0, 300) if shopper_id is None else shopper_id + shopper_id // 40
        )
        event_type = rng.choice(["view", "cart", "cart", "click", "purchase", "error"])
        rows.append(
            {
                "event_id": event_id,
                "received_ts": event_ts
                + rng.mostly(max_delay * rng.randrange(4) / 4, delays),
                "event_ts": rng.choices([event_ts, *invalid_timestamps], [30, 1, 1, 1])[
                    0
                ],
                "shopper_id": shopper_id,
                "device_id": rng.mostly(
                    base_device_id + rng.randrange(2), [None, base_device_id]
                ),
                "event_type": rng.mostly(event_type, [None, "CART", "view ", ""]),
                "product_id": rng.mostly(None, [rng.key(80)]),
                "amount_cents": rng.mostly(rng.randint(-500, 2000), [None]),
                "latency_ms": rng.mostly(rng.randrange(300) / 4, EDGE_CASE_NUMBERS),
                "url": rng.choice(_URLS),
                "props": rng.choice(_JSON_PROPS),
            }
        )
    rows[0] |= {
        "shopper_id": 1,
        "device_id": 1,
        "event_type": "cart",
        "event_ts": START_TIME,
    }
    rows[0] |= {"received_ts": START_TIME}
    rows[1] |= {"shopper_id": 9999, "device_id": None}
    return rows


def _generate_parent_id(
    rng: _RandomDataGenerator, node_id: int, chain: int
) -> int | None:
    """Return a parent id. Nodes form a long chain, a 5-cycle, a self-loop, then random edges."""
    if node_id < chain:
        return node_id - 1
    if node_id < chain + 5:
        return chain + (node_id + 1) % 5
    return node_id if node_id == chain + 5 else rng.key(node_id)


def _generate_account_fields(rng: _RandomDataGenerator) -> dict:
    return {
        "email": rng.choice(_EMAILS),
        "country": rng.mostly("NA", ["na", None]),
        "segment": rng.mostly(None, ["plus", ""]),
    }


def _generate_shoppers(rng: _RandomDataGenerator) -> list[dict]:
    return [
        {
            "shopper_id": shopper_id,
            "full_name": rng.choice(_NAMES),
            "signup_ts": rng.mostly(rng.moment(20), [None]),
            "referred_by": _generate_parent_id(rng, shopper_id, chain=70),
            **_generate_account_fields(rng),
        }
        for shopper_id in range(140)
    ]


def _generate_changes(rng: _RandomDataGenerator) -> list[dict]:
    return [
        {
            "change_id": i * 7,
            "shopper_id": rng.key(150) or 0,
            "change_type": rng.choice(
                ["insert", "update", "update", "delete", "UPDATE"]
            ),
            "changed_ts": rng.moment(2, 120),
            **_generate_account_fields(rng),
        }
        for i in range(-20, 500)
    ]


def _generate_products(rng: _RandomDataGenerator) -> list[dict]:
    return [
        {
            "product_id": product_id,
            "title": rng.choice(_NAMES),
            "brand": rng.choice(["Acme", "ACME", None]),
            "category_id": rng.key(50),
            "barcode": rng.choice(_BARCODES),
            "tags": rng.mostly(
                rng.choices(["a", "A", "", None], k=rng.randrange(7)), [None]
            ),
        }
        for product_id in range(75)
    ]


def _generate_prices(rng: _RandomDataGenerator) -> list[dict]:
    return [
        {
            "price_id": price_id,
            "product_id": rng.key(80) or 0,
            "valid_from": rng.moment(30, 720),
            "price_cents": rng.mostly(rng.randrange(900), [None]),
        }
        for price_id in range(400)
    ]


def _generate_purchase_lines(rng: _RandomDataGenerator) -> list[dict]:
    return [
        {
            "purchase_id": purchase_id,
            "line_no": line_no + 1,
            "product_id": rng.key(80),
            "quantity": rng.mostly(rng.randint(1, 4), [None, 0, -1, 1, 1, 1]),
            "unit_cents": rng.mostly(rng.randrange(900), [None, 0, -5, 100, 100, 100]),
        }
        for purchase_id in range(1, 620)
        for line_no in range(600 if purchase_id == 1 else rng.randrange(5))
    ]


def _generate_purchases(rng: _RandomDataGenerator, lines: list[dict]) -> list[dict]:
    postcodes = [
        "01234",
        "12345\n",
        " 12345",
        "１2345",
        "999999999",
        "1234567890",
        "-1",
        "",
        None,
    ]
    edge_case_totals = [None, 0, -150, -49, 150, 1000, 1999, 2000, 20000, 50000]
    rows = []
    for purchase_id in range(600):
        placed_ts = rng.moment(30, 720) + rng.mostly(0, [150]) * timedelta(minutes=1)
        delivery_duration = (
            rng.randint(-2, 9) * timedelta(hours=12)
            + rng.mostly(0, [-1, 1]) * MICROSECOND
        )
        purchase_lines = (line for line in lines if line["purchase_id"] == purchase_id)
        total = sum(
            (line["quantity"] or 0) * (line["unit_cents"] or 0)
            for line in purchase_lines
        )
        address = {
            "country": rng.choice(["US", "DE", " de ", "\tß", " ", "", None]),
            "postcode": rng.choice(["12345", rng.choice(postcodes)]),
        }
        rows.append(
            {
                "purchase_id": purchase_id,
                "order_ref": f"R{purchase_id}",
                "shopper_id": rng.key(150),
                "placed_ts": placed_ts,
                "channel": rng.choice(["web", "web", "app", "Web", None]),
                "status": rng.mostly(
                    "delivered", ["cancelled", "CANCELLED", "placed", None]
                ),
                "total_cents": rng.mostly(total, edge_case_totals),
                "weight_kg": rng.mostly(rng.randrange(45) / 4, EDGE_CASE_NUMBERS),
                "distance_km": rng.mostly(rng.uniform(1, 900), EDGE_CASE_NUMBERS),
                "ship_to": rng.mostly(address, [None]),
                "gift_note": rng.choice(EDGE_CASE_TEXTS),
                "delivered_ts": rng.mostly(placed_ts + delivery_duration, [None]),
                "returned": rng.choice([True, False, None]),
            }
        )
    for i, row in enumerate(rows[:30]):
        row |= {"channel": "collinear", "weight_kg": i / 10, "distance_km": 7 + i * 0.3}
    for row in rows[30:60]:
        row |= {"channel": "constant", "weight_kg": 0.1}
    rows[60] |= {"channel": "single", "weight_kg": 1.0, "total_cents": 5}
    return rows


def _generate_payments(rng: _RandomDataGenerator) -> list[dict]:
    memos = [
        '"a, ""b"""',
        '""',
        '""""',
        '"two\r\nlines"',
        " x ",
        '"' + 'long, ""' * 3000 + '"',
    ]
    malformed_memos = [
        '"open',
        'in"side',
        '"closed"early',
        "a,b",
        "bare\nbreak",
        "end\r",
        ' "a"',
    ]
    header = "payment_ref,order_ref,paid_at,amount,method,memo"
    rows = []
    for line_id in range(900):
        payment_ref = f"P{rng.key(600)}"
        fields = [
            rng.mostly(payment_ref, [f'"{payment_ref}"', f" {payment_ref}", "", '""']),
            rng.mostly(f"R{rng.key(620)}", ['"R,1"', "r1", ""]),
            rng.mostly(_TIMESTAMP_TEMPLATES[0], _TIMESTAMP_TEMPLATES).format(
                rng.mostly(" ", [" ", " ", "T"])
            ),
            rng.mostly(rng.choice(["1.50", "10.00", "-10.00"]), _AMOUNTS),
            rng.choice(["card", ""]),
            rng.mostly(rng.choice(memos), malformed_memos),
        ]
        invalid_lines = [
            None,
            "",
            " ",
            header,
            header + ",",
            ",,,,,",
            ",".join(fields[:5]),
        ]
        line = rng.choices([",".join(fields), rng.choice(invalid_lines)], [15, 1])[0]
        rows.append(
            {"line_id": line_id, "file_name": f"{line_id // 300}.csv", "raw_line": line}
        )
    return rows


def _generate_messages(rng: _RandomDataGenerator) -> list[dict]:
    utc_offsets = [
        "Z",
        "+05:30",
        "-00:00",
        "+18:00",
        "-18:00",
        "+18:01",
        "+01:60",
        "+0100",
        "z",
        "",
    ]

    def generate_scan():
        scanned_at = rng.mostly(_TIMESTAMP_TEMPLATES[0], _TIMESTAMP_TEMPLATES).format(
            "T"
        ) + rng.choice(utc_offsets)
        scan = {
            "at": rng.mostly(scanned_at, [0, None]),
            "status": rng.mostly("held", [4, "", ["x"]]),
        }
        return rng.mostly(
            scan, [None, 3, [scan], json.dumps(scan), {}, {"AT": scanned_at}]
        )

    rows = []
    for message_id in range(400):
        scans = [generate_scan() for _ in range(rng.randrange(4))]
        message = {
            "order_ref": rng.mostly(f"R{message_id}", ["", 7, None, ["R1"]]),
            "scans": rng.mostly(scans, [None, {"at": 1}, json.dumps(scans)]),
        }
        text = json.dumps(message)
        payload = rng.mostly(
            text, [None, "", text[:-1], text + "}", f"[{text}]", f" {text}\n"]
        )
        rows.append(
            {"message_id": message_id, "received_ts": rng.moment(3), "payload": payload}
        )
    return rows


def _generate_categories(rng: _RandomDataGenerator) -> list[dict]:
    return [
        {
            "category_id": category_id,
            "parent_id": _generate_parent_id(rng, category_id, chain=20),
            "category_name": rng.choice(_NAMES),
        }
        for category_id in range(50)
    ]


def _generate_promotions(rng: _RandomDataGenerator) -> list[dict]:
    return [
        {
            "promo_id": promo_id,
            "starts_ts": rng.moment(30, 720),
            "ends_ts": rng.mostly(rng.moment(40, 720), [None, datetime.max]),
            "country": rng.choice(["US", "de", "", None]),
            "min_cents": rng.choice([0, 2000, None]),
            "percent_off": rng.choice([5, None]),
        }
        for promo_id in range(40)
    ]


def _generate_tpch_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    edge_case_prices = [
        *EDGE_CASE_NUMBERS,
        1.005,
        2.675,
        -0.125,
        9999999999.99,
        9999999999.995,
        1e15,
    ]
    line_items = [
        {
            "l_orderkey": rng.key(60) or 0,
            "l_quantity": rng.mostly(2.5, EDGE_CASE_NUMBERS),
            "l_extendedprice": rng.mostly(rng.randrange(10**6) / 100, edge_case_prices),
            "l_discount": rng.mostly(0.07, [*EDGE_CASE_NUMBERS, 0.015, 99.99, 99.995]),
            "l_returnflag": rng.choice(["A", "N", "R", "r", None]),
            "l_linestatus": rng.choice(["F", None]),
            "l_shipdate": rng.mostly(rng.moment(900), [None]),
        }
        for _ in range(900)
    ]
    orders = [
        {
            "o_orderkey": key,
            "o_custkey": rng.key(20),
            "o_orderdate": rng.mostly(rng.moment(900), [None]),
        }
        for key in range(60)
    ]
    elements = [*EDGE_CASE_NUMBERS, 0.1, 0.1, -2.5, 3e38]
    vectors = [
        rng.mostly(rng.choices(elements, k=rng.randrange(6)), [None])
        for _ in range(150)
    ]
    return {
        "region": [{"r_regionkey": key, "r_name": f"REGION_{key}"} for key in range(3)],
        "nation": [{"n_nationkey": key, "n_regionkey": key % 4} for key in range(8)],
        "customer": [{"c_custkey": key, "c_nationkey": key % 9} for key in range(20)],
        "orders": orders,
        "lineitem": line_items + line_items[:50],
        "embeddings": [
            {"vec_id": key, "embedding": vector} for key, vector in enumerate(vectors)
        ],
    }
