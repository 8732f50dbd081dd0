"""Small synthetic tables that cover edge cases.

The data includes nulls in every nullable column, orphaned foreign keys, duplicate rows and key skew (one card has a
third of the sales). Timestamps fall exactly on, and one microsecond either side of, the boundaries the jobs use.
The malformed strings are intentional.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support.tables import at

HOUSE_CARD_ID = 1

NAMES = [
    "Alpha",
    "alpha",
    "Alpha ",
    "0",
    "",
    "NULL",
    None,
    '东馆, "East"',
    "back\\slash\\",
    "two\r\nlines\n",
    "\t🙂",
]

SIGNUP_TEXTS = [
    *(
        "2016-2-13",
        " 2016/02/29 9:5:7 ",
        "2015.12-01T23:59:59",
        "20160213",
        "20151018000000",
        "0001-01-01 00:00:00",
    ),
    *(
        "2015-02-29",
        "2016-02-13 24:00:00",
        "2016-02-13 10:00:60",
        "0000-01-01",
        "2016-02-13\n",
        "２016-02-13",
    ),
    *(
        "2016-02-13  10:00:00",
        "2016-02-13 10:00",
        "201602131",
        "1582-10-10",
        "\t2016-02-13",
        "junk",
        "",
        None,
    ),
]

MALFORMED_LINES = [
    None,
    "",
    "sales_id,shop_id,member_id,transaction_datetime,invoice_original_amount,sales_settlement_amount",
    "1;2;3;2016-03-05 09:07:00;1;1",
    "1,2,3,2016-03-05 09:07:00,1,1,",
    ",2,3,2016-03-05 09:07:00,1,1",
    "1,2,-3,bad,bad,bad",
    "1234567890123456789,2,3,2016-03-05 09:07:00,1,1",
    "１,2,3,2016-03-05 09:07:00,1,1",
    "1,2,3,2016-3-05 09:07:00,1,1",
    "1,2,3,2015-02-29 09:07:00,1,1",
    "1,2,3,2016-03-05 24:00:00,1,1",
    "1,2,3,2016-03-05 09:07:60,1,1",
    "1,2,3,0000-03-05 09:07:00,1,1",
    "1,2,3,2016-03-05 09:07:00,,1",
    "1,2,3,2016-03-05 09:07:00,1.,1",
    "1,2,3,2016-03-05 09:07:00,1,1.00001",
    "1,2,3,2016-03-05 09:07:00,1e3,1",
    "1,2,3,2016-03-05 09:07:00,1,1\n",
    "1,2,\t,2016-03-05 09:07:00,1,1",
]

_DAYS = [
    *(
        "2014-12-30",
        "2015-01-03",
        "2015-02-01",
        "2015-02-14",
        "2015-10-18",
        "2015-10-19",
        "2015-10-26",
        "2015-12-01",
    ),
    *(
        "2015-12-07",
        "2015-12-12",
        "2016-01-01",
        "2016-01-02",
        "2016-01-09",
        "2016-01-16",
        "2016-01-30",
        "2016-02-06",
    ),
    *(
        "2016-02-06",
        "2016-02-09",
        "2016-02-09",
        "2016-02-13",
        "2016-02-20",
        "2016-02-29",
        "2016-03-05",
    ),
]
_MINUTES = [0, 0, 0, -5, 5, 10, 20, -60, 60, 120, 240, 355, 365, 600, 1440]
_AMOUNTS = [
    *map(
        Decimal,
        ("10", "10", "10", "100", "0.0001", "12.3456", "98765.4321", "0", "-10"),
    ),
    None,
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    pick = rng.choice
    shop_ids = [-1, 2, 3, 4, 5, 6, 7, 9, 10, 11, 49, 144, 161, 2**40]

    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.05 else value

    def add_jitter(timestamp: datetime) -> datetime:
        return timestamp + timedelta(
            minutes=pick(_MINUTES), microseconds=pick([0, 0, 0, 0, 1, -1])
        )

    def random_timestamp() -> datetime:
        return add_jitter(at(pick(_DAYS)))

    def random_member_id() -> int:
        return HOUSE_CARD_ID if rng.random() < 1 / 3 else rng.randrange(-2, 45)

    def random_status() -> int | None:
        return pick([0, 0, 0, 0, 1, -1, None])

    def random_source() -> str | None:
        return pick(["08", "08", "03", "09", "02", "07", "8", "08 ", "０８", "", None])

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 8) + [rows[0]] * 20
        rng.shuffle(rows)
        return rows

    sales = [
        (
            0,
            7,
            HOUSE_CARD_ID,
            at("2016-02-09 12:00:00"),
            Decimal(10),
            Decimal(0),
            None,
            'busy, "copied"\nrow',
        )
    ]
    for sales_id in rng.sample(range(-70_000, 200_000), 900):
        sold_at, shop_id = random_timestamp(), maybe_null(
            pick([*shop_ids, 7, 7, 7, 7, 144, 144, 999])
        )
        posted_at = maybe_null(sold_at + timedelta(days=pick([0, 0, 0, -1, 7, 40])))
        sale = (
            sales_id,
            shop_id,
            maybe_null(random_member_id()),
            maybe_null(sold_at),
            pick(_AMOUNTS),
            pick(_AMOUNTS),
        )
        sales.append((*sale, posted_at, pick(NAMES)))

    # A burst of same-amount receipts spanning midnight, with the last exactly one hour after the first.
    for i, minutes in enumerate([-30, -20, -5, -5, 0, 10, 30]):
        sold_at = at("2016-02-03") + timedelta(minutes=minutes)
        sales.append(
            (
                300_000 - i,
                7,
                HOUSE_CARD_ID,
                sold_at,
                Decimal(100),
                Decimal(100),
                sold_at,
                None,
            )
        )

    def random_sale_ref() -> tuple:
        sales_id, _, member_id, sold_at, *_ = pick([pick(sales)] * 9 + [sales[0]])
        return (
            maybe_null(pick([sales_id] * 9 + [10**9])),
            pick([member_id] * 19 + [random_member_id()]),
            maybe_null(add_jitter(sold_at or random_timestamp())),
        )

    point_issues = [
        (sales_id, member_id, pick([0, 1, 25, -5, None]), issued_at)
        for sales_id, member_id, issued_at in (random_sale_ref() for _ in range(600))
    ]
    coupons = [
        (
            coupon_id,
            member_id,
            pick([0, 20, None]),
            maybe_null(random_timestamp()),
            sales_id,
            redeemed_at,
        )
        for coupon_id, (sales_id, member_id, redeemed_at) in enumerate(
            random_sale_ref() for _ in range(300)
        )
    ]
    changes = [
        (
            change_id,
            random_member_id(),
            pick("IUUUDd"),
            random_source(),
            random_status(),
            pick(SIGNUP_TEXTS),
            random_timestamp(),
        )
        for change_id in rng.sample(range(1000), 120)
    ]
    amended_ids = [sales_id for sales_id, *_ in sales[:30] if sales_id >= 0]
    lines = [
        f" {pick([pick(amended_ids), 10**6 + rng.randrange(20)])} ,007,{pick(['', ' ', 3])},"
        f"{random_timestamp():%F %T},{pick(['1', '-0.5', '99999999999999.9999'])},{pick(['', '2.25 '])}"
        for _ in range(90)
    ]
    return {
        "members": [
            (
                n,
                random_source(),
                0 if n == HOUSE_CARD_ID else random_status(),
                maybe_null(random_timestamp()),
            )
            for n in range(-1, 40)
        ],
        "shop_sales": add_duplicates(sales),
        "point_issues": add_duplicates(point_issues),
        "coupons": coupons,
        "member_changes": add_duplicates(changes),
        "till_lines": [
            (n, add_jitter(at("2016-04-01")), line)
            for n, line in enumerate(lines + MALFORMED_LINES)
        ],
        "shops": [
            (
                (shop_id, maybe_null(f"00{shop_id}"), name, 1, 1)
                if shop_id in (7, 144)
                else (
                    shop_id,
                    maybe_null(f"00{shop_id}"),
                    name,
                    maybe_null(pick([1, 2, 3, 4, 5, 6, 7, 77])),
                    maybe_null(pick([1, 2, 3, 3, 88])),
                )
            )
            for shop_id, name in zip([*shop_ids, *range(20, 39)], NAMES * 3)
        ],
        "malls": [
            *(
                (1, "Alpha", 1),
                (2, "Alpha", 1),
                (3, None, 1),
                (4, "0", 1),
                (5, "alpha ", 1),
            ),
            *((6, "Web", 0), (7, "", None), (8, "Unused", 1)),
        ],
        "shop_categories": [(1, "Food"), (2, None), (3, "Food"), (4, "Unused")],
        "contracts": [
            (n, pick([0, 1, 2, 3, 4, 9, None]), pick([0, 0, 0, 0, 1, None]))
            for n in range(40)
        ],
        "contract_shops": add_duplicates(
            [
                (
                    maybe_null(rng.randrange(42)),
                    maybe_null(pick([*shop_ids, *range(20, 39), 7, 144, 999])),
                )
                for _ in range(70)
            ]
        ),
    }
