"""A made-up programme, small enough to work its reports out by hand. The week is [2016-02-06, 2016-02-13)."""

from __future__ import annotations


def example_tables() -> dict[str, list[tuple]]:
    return {
        "members": [
            (1, "08", 0, "2016-01-10 09:00:00"),
            (2, "08", 0, "2016-02-06 00:00:00"),  # on the inclusive start boundary
            (3, "08", 1, "2016-02-08 12:00:00"),  # frozen
            (
                4,
                "03",
                None,
                "2016-02-12 23:59:59",
            ),  # null status, treated as not frozen
            (5, "03", 0, "2016-02-13 00:00:00"),  # on the exclusive end boundary
            (6, "01", 0, "2016-02-07 10:00:00"),  # source code with no label
            (7, "09", 0, "2015-11-01 08:00:00"),  # source with only historical signups
        ],
        "malls": [
            (1, "Alpha", 1),
            (2, "Beta", 1),
            (3, "Online", 0),
            (4, "Alpha", 1),
            (5, "Gamma", 1),
        ],
        "shop_categories": [(1, "Food"), (2, None)],
        "shops": [
            (10, "S10", "Cafe", 1, 1),
            (11, "S11", "Books", 4, 2),  # two active contracts
            (12, "S12", "Web", 3, 1),  # not in a mall
            (13, "S13", "Idle", 5, 1),  # no sales
            (14, "S14", "Lapsed", 1, 1),  # no active contract
            (49, "S49", "Desk", 1, 1),  # not a shop
            (144, "S144", "Deli", 2, 1),  # covered by the standing correction
        ],
        "contracts": [
            (100, 0, 0),
            (101, 1, 0),
            (102, 2, 0),
            (103, 3, 0),
            (104, 9, 0),  # contract type with no label
            (105, 0, 1),  # inactive
            (106, 0, 0),
            (107, 4, 0),
        ],
        "contract_shops": [
            (100, 10),
            (101, 11),
            (102, 11),
            (103, 12),
            (104, 13),
            (105, 14),
            (106, 49),
            (107, 144),
        ],
        "shop_sales": [
            (1, 10, 1, "2015-11-20 10:00:00", 100, 90),
            (
                2,
                10,
                1,
                "2016-02-06 00:00:00",
                50,
                40,
            ),  # on the inclusive start boundary
            (
                3,
                10,
                2,
                "2016-02-07 10:00:00",
                30,
                None,
            ),  # null settlement amount, still counts as a transaction
            (4, 10, None, "2016-02-08 10:00:00", 20, 20),  # anonymous
            (5, 10, 3, "2016-02-09 10:00:00", 500, 500),  # frozen member
            (6, 10, 2, "2016-02-10 10:00:00", -30, -30),  # refund
            (7, 10, 2, "2016-02-13 00:00:00", 70, 70),  # on the exclusive end boundary
            (8, 11, 4, "2016-02-12 23:59:59", 60, 60),
            (9, 12, 99, "2016-02-09 10:00:00", 25, 25),  # unknown member
            (10, 14, 1, "2016-02-09 11:00:00", 10, 0),  # paid by coupon
            (11, 49, 1, "2016-02-09 12:00:00", 999, 999),
            (
                12,
                144,
                3,
                "2015-12-08 10:00:00",
                200,
                200,
            ),  # frozen member, but within the correction period
            (
                13,
                144,
                3,
                "2015-12-12 00:00:00",
                300,
                300,
            ),  # just after the correction period
            (14, 144, 7, "2016-01-15 10:00:00", 80, 80),
        ],
        "point_issues": [
            (2, 1, 4, "2016-02-06 00:05:00"),
            (2, 1, 1, "2016-02-07 00:05:00"),  # second point issue for the same sale
            (8, 4, 6, "2016-02-13 00:00:01"),  # issued after the week
            (1, 1, 9, "2016-02-08 10:00:00"),  # sale predates the week
            (3, 3, 7, "2016-02-07 10:05:00"),  # issued to a frozen member
        ],
        "coupons": [
            (1, 1, 0, "2016-02-01 09:00:00", 10, "2016-02-09 11:00:00"),
            (
                2,
                1,
                5,
                "2016-02-01 09:00:00",
                2,
                "2016-02-14 10:00:00",
            ),  # redeemed after the week
            (
                3,
                2,
                0,
                "2016-02-01 09:00:00",
                None,
                "2016-02-08 10:00:00",
            ),  # no associated sale
        ],
    }
