"""Returned units go back to the latest sale that still has units."""

import datetime as dt

from tillroll.operators import returns

LINE = "InvoiceNo string, StockCode string, Quantity long, InvoiceDate timestamp_ntz, CustomerID long"


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, n)


def test_latest_sale_first(spark):
    rows = [
        ("c0", "mug", -1, day(1), 1),  # nothing sold yet
        ("s1", "mug", 5, day(2), 1),
        ("s2", "mug", 1, day(3), 1),
        ("s2", "mug", 1, day(3), 1),
        ("c3", "mug", -3, day(4), 1),
        (None, "mug", 1, day(5), 1),
        ("c4", "mug", -9, day(5), 1),  # at one instant the sale comes first
        ("s5", "mug", 4, day(6), 1),
        ("c5", "Mug", -1, day(7), 1),
        ("c5", "mug", -1, day(7), 2),
        ("c6", None, -1, day(7), 1),
        ("c7", "mug", -1, None, 1),
    ]
    found = returns.return_matching(spark.createDataFrame(rows, LINE).repartition(3)).collect()
    assert sorted((tuple(r) for r in found), key=str) == sorted(
        [
            (1, "mug", "c0", day(1), None, None, 1),
            (1, "mug", "c3", day(4), "s2", day(3), 2),
            (1, "mug", "c3", day(4), "s1", day(2), 1),
            (1, "mug", "c4", day(5), None, day(5), 1),
            (1, "mug", "c4", day(5), "s1", day(2), 4),
            (1, "mug", "c4", day(5), None, None, 4),
            (1, "Mug", "c5", day(7), None, None, 1),
            (2, "mug", "c5", day(7), None, None, 1),
        ],
        key=str,
    )
    assert returns.return_matching(spark.createDataFrame([], LINE)).count() == 0
