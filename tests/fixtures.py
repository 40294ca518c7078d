"""Small hand-made order lines with one case per tricky rule (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from ledgerlight.sources.tables import ORDER_LINE_SCHEMA

# row_id, invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country
EDGE_ROWS = [
    (0, "1001", "A", "mug", 10, "2011-03-07 06:59:00", 10.0, 1, "United Kingdom"),
    (1, "1001", "A", "mug", 10, "2011-03-07 06:59:00", 10.0, 1, "United Kingdom"),
    (2, "1001", "POST", "postage", 1, "2011-03-07 06:59:00", 5.0, 1, "United Kingdom"),
    (3, "1002", "A", "mug", 10, "2011-03-08 06:58:00", 8.0, 1, "United Kingdom"),
    (4, "1003", "B", "lamp", 5, "2011-03-08 07:00:00", 20.0, 2, "United Kingdom"),
    (5, "C1004", "B", "lamp", -5, "2011-03-09 12:00:00", 20.0, 2, "United Kingdom"),
    (6, "1005", "E", "card", 51, "2011-03-10 11:59:00", 1.0, 3, "United Kingdom"),
    (7, "C1006", "E", "card", -1, "2011-03-11 19:59:00", 1.0, 3, "United Kingdom"),
    (8, "1007", "F", "vase", 27, "2011-03-12 20:00:00", 4.0, 4, "United Kingdom"),
    (9, "C1008", "F", "vase", -2, "2011-03-13 09:00:00", 4.0, 4, "United Kingdom"),
    (10, "C1009", "A", "mug", -1, "2011-03-14 09:00:00", 12.0, 5, "United Kingdom"),
    (11, "1010", "A", "mug", 1, "2011-03-14 10:00:00", 10.0, None, "United Kingdom"),
    (12, "1011", "A", "mug", 1, "2011-03-14 11:00:00", 10.0, 6, "France"),
    (13, "1012", "G", "gift", 1, "2011-03-14 12:00:00", 0.0, 7, "United Kingdom"),
]


def _ts(s: str) -> dt.datetime:
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


def edge_lines(spark, files=None):
    """The edge rows as order lines; ``files`` maps row ids to (file name, landing time)."""
    rows = []
    for r in EDGE_ROWS:
        name, at = ("edge.csv", _ts("2011-03-15 00:00:00"))
        if files:
            name, at = files(r[0])
        rows.append((name, at, r[0], r[1], r[2], r[3], r[4], _ts(r[5]), r[6], r[7], r[8]))
    return spark.createDataFrame(rows, ORDER_LINE_SCHEMA)
