"""A small hand-made customer base and purchase log exercising edge cases.

Thresholds of every rule, ties, NULLs, a non-buyer and an unknown customer id.
All names and values are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from clvforge.sources import schemas

D = dt.date.fromisoformat
T0 = dt.datetime(2025, 1, 1)

CUSTOMERS = [
    (1, "Customer 1", "DIRECT", "CA", D("2024-01-15")),
    (2, "Customer 2", "DIRECT", "NY", D("2024-02-29")),
    (3, "Customer 3", "EMAIL", "CA", D("2024-03-01")),
    (4, "Customer 4", "EMAIL", "TX", D("2023-08-01")),
    (5, "Customer 5", "SOCIAL", "TX", D("2023-08-26")),
    (6, "Customer 6", "SOCIAL", None, D("2022-12-01")),
    (7, "Customer 7", None, "NY", D("2021-01-01")),
    (8, "Customer 8", "DIRECT", "CA", D("2024-06-01")),
    (9, "Customer 9", "EMAIL", "NY", D("2024-12-01")),
]

TX = [
    (1, 1, "2024-05-03", "500.00", "ELECTRONICS"),
    (2, 1, "2024-05-03", "400.00", "HOME"),
    (3, 1, "2024-06-02", "600.00", "ELECTRONICS"),
    (4, 1, "2024-07-03", "300.00", "BOOKS"),
    (5, 1, "2024-10-01", "700.00", "ELECTRONICS"),
    (6, 1, "2024-12-31", "500.00", "HOME"),
    (7, 2, "2024-03-31", "1.00", "BOOKS"),
    (8, 2, "2024-04-29", "1.01", "BOOKS"),
    (9, 3, "2024-03-29", "100.00", "HOME"),
    (10, 3, "2024-04-28", "200.00", "HOME"),
    (11, 4, "2023-08-26", "50.00", "BOOKS"),
    (12, 4, "2023-08-27", "50.00", "BOOKS"),
    (13, 5, "2023-08-26", "900.00", "ELECTRONICS"),
    (14, 6, "2022-12-24", "450.00", "ELECTRONICS"),
    (15, 6, "2022-12-24", "450.00", "HOME"),
    (16, 7, "2021-12-23", "300.00", "ELECTRONICS"),
    (17, 7, "2022-04-06", "300.00", "ELECTRONICS"),
    (18, 7, "2022-07-15", "300.00", "HOME"),
    (19, 7, "2022-12-23", "300.00", "BOOKS"),
    (20, 9, "2024-12-21", None, "BOOKS"),
    (21, 99, "2024-09-22", "40.00", None),
]

AS_OF = D("2024-12-31")


def customers_df(spark):
    rows = [(*r, T0) for r in CUSTOMERS]
    return spark.createDataFrame(rows, schemas.CUSTOMERS)


def tx_df(spark):
    rows = [
        (tid, cid, D(d), Decimal(a) if a is not None else None, cat, T0) for tid, cid, d, a, cat in TX
    ]
    return spark.createDataFrame(rows, schemas.TRANSACTIONS)
