"""A small hand-built shop with known answers, in the raw export formats.

Every row is made up for the tests.  Orders run up to 2017-01-20 12:00:00
(the run instant); item 9 is sold but missing from the catalogue, SKU 777 is
unknown, and 'tea cup' is the name of two items of different tenants.
"""

from __future__ import annotations

import datetime as dt

AS_OF = dt.datetime(2017, 1, 20, 12, 0, 0)
RUN_DATE = dt.date(2017, 1, 20)
SEP = "\u0001"

ITEMS = [  # item_id, tenant_id, item_name, short_name
    (1, 10, "green tea", "tea"),
    (2, 10, "tea cup", "cup"),
    (3, 10, "", "kettle"),
    (4, 20, "pen and ink!", "pen"),
    (5, 20, "tea cup", "cup"),
    (6, 20, "", ""),
]
LEXICON = [("and", 1, "c"), ("和", 1, "c"), ("绿茶", 1, "n"), ("陶瓷", 1, "n"), ("茶", 1, "n"),
           ("茶杯", 1, "n")]
SKUS = [(101, 10, 1), (102, 10, 1), (103, 10, 2), (104, 10, 3), (201, 20, 4), (202, 20, 5),
        (299, 10, 9)]
ORDERS = [  # order_id, created_at, tenant, lines (sku or None, listed name)
    (1, "2017-01-19 10:00:00", 10, [(101, ""), (102, ""), (103, ""), (104, "")]),
    (2, "2017-01-18 09:00:00", 10, [(101, ""), (None, "tea cup")]),
    (3, "2017-01-15 08:00:00", 20, [(201, ""), (202, ""), (777, "green tea")]),
    (4, "2017-01-13 00:00:00", 10, [(101, ""), (103, "")]),
    (5, "2017-01-01 12:00:00", 10, [(101, ""), (299, ""), (None, "no such")]),
    (6, "2016-11-01 12:00:00", 10, [(102, ""), (104, ""), (299, "")]),
    (7, "2016-07-14 00:00:00", 10, [(101, "")]),
    (8, "2016-07-20 12:00:00", 20, [(201, "")]),
    (99, "2017-01-19 10:00:00", 10, [(101, "")]),
]
NO_HEADER = {99}


def raw_tables(spark, env: str = "v1") -> dict:
    """The shop as the four raw exports plus the lexicon."""
    schema = "env string, cdate date, line string"
    headers = [(env, RUN_DATE, f"{o}{SEP}{t}.0") for o, t, _, _ in ORDERS if o not in NO_HEADER]
    lines = []
    for o, t, tenant, ls in ORDERS:
        for sku, name in ls:
            sku_text = "null" if sku is None else str(sku)
            lines.append((env, RUN_DATE, SEP.join([f"{t}.0", str(tenant), str(o), sku_text, name])))
    skus = [(env, RUN_DATE, SEP.join([str(s), "_", "_", "_", str(t), str(i)])) for s, t, i in SKUS]
    items = [(env, RUN_DATE, SEP.join([str(i), "_", "_", "_", str(t), "_", n, s]))
             for i, t, n, s in ITEMS]
    return {
        "header_lines": spark.createDataFrame(headers, schema),
        "detail_lines": spark.createDataFrame(lines, schema),
        "sku_lines": spark.createDataFrame(skus, schema),
        "item_lines": spark.createDataFrame(items, schema),
        "lexicon": spark.createDataFrame(LEXICON, "word string, freq bigint, pos string"),
    }


def write_tables(spark, folder: str, env: str = "v1") -> str:
    for name, df in raw_tables(spark, env).items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
