"""Helpers that compare a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["header_lines", "detail_lines", "sku_lines", "item_lines", "lexicon", "served_groups",
          "served_rules", "slot_pointer"]


def _norm(v, digits: int | None = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v if digits is None else round(v, digits)
    if isinstance(v, Decimal):
        return round(float(v), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df, columns=None, digits: int | None = 9) -> Counter:
    cols = columns or df.columns
    return Counter(tuple(_norm(r[c], digits) for c in cols) for r in df.select(*cols).collect())


def duck_rows(sql: str, tables_root: str, columns=None, digits: int | None = 9) -> Counter:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_root}/{t}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    idx = [names.index(c) for c in (columns or names)]
    return Counter(tuple(_norm(r[i], digits) for i in idx) for r in rows)


def diff(left: Counter, right: Counter, show: int = 5) -> str:
    only_l = left - right
    only_r = right - left
    if not only_l and not only_r:
        return ""
    return (f"{sum(only_l.values())} rows only in Spark, e.g. {list(only_l)[:show]}\n"
            f"{sum(only_r.values())} rows only in reference, e.g. {list(only_r)[:show]}")
