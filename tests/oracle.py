"""Order-insensitive comparison of a Spark result with DuckDB's answer to its SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in records)


def assert_same_rows(spark_df, duck, sql: str):
    """The Spark DataFrame and the SQL give the same multiset of rows, column by column."""
    got = rows_of(tuple(r) for r in spark_df.collect())
    res = duck.execute(sql)
    names = [d[0] for d in res.description]
    want = rows_of(res.fetchall())
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
