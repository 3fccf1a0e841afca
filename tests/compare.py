"""Row-set comparison of a Spark DataFrame with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd

_EPOCH = dt.datetime(1970, 1, 1)


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(data: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data, "*.parquet")):
        name = os.path.basename(path)[:-8]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _value(x):
    """One cell as a plain, comparable Python value."""
    if x is None or x is pd.NaT or x is pd.NA:
        return None
    if isinstance(x, float) or isinstance(x, np.floating):
        return None if math.isnan(x) else round(float(x), 9)
    if isinstance(x, np.integer):
        return int(x)
    if isinstance(x, pd.Timestamp):
        if x.tzinfo is not None:
            x = x.tz_convert("UTC").tz_localize(None)
        return ("ts", int(x.value // 1000))
    if isinstance(x, dt.datetime):
        if x.tzinfo is not None:
            x = x.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", (x - _EPOCH) // dt.timedelta(microseconds=1))
    if isinstance(x, dt.date):
        return ("ts", (dt.datetime(x.year, x.month, x.day) - _EPOCH) // dt.timedelta(microseconds=1))
    if isinstance(x, np.datetime64):
        return _value(pd.Timestamp(x))
    if isinstance(x, (bytearray, memoryview)):
        return bytes(x)
    return x


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    cols = [pdf[c].astype(object).tolist() for c in pdf.columns]
    rows = [tuple(_value(v) for v in r) for r in zip(*cols)]
    return sorted(rows, key=lambda r: tuple((x is None, repr(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    pdf = df.toPandas()
    return list(pdf.columns), rows_of(pdf)


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    pdf = con.execute(sql).df()
    return list(pdf.columns), rows_of(pdf)


def assert_same(df, con, sql: str) -> None:
    cols_s, rs = spark_rows(df)
    cols_d, rd = sql_rows(con, sql)
    assert cols_s == cols_d, (cols_s, cols_d)
    if rs != rd:
        ss, sd = set(rs), set(rd)
        only_s = [r for r in rs if r not in sd][:5]
        only_d = [r for r in rd if r not in ss][:5]
        raise AssertionError(f"{len(rs)} spark rows vs {len(rd)} sql rows; "
                             f"only spark: {only_s}; only sql: {only_d}")
