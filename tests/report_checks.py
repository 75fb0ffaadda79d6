"""Helpers shared by the tests: data folders, DuckDB views and row comparison."""

import math
import os

import duckdb

DATA_DIR = os.environ["TEST_DATA_DIR"]


def folder(name: str) -> str:
    return os.path.join(DATA_DIR, name)


def duck(path: str):
    con = duckdb.connect()
    for table in ("ratings", "movies", "raw_lines"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{path}/{table}.parquet'")
    return con


def normalize(rows, digits: int = 6):
    import datetime as dt

    def one(v):
        if isinstance(v, float):
            return None if math.isnan(v) else round(v + 1e-12, digits)
        if isinstance(v, dt.datetime):
            aware = v if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)
            return round(aware.timestamp(), 6)
        return v

    out = [tuple(one(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(df, con, sql, digits: int = 6):
    got = normalize([tuple(r) for r in df.collect()], digits)
    want = normalize(con.execute(sql).fetchall(), digits)
    assert len(got) == len(want)
    assert got == want
