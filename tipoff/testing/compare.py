"""Run a DuckDB query over the Parquet tables of a folder and compare its rows with
a Spark DataFrame's, as multisets, with a tolerance for floating-point values."""

from __future__ import annotations

import datetime as dt
import math
import os

TABLES = ["team_game_log", "season_catalog", "team_season_totals", "teams", "model_scores"]


def duckdb_rows(sql: str, tables: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return round(v, places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "toArray"):
        return tuple(round(float(x), places) for x in v.toArray())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return round(float(v), places)
    except ImportError:
        pass
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def diff_rows(spark_rows: list[tuple], duck_rows: list[tuple], places: int = 6) -> list[str]:
    """Differences between two row multisets after rounding floats to ``places``."""
    a = sorted((tuple(_norm(v, places) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v, places) for v in r) for r in duck_rows), key=_key)
    out = []
    if len(a) != len(b):
        out.append(f"row count {len(a)} != {len(b)}")
    for x, y in zip(a, b):
        if x != y:
            close = len(x) == len(y) and all(
                (p == q) or (isinstance(p, float) and isinstance(q, float) and abs(p - q) <= 10 ** -places * max(1, abs(q)))
                for p, q in zip(x, y))
            if not close:
                out.append(f"spark {x}\nduck  {y}")
        if len(out) > 5:
            break
    return out
