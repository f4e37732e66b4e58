"""Compare a Spark result with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v + 0.0, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(x) if not isinstance(x, (int, float, str)) else x) for x in row)


def normalised(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def compare(spark_df, tables_dir: str, sql: str, digits: int = 6) -> tuple[bool, str]:
    """``(equal, message)``: same columns and the same multiset of rows."""
    cols, rows = duckdb_rows(tables_dir, sql)
    if [c.lower() for c in spark_df.columns] != [c.lower() for c in cols]:
        return False, f"columns differ: {spark_df.columns} vs {cols}"
    got = normalised([tuple(r) for r in spark_df.collect()], digits)
    want = normalised(rows, digits)
    if got == want:
        return True, f"{len(got)} rows equal"
    gs, ws = set(got), set(want)
    return False, (f"{len(got)} vs {len(want)} rows; only in Spark: {sorted(gs - ws, key=str)[:3]}; "
                   f"only in SQL: {sorted(ws - gs, key=str)[:3]}")
