"""Helpers shared by the tests: DuckDB reference runs and multiset comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("ad_lines", "quote_lines", "pair_lines", "quote_resends", "trading_days")


def data_dir(sf: str) -> str:
    """Folder of the tables at scale ``sf`` (``sf0.01``, ``odd``, ...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple("<float>" if isinstance(v, float) else v for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel_tol: float = 1e-9) -> None:
    """Equal as multisets; floats equal at relative tolerance ``rel_tol``."""
    actual = [tuple(_norm(v) for v in r) for r in actual]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if Counter(actual) == Counter(expected):
        return
    groups_a: dict = {}
    groups_e: dict = {}
    for r in actual:
        groups_a.setdefault(_key(r), []).append(r)
    for r in expected:
        groups_e.setdefault(_key(r), []).append(r)
    missing = set(groups_e) ^ set(groups_a)
    assert not missing, f"rows differ, e.g. {sorted(missing, key=repr)[:5]}"
    for k, rows_e in groups_e.items():
        rows_a = sorted(groups_a[k], key=repr)
        rows_e = sorted(rows_e, key=repr)
        assert len(rows_a) == len(rows_e), f"count differs for {k}"
        for ra, re_ in zip(rows_a, rows_e):
            for va, ve in zip(ra, re_):
                if isinstance(ve, float) and isinstance(va, float):
                    assert math.isclose(va, ve, rel_tol=rel_tol, abs_tol=1e-12), (ra, re_)
                else:
                    assert va == ve, (ra, re_)
