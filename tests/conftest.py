"""Shared fixtures: one local Spark session and DuckDB views over the same Parquet tables."""

import datetime
import math
import os

import duckdb
import pandas as pd
import pytest

from cardpulse.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]

PROJECT_TABLES = ["auth_brand_a", "auth_brand_b", "campaign_members", "proposals", "customer_accounts",
                  "app_users", "delinquency_snapshots", "invoice_lines", "product_views", "cohort_returns",
                  "movie_ratings", "kpi_monthly", "pages", "documents", "site_hits", "campaign_lists",
                  "contact_optouts"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", 4, app="cardpulse-tests")
    yield s


def data_root(name: str) -> str:
    path = os.path.join(DATA_DIR, name)
    if not os.path.isdir(path):
        pytest.skip(f"test tables {name} not present")
    return path


@pytest.fixture(scope="session")
def odd_root():
    """Small tables with nulls, repeated rows and repeated keys."""
    return data_root("odd")


@pytest.fixture(scope="session")
def small_root():
    return data_root("sf0.001")


def duck_for(root: str):
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        v = datetime.datetime(v.year, v.month, v.day)
    return v


def frame_rows(pdf: pd.DataFrame, columns):
    rows = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        rows.append(tuple(_norm(v) for v in rec))
    return rows


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(v)) for v in row)


def assert_rows_equal(actual, expected, rel=1e-6, abs_tol=1e-6):
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for ra, re_ in zip(a, e):
        for va, ve in zip(ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                if va is None or ve is None:
                    assert va is None and ve is None, (ra, re_)
                else:
                    assert math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=abs_tol), (ra, re_)
            else:
                assert va == ve, (ra, re_)


def compare_with_sql(df, sql: str, root: str):
    """Run ``sql`` in DuckDB over the tables under ``root`` and compare with the Spark result."""
    con = duck_for(root)
    expected_pdf = con.execute(sql).df()
    cols = df.columns
    actual = [tuple(_norm(v) for v in r) for r in df.collect()]
    expected = frame_rows(expected_pdf, cols)
    assert_rows_equal(actual, expected)
