"""Shared fixtures: one local Spark session and the stored test tables."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest

from rentlens.session import build_session


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="rentlens-tests", shuffle_partitions=4,
                            conf={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="rentlens-test-ckpt-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for f in sorted(Path(base_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con.execute(sql).df()


def _cell(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else round(float(v), 9)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if v is pd.NaT:
        return None
    if isinstance(v, (pd.Timestamp, datetime)):
        return pd.Timestamp(v).isoformat(sep=" ")
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_cell(x) for x in v)
    return v


def _as_date(v):
    if v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    return pd.Timestamp(v).date().isoformat()


def rows_of(df: pd.DataFrame, columns: list[str], date_columns: frozenset = frozenset()) -> list[tuple]:
    out = [tuple(_as_date(v) if c in date_columns else _cell(v) for c, v in zip(columns, row))
           for row in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, expected: pd.DataFrame):
    got = spark_df.toPandas()
    cols = list(got.columns)
    dates = frozenset(f.name for f in spark_df.schema.fields if f.dataType.typeName() == "date")
    a, b = rows_of(got, cols, dates), rows_of(expected, cols, dates)
    if a != b:
        extra = [r for r in a if r not in b][:5]
        missing = [r for r in b if r not in a][:5]
        raise AssertionError(f"{len(a)} rows vs {len(b)} expected\nunexpected: {extra}\nmissing: {missing}")
