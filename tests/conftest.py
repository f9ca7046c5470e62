"""Shared fixtures: one local Spark session and helpers to compare results."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from sparkfold.session import build_session

TABLES = ["plays", "listeners", "listener_profiles", "tracks", "sub_facts", "offers",
          "territories", "age_segments", "superstore", "departures", "taxi_trips",
          "exports", "documents"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="sparkfold-tests-")
    session = build_session("sparkfold-tests", master="local[4]", shuffle_partitions=8,
                            extra={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="sparkfold-run-")


def duckdb_rows(sql: str, tables_folder: str) -> list[tuple]:
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if hasattr(v, "is_nan"):  # Decimal
        return ("d", v)
    return ("v", v)


def _key(row):
    return tuple((v is None, str(type(v)) if v is not None else "", v if v is not None else 0)
                 if not isinstance(v, float) else (False, "float", round(v, 6)) for v in row)


def rows_equal(a: list[tuple], b: list[tuple], ordered: bool = False, rel: float = 1e-9) -> bool:
    if len(a) != len(b):
        return False
    if not ordered:
        a = sorted(a, key=_key)
        b = sorted(b, key=_key)
    for ra, rb in zip(a, b):
        if len(ra) != len(rb):
            return False
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return False
                elif not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9):
                    return False
            elif x != y:
                return False
    return True


def assert_rows_equal(actual: list[tuple], expected: list[tuple], ordered: bool = False,
                      rel: float = 1e-9) -> None:
    if not rows_equal(actual, expected, ordered, rel):
        a = sorted(actual, key=_key) if not ordered else actual
        e = sorted(expected, key=_key) if not ordered else expected
        diff = [(x, y) for x, y in zip(a, e) if not rows_equal([x], [y], True, rel)][:5]
        raise AssertionError(f"{len(actual)} rows vs {len(expected)} expected; first differences: {diff}")


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
