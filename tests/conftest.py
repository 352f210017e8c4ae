import os
import sys
import tempfile
import time
from decimal import Decimal
from pathlib import Path

import pytest

os.environ["TZ"] = "UTC"
time.tzset()
sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

TABLES = ["current_weather", "forecast_comparison", "weather_messages", "api_responses",
          "geocode_responses", "city_lists"]


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return f"{root.rstrip('/')}/{scale}"


@pytest.fixture(scope="session")
def spark():
    from cirrus.session import build_session

    scratch = tempfile.mkdtemp(prefix="cirrus-test-")
    session = build_session("local[4]", "cirrus-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


def _norm(v):
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and v != v:
        return None
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is None else "", x if x is not None else 0)
                 for x in row)


def assert_same_rows(spark_rows, duck_rows, columns, rel=1e-9, abs_tol=1e-9):
    """Compare two result multisets, numbers with a tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(columns, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, (c, ra, rb)
                if x is not None:
                    assert abs(float(x) - float(y)) <= max(abs_tol, rel * abs(float(y))), (c, ra, rb)
            else:
                assert x == y, (c, ra, rb)
