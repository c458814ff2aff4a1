"""Shared fixtures: a local Spark session and the folder of test tables.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd``.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["records", "patients", "practice_details", "practice_list_sizes", "codeset_files", "extract_files"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("cohortscan-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="cohortscan-tests-")
        session.sparkContext.setCheckpointDir(folder)
        session.sparkContext._conf.set("spark.checkpoint.dir", folder)
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per input table of ``folder``."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def as_rows(rows) -> list[tuple]:
    """Rows as tuples with floats rounded, so multisets compare across engines."""
    out = []
    for r in rows:
        vals = []
        for v in tuple(r):
            if isinstance(v, float):
                v = round(v, 9)
            elif isinstance(v, list):
                v = tuple(v)
            vals.append(v)
        out.append(tuple(vals))
    return out


def same_multiset(a, b) -> bool:
    return sorted(map(repr, as_rows(a))) == sorted(map(repr, as_rows(b)))
