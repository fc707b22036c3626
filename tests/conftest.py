"""Shared test fixtures. TEST_DATA_DIR points to the directory with sf0.001, sf0.01 and sf0.1."""

import os
import uuid
from pathlib import Path

import pytest

from leadloom.operators.skew import ROWS_PER_TASK_SETTING
from leadloom.session import build_session
from leadloom.sources.locations import DatabaseTable
from leadloom.sources.tables import Sources
from tests.odd_tables import generate_edge_case_tables
from tests.support import session_settings, write_tables

# The tests run thousands of tiny plans, for which the optimising JIT compiler only adds overhead.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "leadloom-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"{FAST_JIT_OPTIONS} -Dderby.system.home={tmp_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to expose time zone dependencies.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture
def odd(spark, odd_folder) -> Sources:
    return Sources(spark, str(odd_folder))


@pytest.fixture
def stored():
    """Return a function that writes a DataFrame to a new table in the test's in-memory database."""
    options = {"url": f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"}

    def create_table(df, id_column, slices=4, as_varchar=True) -> DatabaseTable:
        df, dbtable = df.toDF(*map(str.upper, df.columns)), f"T{uuid.uuid4().hex}"
        string_cols = [column for column, dtype in df.dtypes if dtype == "string"]
        df.write.save(format="jdbc", dbtable=dbtable, **options)
        if as_varchar and string_cols:
            # Spark stores text as CLOB, which Derby cannot compare.
            exprs = [
                f"CAST({c} AS VARCHAR(500)) AS {c}" if c in string_cols else c
                for c in df.columns
            ]
            dbtable = f"(SELECT {', '.join(exprs)} FROM {dbtable}) typed"
        return DatabaseTable(options, dbtable, id_column, slices)

    return create_table


@pytest.fixture
def tiny_tasks(spark):
    """Lower the rows-per-task threshold so that small inputs trigger skew handling."""
    with session_settings(spark, {ROWS_PER_TASK_SETTING: "4"}):
        yield
