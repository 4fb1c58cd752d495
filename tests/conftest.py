import os
import shutil

import pytest

from starcast.operators import skew
from starcast.session import build_session
from starcast.sources.storage import clear_scratch
from tests.odd_rows import EDGE_CASE_ROWS
from tests.planted import make_synthetic_tables
from tests.support import add_rows


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    clear_scratch(session)


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Sample data directory with enough ratings to test model accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory):
    """Directory with the small sample tables plus ``EDGE_CASE_ROWS``."""
    tables_dir = tmp_path_factory.mktemp("odd")
    for table, rows in EDGE_CASE_ROWS.items():
        add_rows(tables_dir, table, rows)
        shutil.copyfile(
            f"{small_dir}/{table}.parquet",
            tables_dir / f"{table}.parquet" / "sample.parquet",
        )
    return str(tables_dir)


@pytest.fixture(scope="session")
def planted_dir(tmp_path_factory):
    """Directory with the tables from ``make_synthetic_tables`` plus ``EDGE_CASE_ROWS``."""
    tables_dir = tmp_path_factory.mktemp("planted")
    for table, rows in make_synthetic_tables().items():
        add_rows(tables_dir, table, rows)
        add_rows(tables_dir, table, EDGE_CASE_ROWS[table])
    return str(tables_dir)


@pytest.fixture(params=["planted_dir", "medium_dir"])
def data_dir(request):
    """Run a test on both the synthetic tables with edge cases and the sample data."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-input code paths by disabling auto-broadcast and lowering the hot key threshold."""
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 5)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
