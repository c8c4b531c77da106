import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from bankspark import build_session
from bankspark.operators.ordered import BLOCK_ROWS_SETTING
from bankspark.session import session_settings
from tests.support import get_scanned_files, write_extracts
from tests.unruly_bank import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone with daylight saving time to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def background(spark):
    pool = ThreadPoolExecutor(4)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def in_parallel(request, background):
    """Run a function concurrently for all of a test's parametrized cases, and return this case's result.

    On tables this small, running one job at a time would leave most cores idle.
    """
    pool, futures = background

    def get_result(func):
        if request.node not in futures:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            futures.update(
                {case: pool.submit(func, **case.callspec.params) for case in cases}
            )
        return futures[request.node].result()

    return get_result


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def unruly(tmp_path_factory) -> str:
    return write_extracts(
        tmp_path_factory.mktemp("unruly"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def extracts(tmp_path):
    """Return a function that writes rows to an extracts directory. Omitted tables are empty."""
    return lambda **tables: write_extracts(tmp_path / "extracts", **tables)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def files_scanned(spark, monkeypatch) -> list[str]:
    """Record the files scanned in the query plans of subsequent actions, with one entry per scan."""
    scanned_files = []
    dataframe_cls = type(spark.range(0))

    def patch_action(cls: type, action: str) -> None:
        original_method = getattr(cls, action)

        def record_scans(self, *args, **kwargs):
            scanned_files.extend(
                get_scanned_files(self._df if cls is DataFrameWriter else self)
            )
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, action, record_scans)

    for action in ("collect", "isEmpty"):
        patch_action(dataframe_cls, action)
    for action in ("parquet", "insertInto"):
        patch_action(DataFrameWriter, action)
    return scanned_files


@pytest.fixture
def tiny_blocks(spark):
    """Lower the block size so that groups of a few dozen rows exceed the single-task limit."""
    with session_settings(spark, {BLOCK_ROWS_SETTING: "12"}):
        yield
