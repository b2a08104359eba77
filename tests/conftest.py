import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stargauge.session import build_session
from stargauge.sources.storage import list_paths, new_work_folder
from stargauge.sources.tables import SCHEMAS
from tests import made_up


@pytest.fixture(scope="session")
def spark():
    # The tests run many short jobs, which are faster without the JVM's optimising compiler.
    os.environ.setdefault(
        "JAVA_TOOL_OPTIONS", "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"
    )
    # Use a zone far from UTC, with daylight saving time, to expose dependence on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings | {"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def new_work_folders(spark, monkeypatch):
    """Return a function that lists the work folders the test has created and not cleaned up.

    They are isolated in a subfolder because other sessions may share the checkpoint directory.
    """
    root = new_work_folder(spark, "test")
    monkeypatch.setattr("stargauge.sources.storage._checkpoint_root", lambda _: root)
    return lambda: set(list_paths(spark, f"{root}/stargauge/*"))


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(spark, data_root, tmp_path_factory) -> str:
    """Write the smallest sample dataset with edge-case rows and hot keys added to every table."""
    edge_case_rows = made_up.make_edge_case_rows()
    tables = {
        name: pq.read_table(data_root / "sf0.001" / f"{name}.parquet").to_pylist()
        + edge_case_rows[name]
        for name in SCHEMAS
    }
    return made_up.write_tables(tmp_path_factory.mktemp("odd"), **tables)


@pytest.fixture(scope="session")
def learnable() -> dict[str, list[dict]]:
    return made_up.make_learnable_tables()


@pytest.fixture(scope="session")
def learnable_dir(spark, learnable, tmp_path_factory) -> str:
    """Write a small dataset in which rating and category are predictable from the text."""
    return made_up.write_tables(tmp_path_factory.mktemp("learnable"), **learnable)
