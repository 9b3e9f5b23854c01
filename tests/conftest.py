from __future__ import annotations

import os

import pytest

from quayside.operators.joins import BROADCAST_THRESHOLD_CONF
from quayside.operators.skew import HOT_KEY_ROWS
from quayside.runtime import CHECKPOINT_DIR, build_session
from quayside.sources.warehouse import Warehouse
from tests.helpers import session_settings, write_tables
from tests.odd_tables import generate_edge_case_tables
from tests.small_shop import ARCHIVE_CSVS


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    settings = {
        CHECKPOINT_DIR: str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Use different session and JVM time zones, both with DST, to expose time zone dependence.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.extraJavaOptions": "-Duser.timezone=Europe/Berlin",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def large_folder() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        dict.fromkeys(generate_edge_case_tables(seed=1), ()),
    )


@pytest.fixture
def archive_folder(tmp_path) -> str:
    for name, text in ARCHIVE_CSVS.items():
        (tmp_path / f"{name}.csv").write_text(text, encoding="utf-8")
    return str(tmp_path)


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture(params=["small", "hot"])
def any_size(request, monkeypatch):
    """Run a test twice: with defaults, then with broadcast joins off and low skew thresholds."""
    settings = {}
    if request.param == "hot":
        settings = {BROADCAST_THRESHOLD_CONF: "-1", HOT_KEY_ROWS: "10"}
        monkeypatch.setattr("quayside.operators.timeline.MAX_VERSIONS_TO_TRY", 5)
    with session_settings(settings):
        yield request.param
