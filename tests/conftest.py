"""Shared pytest fixtures."""

import itertools
import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from settlewatch.session import build_session
from settlewatch.sources.location import Location
from settlewatch.sources.warehouse import Warehouse
from tests.awkward import EdgeCaseGenerator
from tests.helpers import Sources, write_recording


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a zone with a large UTC offset and DST to verify that results don't depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def recordings(data_dir, tmp_path_factory) -> dict[str, str]:
    return {
        "recorded": data_dir,
        "awkward": write_recording(
            tmp_path_factory.mktemp("awkward"), **EdgeCaseGenerator(seed=1).tables()
        ),
        "empty": write_recording(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(params=["recorded", "awkward", "empty"])
def any_recording(request, recordings) -> str:
    return recordings[request.param]


@pytest.fixture
def sources(spark, tmp_path) -> Sources:
    return Sources(spark, tmp_path)


@pytest.fixture
def stopped_at(monkeypatch):
    """Return a context manager that simulates a job crash just before or after a table write is committed.

    The first ``after`` writes to the table succeed.
    """
    original_rename = Location.rename_to

    @contextmanager
    def inject_failure(table: str, written: bool, after: int = 0):
        write_counter = itertools.count()

        def rename_or_fail(staging: Location, target: Location) -> None:
            should_fail = (
                target.path.split("/")[-2] == table and next(write_counter) >= after
            )
            if written or not should_fail:
                original_rename(staging, target)
            if should_fail:
                raise OSError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Location, "rename_to", rename_or_fail)
            yield

    return inject_failure


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def uncoalesced(spark):
    """Return a session with AQE partition coalescing disabled, so even small inputs span many partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session
