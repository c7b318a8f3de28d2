import os
from contextlib import contextmanager
from itertools import count

import pytest

from dossier.operators import skew
from dossier.plans.maintenance import adopt
from dossier.session import build_session, overridden
from dossier.sources.inputs import SCHEMAS, table_location
from dossier.sources.store import VersionedStore
from tests import awkward
from tests.support import write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session whose time zone has a DST transition within the test data, to expose time zone dependence."""
    session = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


class DataFolders(dict):
    def __missing__(self, name):
        pytest.skip(
            f"Set TEST_DATA_DIR to the folder that holds sf0.01 to test on the {name} tables."
        )


@pytest.fixture(scope="session")
def sample_dir(data_dirs):
    return data_dirs["sample"]


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Return input directories by dataset name: sample data (if available), edge-case tables and empty tables."""
    directories = DataFolders()
    if "TEST_DATA_DIR" in os.environ:
        directories["sample"] = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    for name, tables in (("awkward", awkward.TABLES), ("empty", {})):
        directory = tmp_path_factory.mktemp(name)
        for table in SCHEMAS:
            write_table(directory, table, tables.get(table, []))
        directories[name] = str(directory)
    return directories


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


@pytest.fixture
def given(data_dirs):
    """Return the locations of the edge-case input tables, keyed by table name."""
    return {table: table_location(data_dirs["awkward"], table) for table in SCHEMAS}


@pytest.fixture
def target(spark, given, tmp_path):
    """Publish a wide table of the edge-case rows and return its location."""
    location = str(tmp_path / "wide")
    adopt(spark, given["profiles_flat"], location)
    return location


@pytest.fixture
def stopped(monkeypatch):
    """Return a context manager that injects a failure just before or just after the job's ``nth`` publish."""

    @contextmanager
    def inject_failure(nth=1, published=False):
        original_publish = VersionedStore.publish
        call_counter = count(1)

        def failing_publish(store):
            should_fail = next(call_counter) == nth
            if published or not should_fail:
                original_publish(store)
            if should_fail:
                raise RuntimeError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="power cut"
        ):
            patch.setattr(VersionedStore, "publish", failing_publish)
            yield

    return inject_failure


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Force every join and window onto its large-table code path."""
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield
