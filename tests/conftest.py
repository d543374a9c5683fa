"""One Spark session for all tests, and the data folders that they read."""

from __future__ import annotations

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from candlemill import Store, build_session
from candlemill.sources.table import Table
from tests import awkward_market

# Thousands of short plans gain nothing from the optimising compiler, and Hadoop starts a process per file.
_JAVA_OPTIONS = (
    "-XX:+UseParallelGC -Xmn400m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
    "-Djdk.lang.Process.launchMechanism=VFORK"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": _JAVA_OPTIONS,
        # Without checksum files, a table of many tiny partitions is written faster.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        # The tables are tiny, so merging their partitions beats spreading them.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1m",
        "spark.buffer.pageSize": "1m",
        # Half an hour off UTC and with a change of clocks, to expose anything that depends on the zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Every task gets a second attempt, as it would on a cluster.
    session = build_session("tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    awkward_market.write_tables(folder)
    return str(folder)


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def stopped_at(monkeypatch):
    """A block in which the job is stopped just before it would change the named table.

    With `steps=[Table.register]` it is stopped later: after the write is logged, but before the catalog follows.
    """

    @contextmanager
    def block(table_name: str, steps=(Table.append, Table.replace, Table.drop)):
        def stopping(write):
            def write_or_stop(table: Table, *arguments):
                if table.spec.name == table_name:
                    raise InterruptedError("stopped by the test")
                return write(table, *arguments)

            return write_or_stop

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            for write in steps:
                patch.setattr(Table, write.__name__, stopping(write))
            yield

    return block
