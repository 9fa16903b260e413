"""Shared pytest fixtures for the Spark session and test data directories."""

import pytest

from hostlens.session import (
    BROADCAST_BYTES,
    TASK_BYTES,
    TASK_ROWS,
    build_session,
    overridden,
)
from tests.awkward_data import write_edge_case_tables, write_empty_tables
from tests.two_hosts import NORTH_LINES, SOUTH_LINES, write_lines


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # This time zone has a DST transition on 10 March 2024, which must not shift any log timestamp.
            "spark.sql.session.timeZone": "America/New_York",
            # AQE would otherwise coalesce small shuffles into one partition and hide partition boundary bugs.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "2k",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        }
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def nothing_fits(spark):
    """Lower the broadcast and task size limits to force every job onto its large-data code path."""
    limits = {
        BROADCAST_BYTES: 0,
        TASK_BYTES: 1,
        TASK_ROWS: 50,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with overridden(spark, limits):
        yield


@pytest.fixture
def large_dictionary(spark):
    """Set limits so that a dictionary is too large to broadcast but each host's subset fits in one task."""
    with overridden(spark, {BROADCAST_BYTES: 0, TASK_BYTES: 8_000}):
        yield


@pytest.fixture
def log_paths(tmp_path):
    """Return log paths for two hosts: a directory of two files and a single file."""
    write_lines(tmp_path / "north" / "messages-1", NORTH_LINES[:6])
    write_lines(tmp_path / "north" / "messages-2", NORTH_LINES[6:])
    return [
        f"{tmp_path}/north/",
        write_lines(tmp_path / "elsewhere" / "south", SOUTH_LINES),
    ]
