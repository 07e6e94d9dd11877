"""Fixtures shared by all tests."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from loanlens.models import categories
from loanlens.operators import joins, ordered, skew
from loanlens.session import build_session
from tests import made_up

# Test jobs are too short to benefit from an optimising JIT compiler or a concurrent GC.
_SHORT_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    " -XX:+UseParallelGC -XX:+UseTransparentHugePages"
)


def _test_data_path(name: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=2,
        )
    return Path(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local SparkSession in a daylight saving time zone; results must not depend on the zone."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "loanlens tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": _SHORT_JOB_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def book() -> str:
    """Path to the sf0.01 dataset: the five input tables with about 12,000 loans."""
    return str(_test_data_path("sf0.01"))


@pytest.fixture(scope="session")
def small_book() -> str:
    """Path to the sf0.001 dataset: the five input tables with about 1,200 loans."""
    return str(_test_data_path("sf0.001"))


@pytest.fixture(scope="session")
def odd_book(tmp_path_factory) -> str:
    """Path to five small synthetic tables with edge-case values and hot keys."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.make_edge_case_tables()
    )


@pytest.fixture
def settings(spark):
    """Context manager that temporarily overrides Spark config: ``with settings({...})``."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {key: spark.conf.get(key) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def as_if_large(settings, monkeypatch):
    """Force the large-data code paths: many slices, multiple Arrow batches, no broadcast joins."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(ordered, "ROWS_PER_SLICE", 3)
    monkeypatch.setattr(skew, "CROWD_ROWS", 4)
    monkeypatch.setattr(categories, "INLINE_VALUES", 5)
    with settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
        }
    ):
        yield
