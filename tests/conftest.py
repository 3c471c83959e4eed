"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_edge_case_tables
from tests.stray_tables import write_high_cardinality_tables
from tests.support import Tables

# The optimising JIT compiler and parallel GC are not worth the overhead for thousands of tiny jobs.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=400m",
    "-XX:+UseSerialGC",
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:+UseTransparentHugePages",
)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[3]")
        .appName("foldwood-tests")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.driver.memory", "3g")
        .config("spark.driver.extraJavaOptions", " ".join(JVM_OPTIONS))
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "20")
        # Use a time zone far from UTC to catch dates mistakenly computed in the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder() -> Path:
    """Return the directory containing the generated datasets."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(spark, data_folder) -> Tables:
    """Return the smallest generated dataset."""
    return Tables(spark, data_folder / "sf0.001")


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory) -> Tables:
    """Create small tables of edge-case rows."""
    return Tables(spark, write_edge_case_tables(tmp_path_factory.mktemp("odd")))


@pytest.fixture(scope="session")
def stray(sample, tmp_path_factory) -> Tables:
    """Create a high-cardinality sample with over 1,000 extra labels and 1,000 extra port codes."""
    return Tables(
        sample.spark,
        write_high_cardinality_tables(tmp_path_factory.mktemp("stray"), sample.folder),
    )


@pytest.fixture(scope="session", params=["sample", "odd"])
def tables(request) -> Tables:
    return request.getfixturevalue(request.param)


@pytest.fixture
def tiny_limits(monkeypatch):
    """Lower all size limits so that small tables exercise the large-scale code paths."""
    limits = {
        "operators.batches.HELD_ROWS": 200,
        "operators.correlation.TILE_WIDTH": 5,
        "operators.encoding.DENSE_WIDTH": 2,
        "operators.joins.BROADCAST_BYTES": 0,
        "operators.joins.LOOKUP_BUNDLES": 16,
        "operators.linear.per_group.BUNDLE_ROWS": 50,
        "operators.linear.per_group.LARGE_GROUPS_PER_WAVE": 2,
        "operators.linear.per_group.TASK_ROWS": 70,
        "operators.ordering.KEYS_PER_RANGE": 4,
        "operators.ordering.ROWS_PER_NUMBERED_RANGE": 5,
        "operators.trees.growth.BUNDLE_VALUES": 2_000,
        "operators.trees.growth.LEVELS_PER_CHECKPOINT": 1,
        "operators.trees.growth.TASK_VALUES": 1_200,
        "operators.trees.growth.WAVE_COPIES": 100,
        "operators.trees.routing.BUNDLE_NODES": 20,
        "operators.trees.routing.PAGE_LEVELS": 6,
        "operators.trees.routing.SLICE_ROWS": 50,
        "sources.stored_table.BATCHES_PER_SHELF": 2,
        "sources.stored_table.PARTS_BEFORE_COMPACTING": 2,
    }
    for name, value in limits.items():
        monkeypatch.setattr(f"foldwood.{name}", value)
