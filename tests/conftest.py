"""Shared fixtures: a local Spark session and sample data directories."""

import os
from contextlib import chdir
from pathlib import Path

import hypothesis
import pytest

from siftyard.session import build_session
from siftyard.sources.tables import SCHEMAS, empty_table, table_path
from siftyard.streaming.runner import StreamSettings
from tests.small_tables import write_small_tables

hypothesis.settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(hypothesis.HealthCheck),
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session that retries failed tasks once. Its workers cannot import the package."""
    options = {
        "spark.driver.memory": "4g",
        # Tests run thousands of tiny jobs, which do not benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.default.parallelism": "4",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    with chdir(tmp_path_factory.mktemp("spark")):
        session = build_session("local[*, 2]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    dataset_dir = Path(os.environ["TEST_DATA_DIR"]) / name
    if name == "odd" and not dataset_dir.is_dir():
        pytest.skip("there is no copy of the tables with odd rows")
    return str(dataset_dir)


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def sample_dir(request):
    """Provide the sample tables, first unmodified and then with extra nulls and duplicates."""
    return sample_folder(request.param)


@pytest.fixture(scope="session")
def tiny_sample_dir():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session", params=["hand-built", "sf0.01", "odd"])
def data_dir(request, spark, tmp_path_factory):
    """Provide the small hand-built tables, then each sample dataset."""
    if request.param != "hand-built":
        return sample_folder(request.param)
    dataset_dir = str(tmp_path_factory.mktemp("tables"))
    write_small_tables(spark, dataset_dir)
    return dataset_dir


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Provide a directory with an empty copy of every table."""
    dataset_dir = str(tmp_path_factory.mktemp("empty"))
    for name, schema in SCHEMAS.items():
        empty_table(spark, schema).write.parquet(table_path(dataset_dir, name))
    return dataset_dir


@pytest.fixture
def configure(spark):
    """Override session config for the duration of one test."""
    original_conf = {}

    def set_option(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_option
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def at_scale(configure):
    """Disable automatic broadcast joins and partition coalescing to simulate large-table plans."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def settings(tmp_path):
    """Provide stream settings with a per-test checkpoint directory."""
    return StreamSettings(f"{tmp_path}/checkpoint", files_per_batch=1)
