"""Shared fixtures for the SparkSession and the Parquet test datasets."""

import os
from pathlib import Path

import pytest

from batchyard.operators import skew, slicing
from batchyard.runtime.session import get_session
from batchyard.sources import file_order
from tests import awkward_tables
from tests.support import ParquetTables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        # A half-hour UTC offset with DST exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Allow two attempts per task so that failed tasks are retried, as on a cluster.
    session = get_session("batchyard tests", "local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    """Return the smallest generated dataset (scale factor 0.001)."""
    return ParquetTables(str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"))


@pytest.fixture(scope="session")
def larger_sample():
    """Return a dataset ten times the size of ``sample``, for accuracy tests."""
    return ParquetTables(str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"))


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """Return a small dataset of handwritten edge-case rows."""
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write(data_dir)
    return ParquetTables(str(data_dir))


@pytest.fixture(params=["sample", "awkward"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def tiny_tasks(monkeypatch):
    """Lower the size thresholds so that small inputs exercise the large-input code paths."""
    monkeypatch.setattr(slicing, "LEAST_ROWS_PER_SLICE", 3)
    monkeypatch.setattr(slicing, "MOST_ROWS_PER_SLICE", 25)
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 5)
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 1)
    monkeypatch.setattr(file_order, "MAX_COLLECTED_SPLITS", 1)


@pytest.fixture
def tiny_splits(spark):
    """Force Spark to read even small files as many input splits."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
