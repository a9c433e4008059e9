"""Shared Spark session and test data fixtures."""

import os
import uuid

import pytest

from baitwise.session import build_local_session
from baitwise.sources import matrix_writer
from tests.awkward import write_edge_case_tables
from tests.building import LARGE_CLUSTER_CONFIG, settings


@pytest.fixture(scope="session")
def spark():
    session = build_local_session(cores=4)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_at_scale(spark):
    """Disable auto broadcast joins and partition coalescing so small inputs run like large ones."""
    with settings(spark, LARGE_CLUSTER_CONFIG):
        yield


@pytest.fixture
def cut_matrices(monkeypatch):
    """Force every matrix to exceed the size limit for a single write task."""
    monkeypatch.setattr(matrix_writer, "FIELDS_PER_TASK", 0)


@pytest.fixture
def mounted(spark, tmp_path):
    """Yield a ViewFS URI for ``tmp_path`` that only this Spark session can resolve."""
    mount_table = f"m{uuid.uuid4().hex}"
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./mount"
    spark.conf.set(link_key, tmp_path.as_uri())
    yield f"viewfs://{mount_table}/mount"
    spark.conf.unset(link_key)


def sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(small_dir, data_dir)
    return data_dir


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)
