import os
import tempfile

import pytest

from gridcover.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    spark = build_session("local[4]", shuffle_partitions=4, app_name="gridcover-tests")
    ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="gridcover-tests-"))
    yield spark


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")
