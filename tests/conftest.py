import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from immolake.session import local_session

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = local_session("local[4]", 4, os.path.join(scratch, "checkpoints"), app_name="immolake-tests")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def work_dir(spark):
    from immolake.session import new_work_dir

    return new_work_dir(spark, "test")
