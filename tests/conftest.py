import os

import pytest

from barrelhouse.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = str(tmp_path_factory.mktemp("checkpoints"))
    session = build_session("local[4]", app_name="barrelhouse-tests", shuffle_partitions=4,
                            driver_memory="6g", extra_conf={"spark.checkpoint.dir": checkpoints})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def smoke_dir(data_root):
    return os.path.join(data_root, "sf0.001")
