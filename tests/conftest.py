import os
import tempfile

import pytest

from ledgerlight.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="ledgerlight-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        # Tests run on one machine, so a scratch folder stands in for the shared one.
        folder = tempfile.mkdtemp(prefix="ledgerlight-ckpt-")
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    from tests.support import data_root

    return data_root("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    from tests.support import data_root

    return data_root("sf0.001")
