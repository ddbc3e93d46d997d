from __future__ import annotations

import pytest

from cardflow.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, shuffle_partitions=8)
    if not s.sparkContext.getCheckpointDir():
        import tempfile

        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cardflow-test-"))
    yield s
