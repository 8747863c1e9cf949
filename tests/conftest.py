import os
import tempfile

import pytest

from chairside.session import build_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="chairside-tests-")
    session = build_session(
        "chairside-tests", master="local[4]", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": work, "spark.driver.memory": "4g",
               "spark.sql.streaming.checkpointLocation": os.path.join(work, "streams")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
