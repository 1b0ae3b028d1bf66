import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")



@pytest.fixture(scope="session")
def spark():
    from tabsight.session import build_session
    scratch = tempfile.mkdtemp(prefix="tabsight-test-")
    session = build_session("local[*]", app="tabsight-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": os.path.join(scratch, "ckpt"),
                                   "spark.local.dir": os.path.join(scratch, "local")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
