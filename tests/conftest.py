import os
import tempfile

import pytest

from wharf.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 8, app="wharf-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wharf-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def tables_dir():
    """Input tables at the small scale (the folder comes from TEST_DATA_DIR)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="wharf-test-")


def write_bytes(folder: str, rel: str, data: bytes) -> str:
    path = os.path.join(folder, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)
    return path


def srt(items):
    return sorted([tuple(r) for r in items], key=lambda r: tuple((x is None, str(x)) for x in r))


def rows(df):
    return srt(df.collect())
