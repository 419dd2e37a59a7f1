import pytest

from sqlcheck import assert_same, data_root, duck_rows, odd_root, spark_rows
from tidepool.session import build_session

__all__ = ["assert_same", "data_root", "duck_rows", "odd_root", "spark_rows"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "tidepool-tests", 4)
    yield s
