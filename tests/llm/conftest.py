import pytest

from tests.support import get_data_dir


@pytest.fixture(scope="session")
def corpus():
    """Return the directory containing the sample corpus tables."""
    return str(get_data_dir("sf0.01"))
