import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def small_location():
    """Realistic text tables, small enough for brute-force reference implementations."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")
