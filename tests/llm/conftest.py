import os

import pytest


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    """Return the path to the sample corpus of about 1,000 documents."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
