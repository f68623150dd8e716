"""Where the test tables live: TEST_DATA_DIR holds sf0.001, sf0.01, sf0.1 and odd."""

import os

DATA_DIR = os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    """A folder of input tables under TEST_DATA_DIR."""
    return os.path.join(DATA_DIR, name)
