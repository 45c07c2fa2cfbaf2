"""Where the tests find their input tables."""

from __future__ import annotations

import os


def data_folder(name: str) -> str:
    """A folder of input tables under $TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
