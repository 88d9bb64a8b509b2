"""Where the tests find landed tables."""

from __future__ import annotations

import os


def tables_dir(name: str) -> str:
    """The tables of one scale under ``TEST_DATA_DIR``, which holds sf0.001, sf0.01 and sf0.1."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
