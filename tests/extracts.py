"""Where the tests find the extracts."""

import os

# Folder holding the sf0.001, sf0.01 and sf0.1 extracts.
DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)
