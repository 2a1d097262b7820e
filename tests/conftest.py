import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
TESTS = os.path.dirname(os.path.abspath(__file__))
for p in (ROOT, TESTS):
    if p not in sys.path:
        sys.path.insert(0, p)


@pytest.fixture(scope="session")
def spark():
    from labelflow.session import local_session

    return local_session(cores=4)


@pytest.fixture()
def scratch(spark):
    from labelflow.session import run_dir

    return run_dir(spark, "test")
