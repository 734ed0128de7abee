import os
import uuid

import pytest


@pytest.fixture
def folder(spark):
    """A fresh folder for one test under the shared work folder."""
    return f"{spark.conf.get('spark.checkpoint.dir')}/{uuid.uuid4().hex}"


@pytest.fixture(scope="session")
def tokenizer_file():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
