import os
import random

import pytest


@pytest.fixture
def rng():
    return random.Random(5)


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
