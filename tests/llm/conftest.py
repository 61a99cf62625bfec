from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def small_blocks(cut_finely):
    """Return a session with small block sizes, so a few kilobytes of text are partitioned like a large corpus."""
    session = cut_finely(64)
    session.conf.set("spark.candlemill.blockBytes", "4000")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    return session


@pytest.fixture(scope="session")
def corpus_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def model_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
