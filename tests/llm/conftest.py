"""Table and tokenizer fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pytest

from epilake.llm.common import lookups
from epilake.session import session_settings
from tests.llm.support import EDGE_CASE_TEXTS, documents


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder of vocabulary files", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def odd_docs(spark):
    return documents(spark, EDGE_CASE_TEXTS)


@pytest.fixture(params=["sample", "odd", "empty"])
def docs(request, spark, sample_dir, odd_docs):
    """Parametrize a test over sample documents, edge cases with conflicting columns, and empty input."""
    if request.param == "sample":
        return spark.read.parquet(f"{sample_dir}/documents.parquet")
    return odd_docs if request.param == "odd" else documents(spark, [])


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Force large-scale query plans by disabling broadcast joins and partition coalescing."""
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", -1)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with session_settings(spark, settings):
        yield
