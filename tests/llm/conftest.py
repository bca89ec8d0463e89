"""Fixtures for the corpus tests."""

import pytest

from rollcall.llm import frames
from rollcall.llm.corpus import Corpus
from rollcall.session import overriding


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(spark, request, monkeypatch):
    """Run a test twice: with the default settings and with broadcast joins disabled."""
    settings = {}
    if request.param == "shuffled":
        monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
        settings["spark.sql.autoBroadcastJoinThreshold"] = "-1"
    with overriding(spark, settings):
        yield


@pytest.fixture
def corpus(spark, small_data):
    return Corpus(spark, small_data)
