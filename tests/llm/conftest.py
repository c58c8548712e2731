"""Fixtures for the corpus operator tests."""

import pytest

from tests.support import NO_BROADCAST_CONF, settings


@pytest.fixture(params=[{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"])
def with_and_without_broadcasts(spark, request):
    """Run the test with broadcast joins, then with the shuffle joins used for a large corpus."""
    with settings(spark, request.param):
        yield
