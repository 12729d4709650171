import pytest

from tests.support.feeds import FeedSimulator


@pytest.fixture
def feed(odd_dir, tmp_path) -> FeedSimulator:
    return FeedSimulator(odd_dir, tmp_path / "feed")
