import pytest
from hypothesis import settings

# Disable deadlines: the first call loads Arrow kernels, and Spark may be competing for CPU.
settings.register_profile("untimed", deadline=None)
settings.load_profile("untimed")


@pytest.fixture(params=["spark", "large_spark"])
def either_spark(request):
    """Run a test with both the default session and the one that forces large-data code paths."""
    return request.getfixturevalue(request.param)
