import pytest

from marketmart import runtime

BROADCAST_THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, spark, monkeypatch):
    """Run a test with both broadcast (small corpus) and shuffle (large corpus) join plans."""
    original_threshold = spark.conf.get(BROADCAST_THRESHOLD)
    if request.param == "shuffle":
        monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", -1)
        spark.conf.set(BROADCAST_THRESHOLD, "-1")
    yield
    spark.conf.set(BROADCAST_THRESHOLD, original_threshold)
