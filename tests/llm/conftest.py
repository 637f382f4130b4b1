import pytest

from hearthstat.runtime import MAX_BROADCAST_BYTES
from tests.support import session_with


@pytest.fixture(scope="session")
def scattered(spark):
    """Session that disables broadcasts and splits small inputs across tasks and Arrow batches."""
    settings = {
        MAX_BROADCAST_BYTES: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.leafNodeDefaultParallelism": 2,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
    }
    return session_with(spark, settings)
