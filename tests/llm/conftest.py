import pytest

from tests.support import settings


@pytest.fixture(scope="package")
def spark(spark):
    """Yield a session with few shuffle partitions, no AQE coalescing and small Arrow batches.

    This makes groups span multiple tasks and batches even in small tables.
    """
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
    }
    with settings(spark, overrides):
        yield spark
