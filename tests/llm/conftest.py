import pytest

from starmart.session import configured


@pytest.fixture(autouse=True, scope="package")
def small_batches(spark):
    """Make groups span Arrow batches, as they do on large tables."""
    options = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
        "spark.sql.shuffle.partitions": "3",
    }
    with configured(spark, options):
        yield
