import pytest


@pytest.fixture(autouse=True)
def few_partitions(configure):
    """Use enough shuffle partitions to split every group while keeping the tests fast."""
    configure("spark.sql.shuffle.partitions", "3")
