"""Shared fixtures: one local Spark session and the folders of the landed tables."""

import pytest
from table_checks import data_folder, local_session


@pytest.fixture(scope="session")
def spark():
    yield from local_session()


@pytest.fixture(scope="session")
def small():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return data_folder("sf0.01")


@pytest.fixture
def no_broadcast(spark):
    """Joins shuffle both sides, as they do for tables too large to broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)
