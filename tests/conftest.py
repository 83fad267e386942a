from __future__ import annotations

import pytest

from tastegrid.models.als import Als
from tastegrid.session import local_session
from tastegrid.sources.tables import read_table
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[4]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Far from UTC, to catch results that depend on the session's time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = local_session(memory="4g", settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write_all_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write_all_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(scope="session")
def ratings(spark, odd_dir):
    return read_table(spark, odd_dir, "ratings")


@pytest.fixture(scope="session")
def movies(spark, odd_dir):
    return read_table(spark, odd_dir, "movies")


@pytest.fixture(scope="session")
def model(ratings, tmp_path_factory):
    return Als().fit(ratings).save(str(tmp_path_factory.mktemp("model")))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in reversed(original_settings.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
