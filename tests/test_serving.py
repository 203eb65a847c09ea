"""Tests for the serving layer: database connection settings and SQL queries over lake zones."""

import csv
from dataclasses import replace

import pytest
from epilake.plans.views import query_zones
from epilake.session import session_settings
from epilake.sources.database import SETTINGS_PREFIX, DatabaseStore
from tests.support import assert_rows_equal, day


@pytest.fixture(scope="module")
def database(spark) -> DatabaseStore:
    return DatabaseStore.embedded(spark)


def test_connection_details_are_read_from_settings_and_omitted_from_repr(spark):
    # The URL and password are dummy test values.
    settings = {"url": "jdbc:example://db.invalid", "password": "made-up"}
    assert DatabaseStore.from_settings(spark) is None
    with session_settings(
        spark, {SETTINGS_PREFIX + key: v for key, v in settings.items()}
    ):
        database = DatabaseStore.from_settings(spark)
    assert (database.url, database.properties) == (
        settings["url"],
        {"password": "made-up"},
    )
    assert not any(value in repr(database) for value in settings.values())


def test_query_zones_can_reference_previous_result(small_lake):
    south_df = query_zones(
        small_lake, "FROM {lookup_dim_country} SELECT * WHERE continent = 'South'"
    )
    sql = "SELECT value FROM {raw_hospital_admissions} JOIN {south} USING (country)"
    assert_rows_equal(query_zones(small_lake, sql, south=south_df), [("4",)])
