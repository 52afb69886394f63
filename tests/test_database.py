import math
from datetime import date

import pytest

from equilake.plans.publish import DATABASE_URL, configured_database
from equilake.session import default_settings
from tests.builders import values

SCHEMA = "name string, year int, day date, amount double"
KEY = ["name", "year"]
ROWS = [
    ("", 1, None, None),
    ("a", 2020, date(2020, 2, 29), 0.1 + 0.2),
    ("a ", 2020, date(999, 1, 1), math.inf),
    ("𠮷'\"", 9999, date(9999, 12, 31), -math.inf),
]


@pytest.fixture
def upsert(spark):
    def run(database, rows):
        database.upsert(
            "figures", spark.createDataFrame(rows, SCHEMA), KEY, split_by="year"
        )
        return values(database.read("figures", split_by="year"))

    return run


def test_reads_database_url_from_spark_config(spark, upsert):
    assert configured_database(spark) is None
    with default_settings(
        spark, {DATABASE_URL: "jdbc:derby:memory:configured;create=true"}
    ):
        assert upsert(configured_database(spark), ROWS[:2]) == ROWS[:2]
