"""Publish warehouse tables to a relational database for downstream applications."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from equilake.jobs.financials import current_financials
from equilake.plans.replay_days import EARLIER_RUN
from equilake.sources.database import Database, EmbeddedDatabase
from equilake.sources.feeds import Feeds
from equilake.sources.schemas import PERIOD_KEY, TABLES
from equilake.sources.warehouse import Warehouse

DATABASE_URL = "spark.equilake.database.url"
DATABASE_PROPERTIES = {
    "user": "spark.equilake.database.user",
    "password": "spark.equilake.database.password",
}


def configured_database(spark: SparkSession) -> Database | None:
    """Return the database configured in the Spark session, if any."""
    url = spark.conf.get(DATABASE_URL, None)
    if not url:
        return None
    properties = {
        name: spark.conf.get(conf_key, None)
        for name, conf_key in DATABASE_PROPERTIES.items()
    }
    return Database(
        spark, url, {name: value for name, value in properties.items() if value}
    )


def publish_financials(financials: DataFrame, database: Database) -> None:
    """Upsert quarterly results by security, year and period, excluding surrogate ids."""
    database.upsert(
        "financials", financials.drop("id"), PERIOD_KEY, split_by="fiscal_year"
    )


def publish_table(warehouse: Warehouse, table_name: str, database: Database) -> None:
    """Sync a warehouse table to the database, using the same write mode as its load job.

    Append-only tables publish only rows with ids above the database's maximum id. Index
    membership is fully overwritten, and all other tables are upserted.
    """
    df = warehouse.read(table_name)
    spec = TABLES[table_name]
    if spec.append_only:
        database.append(
            table_name, df.filter(df.id > database.highest(table_name, "id")), spec.key
        )
    elif table_name == "index_members":
        database.replace(table_name, df, spec.key)
    elif table_name == "financials":
        publish_financials(df, database)
    else:
        database.upsert(table_name, df, spec.key)


def publish_financials_to_database(
    spark: SparkSession,
    feed_dir: str,
    database: Database | None = None,
    first_as_of: date = EARLIER_RUN,
) -> DataFrame:
    """Publish the results landed by ``first_as_of``, then all results, and read the table back.

    ``database`` defaults to the one configured in the session, falling back to an embedded one.
    """
    database = database or configured_database(spark) or EmbeddedDatabase(spark)
    for landed_by in (first_as_of, None):
        publish_financials(
            current_financials(Feeds(spark, feed_dir, landed_by)), database
        )
    return database.read("financials", split_by="fiscal_year")
