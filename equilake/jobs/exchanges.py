"""Load job for the exchanges table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.operators.upsert import upsert_by_key
from equilake.sources.feeds import Feeds
from equilake.sources.scans import EXCHANGES
from equilake.sources.warehouse import Warehouse, run_label


def seed_exchanges(spark: SparkSession) -> DataFrame:
    """Return the known exchanges as a DataFrame."""
    rows = [
        F.struct(F.lit(exchange_id).alias("exchange_id"), F.lit(name).alias("name"))
        for exchange_id, name in EXCHANGES.items()
    ]
    return spark.tvf.inline(F.array(*rows))


def run(feeds: Feeds, warehouse: Warehouse, as_of: date) -> None:
    """Upsert the known exchanges, preserving any other stored exchanges."""
    merged = upsert_by_key(
        warehouse.read("exchanges"), seed_exchanges(feeds.spark), ["exchange_id"]
    )
    warehouse.store("exchanges", merged, run_label("exchanges", as_of))
