"""Update the eight valuation scores on the security master."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilake.operators.scoring import score_history
from equilake.operators.upsert import update_columns
from equilake.sources.feeds import Feeds
from equilake.sources.schemas import SECURITY_DAY
from equilake.sources.warehouse import Warehouse, run_label


def update_security_scores(
    securities: DataFrame, selected: DataFrame, history: DataFrame
) -> DataFrame:
    """Return all securities, rescoring those in ``selected``. Missing history gives null scores."""
    scores = selected.select("security_id").join(
        score_history(history), "security_id", "left"
    )
    return update_columns(securities, scores.drop("row_count"), ["security_id"])


def repeated_days(history: DataFrame) -> DataFrame:
    """Report securities with duplicate trade dates. Each duplicate counts towards the scores."""
    duplicates = history.groupBy(*SECURITY_DAY).count().filter(F.col("count") > 1)
    return duplicates.groupBy("security_id").agg(
        F.count("*").alias("repeated_days"),
        F.max("trade_date").alias("last_repeated_on"),
    )


def run(feeds: Feeds, warehouse: Warehouse, as_of: date) -> None:
    """Score every stored security, leaving its other columns unchanged."""
    history = feeds.valuation_history()
    securities = warehouse.read("securities")
    warehouse.store(
        "securities",
        update_security_scores(securities, securities, history),
        run_label("valuation_scores", as_of),
        reports={"valuation_repeated_days": repeated_days(history)},
    )
