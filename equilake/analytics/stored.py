"""Read-only reports on the warehouse tables. They do not read any feeds."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equilake.analytics.valuation import SCREEN_LIMIT, cheapest_profitable
from equilake.functions.dates import shift_days
from equilake.functions.numbers import is_positive
from equilake.operators.revisions import last_write_wins
from equilake.sources.schemas import SCORES
from equilake.sources.warehouse import Warehouse

SECURITY_KEY = ["security_id"]


def screen_securities(
    warehouse: Warehouse, as_of: date, limit: int = SCREEN_LIMIT
) -> DataFrame:
    """Return the cheapest profitable, still-listed securities by their stored PB scores."""
    securities = warehouse.read("securities")
    financials = warehouse.read("financials")
    return cheapest_profitable(securities, financials, as_of, limit)


def _get_latest_bars(bars: DataFrame) -> DataFrame:
    """Return each security's latest bar date and that day's valid bar with the highest close."""
    is_valid = is_positive("close") & is_positive("total_shares")
    quote = F.when(is_valid, F.struct("close", "total_shares")).alias("quote")
    return (
        bars.groupBy(SECURITY_KEY)
        .agg(F.max(F.struct("trade_date", quote)).alias("last"))
        .selectExpr(
            *SECURITY_KEY,
            "last.trade_date AS last_bar_date",
            "last.quote.close",
            "last.quote.close * last.quote.total_shares AS market_value",
        )
    )


def _with_trading_day_lag(
    securities: DataFrame, trading_days: DataFrame, as_of: date
) -> DataFrame:
    """Add ``days_behind``: trading days after the last bar, through ``as_of`` and before delisting.

    The lag is the difference of two running counts. The lookup table has one row per exchange and
    calendar day, and is broadcast to avoid skew, as nearly all securities join on the same day.
    """
    window = Window.partitionBy("exchange_id").orderBy("trade_date")
    valid_to = F.coalesce(
        shift_days(F.lead("trade_date").over(window), -1), F.lit(as_of)
    )
    running_counts = (
        trading_days.filter(F.col("trade_date") <= as_of)
        .select("exchange_id", "trade_date")
        .distinct()
        .select(
            "*", valid_to.alias("until"), F.row_number().over(window).alias("count")
        )
        .select("exchange_id", F.explode(F.sequence("trade_date", "until")), "count")
    )
    cutoff_date = F.least(shift_days("delisted_on", -1), F.lit(as_of))
    for name, day in {
        "due": cutoff_date,
        "loaded": F.least("last_bar_date", cutoff_date),
    }.items():
        lookup = F.broadcast(running_counts.toDF("exchange_id", "day", name))
        securities = securities.withColumn("day", day).join(
            lookup, ["exchange_id", "day"], "left"
        )
    days_behind = F.coalesce("due", F.lit(0)) - F.coalesce("loaded", F.lit(0))
    is_known = F.col("has_exchange") & F.col("last_bar_date").isNotNull()
    return securities.withColumn("days_behind", F.when(is_known, days_behind))


def overview(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Report each security's last bar, lag, latest financials, forecast, index count and scores."""
    period_cols = ["fiscal_year", "fiscal_period"]
    financial_cols = [*period_cols, "status", "revenue", "net_profit"]
    financials = last_write_wins(
        warehouse.read("financials"), SECURITY_KEY, *period_cols
    )
    forecasts = last_write_wins(
        warehouse.read("forecasts"),
        SECURITY_KEY,
        "published_on",
        *period_cols,
        "subject",
    ).selectExpr(
        *SECURITY_KEY, "published_on AS forecast_on", "subject AS forecast_subject"
    )
    memberships = (
        warehouse.read("index_members")
        .join(warehouse.read("indices"), "index_id", "left_semi")
        .groupBy(SECURITY_KEY)
        .agg(F.count_distinct("index_id").alias("index_count"))
    )
    exchanges = warehouse.read("exchanges").selectExpr(
        "exchange_id", "name AS exchange_name", "TRUE AS has_exchange"
    )
    securities = warehouse.read("securities")
    bars = _get_latest_bars(warehouse.read("daily_bars"))
    for df in (
        bars,
        financials.select(*SECURITY_KEY, *financial_cols),
        forecasts,
        memberships,
    ):
        securities = securities.join(df, SECURITY_KEY, "left")
    securities = securities.join(exchanges, "exchange_id", "left")
    return _with_trading_day_lag(
        securities, warehouse.read("trading_days"), as_of
    ).select(
        *(
            "security_id",
            "name",
            "exchange_name",
            "last_bar_date",
            "close",
            "market_value",
        ),
        *("days_behind", *financial_cols, "forecast_on", "forecast_subject"),
        F.coalesce("index_count", F.lit(0)).alias("index_count"),
        *SCORES,
    )
