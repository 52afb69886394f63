"""Earnings forecast accuracy and post-announcement returns."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equilake.analytics.series import priced_days
from equilake.functions.numbers import finite_or_null, simple_return, is_finite
from equilake.functions.text import forecast_type
from equilake.jobs.forecasts import dedupe_forecasts
from equilake.operators.revisions import flag_order, last_write_wins, union_feeds
from equilake.operators.skew import repartition_by_row_count
from equilake.session import materialize
from equilake.sources.feeds import Feeds
from equilake.sources.schemas import REPORT_KEY, SECURITY_DAY

# Return horizons, counted in days on which the security has a price.
HORIZONS = (1, 5, 20)

# Maximum age of an announcement's base price, in calendar days.
MAX_BASE_AGE_DAYS = 10


def reported_profits(feeds: Feeds) -> DataFrame:
    """Return each report's deduplicated income statement ``profit``, regardless of ``ann_date``."""
    income = feeds.typed("fin_statements").filter(F.col("feed") == "income")
    deduped = last_write_wins(income, REPORT_KEY, flag_order("update_flag"))
    return deduped.select(
        *REPORT_KEY, finite_or_null("n_income_attr_p").alias("profit")
    )


def forecast_accuracy(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compare each report's actual year-over-year profit change with its latest forecast range."""
    feeds = Feeds(spark, feed_dir)
    profits = reported_profits(feeds)
    next_year_date = F.add_months("end_date", 12)
    prior_year_profits = profits.filter(
        F.day(next_year_date) == F.day("end_date")
    ).select(
        "security_id",
        next_year_date.alias("end_date"),
        F.col("profit").alias("earlier"),
    )
    change_pct = F.try_divide(
        100 * (F.col("profit") - F.col("earlier")), F.abs("earlier")
    )

    bounds = ("p_change_min", "p_change_max")
    has_range = is_finite(bounds[0]) & is_finite(bounds[1])
    low = F.col("low_pct")
    high = F.col("high_pct")
    actual = F.col("actual_pct")
    outcome = (
        F.when(actual.isNull() | low.isNull(), "unknown")
        .when(actual < low, "below")
        .when(actual > high, "above")
        .otherwise("within")
    )
    return (
        dedupe_forecasts(feeds.usable("forecast"))
        .join(profits, REPORT_KEY, "left")
        .join(prior_year_profits, REPORT_KEY, "left")
        .select(
            *REPORT_KEY,
            "ann_date",
            F.when(has_range, F.least(*bounds)).alias("low_pct"),
            F.when(has_range, F.greatest(*bounds)).alias("high_pct"),
            change_pct.alias("actual_pct"),
        )
        .withColumn("outcome", outcome)
    )


def event_returns(events: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each event's return per ``horizon`` from the last price strictly before ``ann_date``.

    Events are unioned with prices and ordered by date per security, with each event ahead of the
    same day's price. Window functions then look up the base price and the price at each horizon.
    """
    event_rows = events.select(
        "security_id",
        F.col("ann_date").alias("trade_date"),
        F.struct("*").alias("event"),
    )
    timeline = materialize(
        union_feeds([prices.select(*SECURITY_DAY, "price"), event_rows]), "timeline"
    )

    is_price = F.col("event").isNull()
    date_window = Window.partitionBy("security_id").orderBy("trade_date", "is_price")
    running_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    price_cols = {"base": F.last("priced", ignorenulls=True).over(running_window)}
    returns = []
    for days in HORIZONS:
        price_cols[f"after_{days}"] = F.expr(f"lead(priced, {days}) IGNORE NULLS").over(
            date_window
        )
        event_return = simple_return(f"after_{days}.price", "base.price").alias(
            "event_return"
        )
        returns.append(F.struct(F.lit(days).alias("horizon"), event_return))
    base_is_recent = F.datediff("trade_date", "base.trade_date") <= MAX_BASE_AGE_DAYS
    return (
        repartition_by_row_count(timeline, ["security_id"], timeline.count())
        .withColumn("is_price", is_price)
        .withColumn("priced", F.when(is_price, F.struct("trade_date", "price")))
        .withColumns(price_cols)
        .filter(~is_price & base_is_recent)
        .select("event.*", F.inline(F.array(*returns)))
        .filter(F.col("event_return").isNotNull())
    )


def forecast_event_returns(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute the mean post-forecast return and share of positive returns by type and horizon."""
    feeds = Feeds(spark, feed_dir)
    event_key = ["security_id", "ann_date"]
    events = last_write_wins(feeds.typed("forecast"), event_key, "src_seq").select(
        *event_key, forecast_type("type").alias("forecast_type")
    )
    return (
        event_returns(events, priced_days(feeds))
        .groupBy("forecast_type", "horizon")
        .agg(
            F.count("*").alias("event_count"),
            F.avg("event_return").alias("mean_return"),
            F.avg((F.col("event_return") > 0).cast("double")).alias("share_positive"),
        )
    )
