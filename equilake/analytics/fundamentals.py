"""Reports on quarterly results. Revenue, profit and cash flow are reported year to date."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equilake.analytics.series import quoted_days
from equilake.functions.dates import (
    PERIODS_PER_YEAR,
    fiscal_columns,
    period_end,
    period_number,
)
from equilake.functions.numbers import (
    finite_or_null,
    is_finite,
    nan_to_null,
    positive_or_null,
    relative_change,
)
from equilake.jobs.financials import current_financials, is_actual
from equilake.jobs.securities import current_listings
from equilake.operators.revisions import flag_order, last_write_wins
from equilake.operators.snapshots import join_versions_as_of
from equilake.sources.feeds import Feeds
from equilake.sources.schemas import (
    PERIOD_KEY,
    REPORT_KEY,
    SECURITY_DAY,
    STATEMENT_MEASURES,
)

# Maps each year-to-date measure to the suffix used for its derived columns.
FLOWS = {
    "revenue": "revenue",
    "net_profit": "profit",
    "operating_cash_flow": "cash_flow",
}

# Maps each statement type to its period-end output column.
STATEMENT_END_COLUMNS = {
    "balancesheet": "balance_end",
    "income": "income_end",
    "cashflow": "cash_end",
}


def _period_no() -> Column:
    return period_number(F.col("fiscal_year"), F.col("fiscal_period"))


def _lag_by_periods(col_name: str, periods: int) -> Column:
    """Lag a column by an exact number of periods per security; null if that period is missing."""
    window = (
        Window.partitionBy("security_id")
        .orderBy("period_no")
        .rangeBetween(-periods, -periods)
    )
    return F.max(col_name).over(window)


def _last_full_year(col_name: str) -> Column:
    window = Window.partitionBy("security_id").orderBy("period_no")
    annual = F.when(F.col("fiscal_period") == PERIODS_PER_YEAR, F.col(col_name))
    return F.max(annual).over(window.rangeBetween(-PERIODS_PER_YEAR, -1))


def with_trailing_figures(actuals: DataFrame) -> DataFrame:
    """Add single-quarter (``quarter_``) and trailing-twelve-month (``ttm_``) columns per flow."""
    period = F.col("fiscal_period")
    quarter_cols, ttm_cols = {}, {}
    for name, suffix in FLOWS.items():
        ytd = F.col(name)
        quarter = ytd - _lag_by_periods(name, 1)
        ttm = ytd + _last_full_year(name) - _lag_by_periods(name, PERIODS_PER_YEAR)
        quarter_cols[f"quarter_{suffix}"] = F.when(period == 1, ytd).otherwise(quarter)
        ttm_cols[f"ttm_{suffix}"] = F.when(period == PERIODS_PER_YEAR, ytd).otherwise(
            ttm
        )
    numbered = actuals.withColumn("period_no", _period_no())
    return numbered.withColumns(quarter_cols | ttm_cols).drop("period_no")


def trailing_financials(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return single-quarter and trailing-twelve-month figures for every period with actuals."""
    actuals = current_financials(Feeds(spark, feed_dir)).filter(is_actual())
    output_cols = [
        f"{prefix}_{suffix}"
        for prefix in ("quarter", "ttm")
        for suffix in FLOWS.values()
    ]
    return with_trailing_figures(actuals).select(*PERIOD_KEY, *output_cols)


def fundamental_ratios(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute year-over-year growth, net margin, ROE and cash conversion, as fractions."""

    def yoy_growth(col_name: str) -> Column:
        return relative_change(col_name, _lag_by_periods(col_name, PERIODS_PER_YEAR))

    def ratio(numerator: str, denominator: str) -> Column:
        return finite_or_null(numerator) / positive_or_null(denominator)

    numbered = current_financials(Feeds(spark, feed_dir)).withColumn(
        "period_no", _period_no()
    )
    return numbered.select(
        *PERIOD_KEY,
        "status",
        yoy_growth("revenue").alias("revenue_growth"),
        yoy_growth("net_profit").alias("profit_growth"),
        ratio("net_profit", "revenue").alias("net_margin"),
        ratio("net_profit", "net_assets").alias("return_on_equity"),
        ratio("operating_cash_flow", "net_profit").alias("cash_conversion"),
    )


def reporting_status(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report each security's latest actual period, earlier gaps and later preliminary rows."""
    feeds = Feeds(spark, feed_dir)
    actual_no = F.when(is_actual(), _period_no())
    last_actual_no = F.max(actual_no).over(Window.partitionBy("security_id"))
    actual_count = F.count(actual_no).cast("int")
    status = (
        current_financials(feeds)
        .withColumn(
            "is_pending", F.coalesce(_period_no() > last_actual_no, F.lit(True))
        )
        .withColumn(
            "period_end", period_end(F.col("fiscal_year"), F.col("fiscal_period"))
        )
        .groupBy("security_id")
        .agg(
            F.max_by("fiscal_year", actual_no).alias("last_year"),
            F.max_by("fiscal_period", actual_no).alias("last_period"),
            F.max_by("period_end", actual_no).alias("last_period_end"),
            F.max_by("published_on", actual_no).alias("last_published_on"),
            (F.max(actual_no) - F.min(actual_no) + 1 - actual_count).alias(
                "missing_periods"
            ),
            actual_count.alias("actual_count"),
            F.count_if("is_pending").cast("int").alias("pending_count"),
        )
    )
    securities = current_listings(feeds).select("security_id")
    return securities.join(status, "security_id", "left").fillna(
        0, ["actual_count", "pending_count"]
    )


def announced_statements(feeds: Feeds) -> DataFrame:
    """Return all statement versions with a non-null announcement date."""
    return feeds.usable("fin_statements").filter(F.col("ann_date").isNotNull())


def point_in_time_fundamentals(spark: SparkSession, feed_dir: str) -> DataFrame:
    """As-of join each quoted day to the latest statement versions announced before it.

    Later restatements are excluded to avoid look-ahead bias in backtests. Restating an older
    period never supersedes a newer period.
    """
    feeds = Feeds(spark, feed_dir)
    statement_cols, output_cols = [], []
    for feed, measures in STATEMENT_MEASURES.items():
        measure_cols = [
            nan_to_null(source).alias(name) for name, source in measures.items()
        ]
        version = F.struct("end_date", "ann_date", "src_seq", *measure_cols)
        statement_cols.append(F.when(F.col("feed") == feed, version).alias(feed))
        output_cols.append(F.col(f"{feed}.end_date").alias(STATEMENT_END_COLUMNS[feed]))
        output_cols += [f"{feed}.{name}" for name in measures]
    versions = announced_statements(feeds).select(
        "security_id", F.col("ann_date").alias("announced_on"), *statement_cols
    )
    return join_versions_as_of(quoted_days(feeds), versions).select(
        *SECURITY_DAY, *output_cols
    )


def find_restatements(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Find measures whose first and last announced values differ, with the relative change."""
    measure_structs = [
        F.struct(
            F.lit(name).alias("measure"),
            F.when(F.col("feed") == feed, F.col(source)).alias("value"),
        )
        for feed, measures in STATEMENT_MEASURES.items()
        for name, source in measures.items()
    ]
    sort_key = F.struct("ann_date", "src_seq")
    original = F.min_by("value", sort_key)
    restated = F.max_by("value", sort_key)
    return (
        announced_statements(Feeds(spark, feed_dir))
        .select(*REPORT_KEY, "ann_date", "src_seq", F.inline(F.array(*measure_structs)))
        .filter(is_finite("value"))
        .groupBy(*REPORT_KEY, "measure")
        .agg(
            F.min("ann_date").alias("original_on"),
            F.max("ann_date").alias("restated_on"),
            original.alias("original_value"),
            restated.alias("restated_value"),
            relative_change(restated, original).alias("relative_change"),
            F.count("*").cast("int").alias("version_count"),
        )
        .filter(F.col("restated_value") != F.col("original_value"))
    )


def express_vs_actual(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute the lead time and relative error of each preliminary result against the actuals."""
    feeds = Feeds(spark, feed_dir)
    express = feeds.usable("express").select("*", *fiscal_columns("end_date"))
    preliminary = last_write_wins(
        express, PERIOD_KEY, "end_date", flag_order("is_audit")
    )
    rename_map = {
        "revenue": "early_revenue",
        "total_hldr_eqy_exc_min_int": "early_net_assets",
    }
    return (
        preliminary.withColumnsRenamed(rename_map)
        .join(current_financials(feeds).filter(is_actual()), PERIOD_KEY)
        .select(
            *PERIOD_KEY,
            "is_audit",
            F.datediff("published_on", "ann_date").alias("lead_days"),
            relative_change("early_revenue", "revenue").alias("revenue_error"),
            relative_change("early_net_assets", "net_assets").alias("net_assets_error"),
        )
    )
