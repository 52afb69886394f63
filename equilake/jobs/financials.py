"""Quarterly financials: actuals from the three statements, plus newer preliminary results."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equilake.functions.dates import (
    announcement_or_end,
    first_announcement,
    fiscal_columns,
    period_end,
)
from equilake.functions.numbers import nan_to_null
from equilake.jobs.securities import current_listings
from equilake.operators.incremental import restrict_to_universe
from equilake.operators.revisions import flag_order, last_write_wins, union_feeds
from equilake.sources.feeds import Feeds
from equilake.sources.schemas import (
    FINANCIAL_MEASURES,
    PERIOD_KEY,
    REPORT_KEY,
    STATEMENT_MEASURES,
    TABLES,
)
from equilake.sources.tables import empty_frame
from equilake.sources.warehouse import Warehouse, run_label

# Values of the status column for a stored period.
ACTUAL = "A"
PRELIMINARY = "F"

# Merge precedence within a fiscal period; the highest value wins.
_STORED, _ACTUALS, _PRELIMINARIES = range(3)


def dedupe_revisions(statements: DataFrame) -> DataFrame:
    """Return one row per report, with each statement's top-ranked revision as a nullable struct.

    ``statements`` may be a streaming DataFrame.
    """
    revision_aggs = [
        F.max_by(
            F.struct(
                "ann_date",
                *[nan_to_null(col).alias(name) for name, col in columns.items()],
            ),
            F.when(F.col("feed") == feed, flag_order("update_flag")),
        ).alias(feed)
        for feed, columns in STATEMENT_MEASURES.items()
    ]
    return statements.groupBy(*REPORT_KEY).agg(*revision_aggs)


def join_statements(statements: DataFrame) -> DataFrame:
    """Build actual results for the reports that have all three statements."""
    reports = dedupe_revisions(statements)
    for feed in STATEMENT_MEASURES:
        reports = reports.filter(F.col(feed).isNotNull())
    ann_dates = [f"{feed}.ann_date" for feed in STATEMENT_MEASURES]
    return reports.select(
        *REPORT_KEY,
        *fiscal_columns("end_date"),
        F.lit(ACTUAL).alias("status"),
        first_announcement(ann_dates, "end_date").alias("published_on"),
        *[
            f"{feed}.{name}"
            for feed, names in STATEMENT_MEASURES.items()
            for name in names
        ],
    )


def dedupe_express(express: DataFrame) -> DataFrame:
    """Deduplicate preliminary reports, keeping the top-ranked revision of each."""
    return last_write_wins(express, REPORT_KEY, flag_order("is_audit"))


def preliminary_results(express: DataFrame) -> DataFrame:
    """Build one preliminary result per report. Net profit and cash flow are always null."""
    return dedupe_express(express).select(
        *REPORT_KEY,
        *fiscal_columns("end_date"),
        F.lit(PRELIMINARY).alias("status"),
        announcement_or_end("ann_date", "end_date").alias("published_on"),
        nan_to_null("total_hldr_eqy_exc_min_int").alias("net_assets"),
        nan_to_null("revenue").alias("revenue"),
        F.lit(None).cast("double").alias("net_profit"),
        F.lit(None).cast("double").alias("operating_cash_flow"),
    )


def is_actual() -> Column:
    return F.col("status") == ACTUAL


def get_latest_actual_period(financials: DataFrame) -> DataFrame:
    """Return each security's latest actual result by fiscal year and period."""
    actuals = financials.filter(is_actual())
    return last_write_wins(actuals, ["security_id"], "fiscal_year", "fiscal_period")


def filter_after_actual(results: DataFrame, condition: Column) -> DataFrame:
    """Drop rows matching ``condition`` that end on or before the latest actual period's end.

    The cutoff is that period's standard end date, so a preliminary report ending 31 July
    is kept even if half-year actuals exist.
    """
    standard_end = period_end(F.col("fiscal_year"), F.col("fiscal_period"))
    cutoff = F.max(F.when(is_actual(), standard_end)).over(
        Window.partitionBy("security_id")
    )
    is_newer = F.coalesce(F.col("end_date") > cutoff, F.lit(True))
    return (
        results.withColumn("_keep", ~condition | is_newer).filter("_keep").drop("_keep")
    )


def upsert_by_period(stored: DataFrame, results: DataFrame) -> DataFrame:
    """Upsert ``results`` into ``stored``, applying actuals and then newer preliminary results.

    Within each step, the latest end date in a period wins. Existing periods keep their ids.
    Both steps share one shuffle, in which a security has one row per report.
    """
    step = F.when(is_actual(), _ACTUALS).otherwise(_PRELIMINARIES)
    candidates = union_feeds(
        [stored.withColumn("step", F.lit(_STORED)), results.withColumn("step", step)]
    )
    eligible = filter_after_actual(candidates, F.col("step") == _PRELIMINARIES)
    payload = F.struct("status", "published_on", *FINANCIAL_MEASURES)
    return (
        eligible.groupBy(*PERIOD_KEY)
        .agg(
            F.max("id").alias("id"),
            F.max_by(payload, F.struct("step", "end_date")).alias("last"),
        )
        .select("id", *PERIOD_KEY, "last.*")
    )


def reported_results(feeds: Feeds, securities: DataFrame) -> DataFrame:
    """Read the actual and preliminary results for ``securities`` from the feeds."""
    actuals = join_statements(feeds.usable("fin_statements"))
    preliminaries = preliminary_results(feeds.usable("express"))
    return restrict_to_universe(actuals.unionByName(preliminaries), securities)


def current_financials(feeds: Feeds) -> DataFrame:
    """Compute the result of an initial load, without assigning ids or writing anything."""
    empty_df = empty_frame(feeds.spark, TABLES["financials"].schema)
    return upsert_by_period(
        empty_df, reported_results(feeds, current_listings(feeds))
    ).drop("id")


def run(feeds: Feeds, warehouse: Warehouse, as_of: date) -> None:
    """Upsert the financial results for all stored securities."""
    results = reported_results(feeds, warehouse.read("securities"))
    warehouse.store(
        "financials",
        upsert_by_period(warehouse.read("financials"), results),
        run_label("financials", as_of),
        quarantine={
            feed: feeds.rejected(feed) for feed in ("fin_statements", "express")
        },
    )
