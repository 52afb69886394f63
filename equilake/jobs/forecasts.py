"""Load earnings forecast announcements into an append-only log."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilake.functions.dates import fiscal_columns
from equilake.functions.text import forecast_subject
from equilake.jobs.screening import find_invalid_rows
from equilake.operators.constraints import width_violations
from equilake.operators.incremental import (
    get_date_bounds,
    high_water_mark,
    join_load_window,
    load_windows,
)
from equilake.operators.revisions import last_write_wins
from equilake.session import materialize
from equilake.sources.feeds import Feeds, usable_rows
from equilake.sources.scans import scan_forecasts
from equilake.sources.schemas import PERIOD_KEY, REPORT_KEY, TABLES
from equilake.sources.warehouse import Warehouse, run_label

# Constant ``seq`` value for all forecast log entries.
FORECAST_SEQ = 0


def dedupe_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the most recently announced forecast for each report."""
    return last_write_wins(forecasts, REPORT_KEY, "ann_date", "src_seq")


def to_log_entries(forecasts: DataFrame) -> DataFrame:
    """Map valid forecast rows to the log schema."""
    subject = forecast_subject(
        F.col("type"), F.col("p_change_min"), F.col("p_change_max")
    )
    return forecasts.select(
        "security_id",
        *fiscal_columns("end_date"),
        F.lit(FORECAST_SEQ).alias("seq"),
        F.col("ann_date").alias("published_on"),
        subject.alias("subject"),
        F.col("change_reason").alias("content"),
    )


def new_forecasts(
    feeds: Feeds, securities: DataFrame, existing: DataFrame, as_of: date
) -> DataFrame:
    """Return log entries for forecasts announced since each security's high-water mark.

    Deduplication applies only within a run, so a later revision is logged alongside the original
    forecast. The feed is scanned once, limited to the date range of the load windows.
    """
    watermarks = high_water_mark(existing, "security_id", "published_on")
    windows = materialize(load_windows(securities, watermarks, as_of), "load-windows")
    recent = usable_rows(scan_forecasts(feeds, *get_date_bounds(windows)), "forecast")
    announced = join_load_window(recent, windows, "ann_date")
    return to_log_entries(dedupe_forecasts(announced))


def run(feeds: Feeds, warehouse: Warehouse, as_of: date) -> None:
    """Append new forecasts. Text exceeding the column width is reported but not truncated."""
    entries = new_forecasts(
        feeds, warehouse.read("securities"), warehouse.read("forecasts"), as_of
    )
    entries = materialize(entries, "new-forecasts")
    violations = width_violations(
        entries, [*PERIOD_KEY, "published_on"], TABLES["forecasts"].widths
    )
    warehouse.store(
        "forecasts",
        entries,
        run_label("forecasts", as_of),
        quarantine={"forecast": find_invalid_rows(feeds, warehouse, "forecast")},
        reports={"forecasts_widths": violations},
    )
