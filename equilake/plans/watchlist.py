"""Refresh selected securities between nightly runs."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.functions.codes import to_table_id
from equilake.jobs import daily_bars, financials, forecasts, valuation_scores
from equilake.operators.incremental import restrict_to_universe
from equilake.session import materialize, run_concurrently, scratch_scope
from equilake.sources.feeds import Feeds
from equilake.sources.schemas import SCORES
from equilake.sources.warehouse import Warehouse, run_label

# Maximum number of security codes to push down as a scan filter for file skipping.
MAX_PUSHED_CODES = 500


def filter_securities_by_code(securities: DataFrame, codes: DataFrame) -> DataFrame:
    """Filter securities by the single column of ``codes``, ignoring null and unknown codes."""
    ids = codes.select(to_table_id(codes[0]).alias("security_id"))
    return restrict_to_universe(securities, ids)


def refresh_by_codes(
    spark: SparkSession,
    codes: DataFrame | Iterable[str | None],
    feed_dir: str,
    table_dir: str,
    as_of: date,
) -> None:
    """Load the bars, financials, forecasts and scores for stored securities matching ``codes``.

    Rows, ids and scores of other securities are unchanged, as are listings, quarantines and
    reports. The next nightly run updates those as usual, even on the same day.
    The call is idempotent, so retrying after an interruption loads no duplicates.
    """
    if not isinstance(codes, DataFrame):
        codes = spark.createDataFrame([(code,) for code in codes], "code string")
    warehouse = Warehouse(spark, table_dir)
    label = run_label("watchlist", as_of)
    with scratch_scope():
        selected_securities = materialize(
            filter_securities_by_code(warehouse.read("securities"), codes), "watchlist"
        )
        pushdown_ids = [
            row.security_id
            for row in selected_securities.limit(MAX_PUSHED_CODES + 1).collect()
        ]
        if not pushdown_ids:
            return
        feeds = Feeds(
            spark,
            feed_dir,
            codes=pushdown_ids if len(pushdown_ids) <= MAX_PUSHED_CODES else None,
        )

        def store_bars() -> None:
            windows = daily_bars.get_pending_windows(
                warehouse, selected_securities, as_of
            )
            warehouse.store(
                "daily_bars", daily_bars.build_new_bars(feeds, windows), label
            )

        def store_financials() -> None:
            stored = warehouse.read("financials")
            results = financials.reported_results(feeds, selected_securities)
            warehouse.store(
                "financials", financials.upsert_by_period(stored, results), label
            )

        def store_forecasts() -> None:
            new_forecasts = forecasts.new_forecasts(
                feeds, selected_securities, warehouse.read("forecasts"), as_of
            )
            warehouse.store("forecasts", new_forecasts, label)

        def store_scores() -> None:
            history = restrict_to_universe(
                feeds.valuation_history(), selected_securities
            )
            stored = warehouse.read("securities")
            scored = valuation_scores.update_security_scores(
                stored, selected_securities, history
            )
            warehouse.store("securities", scored, label)

        run_concurrently(
            spark, [store_bars, store_financials, store_forecasts, store_scores]
        )


def collect_security_stats(warehouse: Warehouse) -> DataFrame:
    """Return the stored row counts, latest dates and valuation scores for each security."""
    is_actual = financials.is_actual()
    metrics_by_table = {
        "daily_bars": {"bar_count": F.count("*"), "last_bar_date": F.max("trade_date")},
        "financials": {
            "actual_count": F.count_if(is_actual),
            "preliminary_count": F.count_if(~is_actual),
        },
        "forecasts": {
            "forecast_count": F.count("*"),
            "last_forecast_on": F.max("published_on"),
        },
    }
    securities = warehouse.read("securities")
    for table, metrics in metrics_by_table.items():
        agg_exprs = [metric.alias(name) for name, metric in metrics.items()]
        security_stats = warehouse.read(table).groupBy("security_id").agg(*agg_exprs)
        securities = securities.join(security_stats, "security_id", "left")
    metric_cols = [name for metrics in metrics_by_table.values() for name in metrics]
    count_cols = [name for name in metric_cols if name.endswith("_count")]
    return securities.select("security_id", *metric_cols, *SCORES).fillna(0, count_cols)
