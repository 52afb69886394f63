"""Read raw feeds and split them into valid and rejected rows."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.functions.codes import matches_any_code, to_table_id
from equilake.functions.dates import feed_date_sql, parse_feed_date
from equilake.functions.numbers import nan_to_null
from equilake.sources.schemas import FEEDS, INPUT_SCHEMAS, METRICS, VALUATION_HISTORY

# Validation statuses for a raw row.
OK = "ok"
NO_CODE = "no_code"
BAD_DATE = "bad_date"
BAD_NUMBER = "bad_number"


def arrival_date_column(feed: str) -> str:
    """Return the name of the arrival date column. Valuation history uses the trade date."""
    return "trade_date" if feed == VALUATION_HISTORY else "landed_on"


def security_column(feed: str) -> str | None:
    """Return the name of the security identifier column, or None if the feed has none."""
    if feed == VALUATION_HISTORY:
        return "security_id"
    return {id_col: code_col for code_col, id_col in FEEDS[feed].codes.items()}.get(
        "security_id"
    )


def _has_codes(feed: str) -> str:
    return (
        " AND ".join(f"{code_col} IS NOT NULL" for code_col in FEEDS[feed].codes)
        or "TRUE"
    )


def _has_dates(feed: str) -> str:
    spec = FEEDS[feed]
    checks = [f"{feed_date_sql(name)} IS NOT NULL" for name in spec.dates]
    checks += [
        f"isnull({name}) = isnull({feed_date_sql(name)})"
        for name in spec.optional_dates
    ]
    return " AND ".join(checks) or "TRUE"


def rejection_reason(feed: str) -> Column:
    """Return the rejection reason for a raw row of ``feed``, or null if the row is valid."""
    return F.expr(
        f"CASE WHEN NOT ({_has_codes(feed)}) THEN '{NO_CODE}' "
        f"WHEN NOT ({_has_dates(feed)}) THEN '{BAD_DATE}' END"
    )


def typed_rows(raw_df: DataFrame, feed: str) -> DataFrame:
    """Convert codes to ids and parse date strings. Invalid values become null."""
    spec = FEEDS[feed]
    id_exprs = {code_col: to_table_id(code_col) for code_col in spec.codes}
    date_exprs = {name: parse_feed_date(name) for name in spec.all_dates}
    return raw_df.withColumns(id_exprs | date_exprs).withColumnsRenamed(
        dict(spec.codes)
    )


def _with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on ``columns``, moving them to the end of the schema.

    Spark inlines an expression into every filter pushed past it, which would parse each date two
    or three times. Filters on generator output are not pushed down.
    """
    column_list = ", ".join(columns)
    return df.selectExpr(
        f"* EXCEPT ({column_list})", f"inline(array(struct({column_list})))"
    )


def usable_rows(raw_df: DataFrame, feed: str) -> DataFrame:
    """Return typed rows with non-null codes and valid dates. ``raw_df`` may be a stream."""
    spec = FEEDS[feed]
    typed_df = typed_rows(
        raw_df.selectExpr("*", f"{_has_dates(feed)} AS has_dates"), feed
    )
    # Joins would otherwise infer these filters on only some plan branches, preventing plan reuse.
    not_null_checks = [
        f"{name} IS NOT NULL" for name in (*spec.codes.values(), *spec.dates)
    ]
    return (
        _with_pushdown_barrier(typed_df, *spec.all_dates, "has_dates")
        .filter(" AND ".join(["has_dates", *not_null_checks]))
        .selectExpr(*[name for name in typed_df.columns if name != "has_dates"])
    )


def rejected_rows(raw_df: DataFrame, feed: str) -> DataFrame:
    """Return the raw rows that ``usable_rows`` filters out, with a ``reason`` column."""
    flagged_df = raw_df.withColumn("reason", rejection_reason(feed))
    return _with_pushdown_barrier(flagged_df, "reason").filter("reason IS NOT NULL")


def usable_history(history_df: DataFrame) -> DataFrame:
    """Drop valuation rows with a null security or trade date, and replace NaN ratios with null."""
    valid_df = history_df.filter("security_id IS NOT NULL AND trade_date IS NOT NULL")
    return valid_df.withColumns({metric: nan_to_null(metric) for metric in METRICS})


@dataclass(frozen=True)
class Feeds:
    """Reader for a directory with one ``<feed>.parquet`` file or subdirectory per feed.

    ``landed_after`` (exclusive) and ``landed_by`` (inclusive) filter every read by arrival date,
    which reproduces the input of a past run. ``codes`` filters feeds that have a security column
    to the given securities.
    """

    spark: SparkSession
    folder: str
    landed_by: date | None = None
    landed_after: date | None = None
    codes: Collection[str] | None = None

    def landed(self, feed: str) -> DataFrame:
        """Read a raw feed with its declared schema."""
        df = self.spark.read.schema(INPUT_SCHEMAS[feed]).parquet(
            f"{self.folder}/{feed}.parquet"
        )
        if self.landed_by:
            df = df.filter(f"{arrival_date_column(feed)} <= DATE '{self.landed_by}'")
        if self.landed_after:
            df = df.filter(f"{arrival_date_column(feed)} > DATE '{self.landed_after}'")
        if self.codes is not None and (code_col := security_column(feed)):
            df = df.filter(matches_any_code(code_col, self.codes))
        return df

    def typed(self, feed: str) -> DataFrame:
        """Return all rows of a feed, typed, with null for missing or invalid ids and dates."""
        return typed_rows(self.landed(feed), feed)

    def usable(self, feed: str) -> DataFrame:
        """Return a feed's valid, typed rows, including duplicates and corrections."""
        return usable_rows(self.landed(feed), feed)

    def rejected(self, feed: str) -> DataFrame:
        """Return a feed's invalid rows with their rejection reason."""
        return rejected_rows(self.landed(feed), feed)

    def valuation_history(self) -> DataFrame:
        """Return the valid valuation rows, including duplicate dates."""
        return usable_history(self.landed(VALUATION_HISTORY))
